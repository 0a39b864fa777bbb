"""Unpivot columns into rows so that one small aggregation can profile any number of columns.

Melted rows are generated and partially aggregated within one stage, so they are never
materialized or shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import array_of, literal
from riskloom.operators.keyed import union_all

COLUMNS_PER_SCAN = 32


def melt(
    df: DataFrame, value_exprs: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*keep, position, value)`` row per input row and value expression."""
    # Building the array first keeps the explode narrow enough for code generation. The outer
    # variant stops the optimizer from building every array twice to check whether it is empty.
    array_df = df.selectExpr(*keep, f"{array_of(value_exprs)} AS cells")
    return array_df.selectExpr(*keep, "posexplode_outer(cells) AS (position, value)")


def melt_columnar(
    df: DataFrame, value_exprs: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Melt a DataFrame read directly from columnar files, scanning a few columns at a time.

    Each column is still read only once, but narrow scans stay vectorized and run in parallel.
    """
    return union_melted(
        (melt(df, group, keep), len(group))
        for group in split_into_scan_groups(value_exprs)
    )


def split_into_scan_groups(value_exprs: Iterable[str]) -> list[tuple[str, ...]]:
    """Split columns or expressions into scan-sized groups, always returning at least one group."""
    return list(batched(value_exprs, COLUMNS_PER_SCAN)) or [()]


def union_melted(melted_groups: Iterable[tuple[DataFrame, int]]) -> DataFrame:
    """Union ``(melted DataFrame, column count)`` pairs, renumbering positions consecutively."""
    renumbered_dfs, offset = [], 0
    for melted_df, n_columns in melted_groups:
        renumbered_dfs.append(
            melted_df.withColumn("position", expr(f"position + {offset}"))
        )
        offset += n_columns
    return union_all(renumbered_dfs)


def lookup_by_position(
    constants: Iterable[str | float | None], position_expr: str = "position"
) -> str:
    """Return SQL that looks up a melted column's constant, such as its name, by position."""
    literals = [literal(constant) for constant in constants]
    return f"{array_of(literals)}[{position_expr}]" if literals else "string(NULL)"


def aggregate_by_position(
    melted_df: DataFrame, labels: Mapping[str, Sequence], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one ``(*labels, position, n_rows, *agg_exprs)`` row per melted column.

    ``labels`` maps output names to one constant per column. ``n_rows`` is the number of melted rows
    for the column. Columns with no rows still appear in the result.
    """
    n_columns = len(next(iter(labels.values())))
    positions_df = melted_df.sparkSession.range(0, n_columns, 1, 1).selectExpr(
        "int(id) AS position"
    )
    padded_df = melted_df.selectExpr("*", "true AS is_cell").unionByName(
        positions_df, allowMissingColumns=True
    )
    # Derive labels from an aggregate so that filters on them are not pushed down to every melted row.
    label_exprs = {
        name: lookup_by_position(values, "max(position)")
        for name, values in labels.items()
    }
    output_exprs = {**label_exprs, "n_rows": "count(is_cell)", **agg_exprs}
    aggregated_df = aggregate(padded_df, ["position"], output_exprs)
    return aggregated_df.selectExpr(*labels, f"* EXCEPT ({', '.join(labels)})")
