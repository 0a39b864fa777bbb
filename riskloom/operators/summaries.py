"""Single-pass summary statistics for all columns of a table, used to derive most findings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.columns import aggregate, numeric_columns, get_string_columns
from riskloom.functions.expressions import array_of, as_double, clip, quoted
from riskloom.operators.melt import (
    lookup_by_position,
    melt,
    melt_columnar,
    aggregate_by_position,
)

NUMERIC, CATEGORICAL = "numeric", "categorical"
OFFSET_SAMPLE_ROWS = 200

_VALUE_COUNT_SQL = "double(sum(n))"
_SKEW_CORRECTION = (
    f"sqrt({_VALUE_COUNT_SQL} * ({_VALUE_COUNT_SQL} - 1)) / ({_VALUE_COUNT_SQL} - 2)"
)
_IS_NON_CONSTANT = "min(low) < max(high)"

_SUMMARY_AGGREGATES = {
    "n_values": "count(value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
    "mean_value": "avg(value)",
    "n_zeros": "count_if(value = 0)",
    "only_small_codes": "coalesce(bool_and(value IN (0, 1, 2)), false)",
}

# With a target, only these aggregates run over the melted rows; all statistics derive from them.
_PER_CLASS_AGGREGATES = {
    "n_cells": "count(*)",
    "n": "count(value)",
    "low": "min(value)",
    "high": "max(value)",
    "total": "sum(value)",
    **{f"n_at_{code}": f"sum(IF(value = {code}, 1D, 0D))" for code in (0, 1, 2)},
    "gaps": "sum(gap)",
    "variance": "var_pop(gap)",
    "skewness": "coalesce(skewness(gap), 0)",
}


def summarize_columns(
    df: DataFrame, target_col: str | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the name, position, kind, row count and statistics of each column of a stored table.

    ``n_values`` is the non-null count and the only meaningful statistic for a categorical column.
    ``only_small_codes`` is true if the column has non-null values and all of them are 0, 1 or 2.

    A binary ``target_col`` adds the per-class mean (``mean_target0/1``) and fraction of zeros
    (``zero_share_target0/1``), the mean target where the value is 0 or 1 (``rate_at_0/1``), the
    signed correlation ``target_corr`` and the bias-corrected ``skew``. The last two are computed
    after centering the column on one of its own values, which keeps them shift-invariant.

    The result is lazy, so statistics that the caller does not select are never computed.
    """
    columns = df.columns if columns is None else columns
    numeric_cols = set(numeric_columns(df))
    value_exprs = [
        (
            as_double(name)
            if name in numeric_cols
            else f"IF({quoted(name)} IS NULL, NULL, -1D)"
        )
        for name in columns
    ]
    labels = {
        "column_name": columns,
        "kind": [NUMERIC if name in numeric_cols else CATEGORICAL for name in columns],
    }
    melted_df = melt_columnar(df, value_exprs, [target_col] if target_col else [])
    if not target_col:
        return aggregate_by_position(melted_df, labels, _SUMMARY_AGGREGATES)
    offset_expr = lookup_by_position(_find_centering_offsets(df, value_exprs))
    centered_df = melted_df.selectExpr("*", f"value - double({offset_expr}) AS gap")
    column_window = "OVER (PARTITION BY position)"
    shift_expr = f"try_divide(gaps, n) - try_divide(sum(gaps) {column_window}, sum(n) {column_window}) AS shift"
    class_stats_df = aggregate(
        centered_df, ["position", target_col], _PER_CLASS_AGGREGATES
    ).selectExpr("*", shift_expr)
    return aggregate_by_position(
        class_stats_df, labels, _merge_class_aggregates(target_col)
    )


def _find_centering_offsets(df: DataFrame, value_exprs: Sequence[str]) -> list[float]:
    """Return a non-null value of each expression, or 0 if it has none.

    Only expressions that are null in all of the sampled rows require a full scan.
    """
    sample_rows = df.selectExpr(array_of(value_exprs)).take(OFFSET_SAMPLE_ROWS)
    offsets = {
        i: value
        for (row,) in sample_rows
        for i, value in enumerate(row)
        if value is not None
    }
    if missing_indices := [i for i in range(len(value_exprs)) if i not in offsets]:
        min_df = (
            melt_columnar(df, (value_exprs[i] for i in missing_indices))
            .groupBy("position")
            .min("value")
        )
        offsets |= {
            missing_indices[position]: value for position, value in min_df.collect()
        }
    return [offsets.get(i) or 0.0 for i in range(len(value_exprs))]


def _merge_class_aggregates(target_col: str) -> dict[str, str]:
    """Build the expressions that merge ``_PER_CLASS_AGGREGATES`` into column-level statistics.

    They also require a ``shift`` column: the class mean minus the overall column mean.
    """

    def weighted_mean(
        value_expr: str, weight: str = "n", condition: str = f"{target_col} IS NOT NULL"
    ) -> str:
        filtered_weight = f"IF({condition}, {weight}, NULL)"
        return f"try_divide(sum({filtered_weight} * ({value_expr})), sum({filtered_weight}))"

    agg_exprs = {
        "n_rows": "coalesce(sum(n_cells), 0)",
        "n_values": "coalesce(sum(n), 0)",
        "min_value": "min(low)",
        "max_value": "max(high)",
        "mean_value": "try_divide(sum(total), sum(n))",
        "n_zeros": "coalesce(sum(bigint(n_at_0)), 0)",
        "only_small_codes": "coalesce(sum(n_at_0 + n_at_1 + n_at_2) = nullif(sum(n), 0), false)",
    }
    for level in (0, 1):
        is_class = f"{target_col} = {level}"
        agg_exprs |= {
            f"mean_target{level}": f"max(IF({is_class}, try_divide(total, n), NULL))",
            f"zero_share_target{level}": f"max(IF({is_class}, n_at_0 / n_cells, NULL))",
            f"rate_at_{level}": weighted_mean(target_col, f"n_at_{level}"),
        }
    target_rate = weighted_mean(target_col)
    variance = weighted_mean("variance + shift * shift", condition="true")
    covariance = f"{weighted_mean(f'shift * {target_col}')} - {weighted_mean('shift')} * {target_rate}"
    stddev_product = f"sqrt({variance} * {target_rate} * (1 - {target_rate}))"
    pearson = clip(f"try_divide({covariance}, {stddev_product})", -1.0, 1.0)
    third_moment = (
        "skewness * pow(variance, 1.5D) + 3 * shift * variance + pow(shift, 3)"
    )
    skew = f"try_divide({weighted_mean(third_moment, condition='true')}, pow({variance}, 1.5D))"
    return agg_exprs | {
        "target_corr": f"IF({_IS_NON_CONSTANT}, {pearson}, NULL)",
        "skew": f"IF({_VALUE_COUNT_SQL} > 2 AND {_IS_NON_CONSTANT}, {skew} * {_SKEW_CORRECTION}, NULL)",
    }


def count_categories(df: DataFrame, target_col: str | None = None) -> DataFrame:
    """Return one ``(column_name, position, category, n_rows)`` row per value of each string column.

    Null counts as a category. A binary ``target_col`` adds ``target_rate``, its mean per category.
    """
    string_cols = get_string_columns(df)
    melted_df = melt(df, map(quoted, string_cols), [target_col] if target_col else [])
    agg_exprs = {"n_rows": "count(*)"} | (
        {"target_rate": f"avg({target_col})"} if target_col else {}
    )
    counts_df = aggregate(
        melted_df.filter("position IS NOT NULL"), ["position", "value"], agg_exprs
    )
    return counts_df.selectExpr(
        f"{lookup_by_position(string_cols)} AS column_name",
        "position",
        "string(value) AS category",
        *agg_exprs,
    )
