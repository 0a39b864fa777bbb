"""Source table audits: grain, duplicates, dirty values and distinct counts."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType, StructField

from riskloom.features.application import deduplicate_applications
from riskloom.functions.cleaning import (
    MISSING_DAYS_SENTINEL,
    MISSING_STRING_PLACEHOLDERS,
    is_day_offset,
    is_floating,
)
from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import array_of, is_any_of, alias_exprs, quoted
from riskloom.operators.keyed import union_all
from riskloom.operators.melt import (
    lookup_by_position,
    melt,
    melt_columnar,
    union_melted,
    aggregate_by_position,
    split_into_scan_groups,
)
from riskloom.sources.schemas import APPLICANT_ID, NATURAL_KEYS, SUBMISSION_ID
from riskloom.sources.tables import Tables

HASH_BUCKETS_PER_APPLICANT = 4096

# 2**14 registers give a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
SKETCH_MERGE_GROUPS = 256

_DEFECT_COUNT_COLUMNS = (
    "n_null",
    "n_nan",
    "n_sentinel",
    "n_placeholder",
    "n_negative_days",
)


def count_duplicate_keys(
    tables: Tables, keys: Mapping[str, Sequence[str]] = NATURAL_KEYS
) -> DataFrame:
    """Count rows, distinct keys, duplicates and max rows per key in each table. Keys are null-safe."""
    key_counts = union_all(
        df.groupBy(*keys[name])
        .count()
        .selectExpr(f"{position} AS position", "count AS n")
        for position, (name, df) in enumerate(tables.items())
    )
    agg_exprs = {
        "n_rows": "coalesce(sum(n), 0)",
        "n_keys": "count(n)",
        "n_duplicates": "coalesce(sum(n - 1), 0)",
        "max_rows_per_key": "coalesce(max(n), 0)",
    }
    return aggregate_by_position(
        key_counts, {"table_name": list(tables)}, agg_exprs
    ).select("table_name", *agg_exprs)


def find_duplicate_applicant_forms(intake: DataFrame) -> DataFrame:
    """Return the deduplicated submissions of applicants with multiple rows in the intake feed.

    ``n_copies`` is the row count per submission and ``n_applicant_rows`` the row count per applicant.
    """
    # Salt the join key to avoid skew, so that no single task joins all rows of a hot applicant.
    salted = intake.selectExpr(
        SUBMISSION_ID,
        APPLICANT_ID,
        f"pmod(xxhash64({SUBMISSION_ID}), {HASH_BUCKETS_PER_APPLICANT}) AS share",
    )
    applicant_counts = aggregate(
        salted, [APPLICANT_ID, "share"], {"n": "count(*)"}
    ).selectExpr(
        APPLICANT_ID,
        "share",
        f"sum(n) OVER (PARTITION BY {APPLICANT_ID}) AS n_applicant_rows",
    )
    submission_counts = aggregate(salted, salted.columns, {"n_copies": "count(*)"})
    duplicates = submission_counts.join(
        applicant_counts.filter("n_applicant_rows > 1"), [APPLICANT_ID, "share"]
    )
    return deduplicate_applications(intake).join(
        duplicates.drop(APPLICANT_ID, "share"), SUBMISSION_ID
    )


def audit_cleaning(tables: Tables) -> DataFrame:
    """Count the values in each raw column that cleaning will set to null (by reason) or negate."""
    defect_counts = union_melted(
        (melt_columnar(df, map(_defect_counts_sql, df.schema)), len(df.columns))
        for df in tables.values()
    )
    label_exprs = {
        label: lookup_by_position(_build_column_metadata(tables)[label])
        for label in ("table_name", "column_name")
    }
    n_missing_expr = "n_null + n_nan + n_sentinel + n_placeholder AS n_missing"
    return defect_counts.selectExpr(*alias_exprs(label_exprs), "value.*").selectExpr(
        "*", n_missing_expr
    )


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Count each column's non-null values and estimate its distinct count with a 16 KB HLL sketch."""
    sketches = union_melted(
        (_build_partial_sketches(df, columns), len(columns))
        for df in tables.values()
        for columns in split_into_scan_groups(df.columns)
    )
    n_values_expr = "coalesce(sum(value.n), 0)"
    estimate_expr = "hll_sketch_estimate(hll_union_agg(value.sketch))"
    agg_exprs = {
        "n_values": n_values_expr,
        "approx_distinct": f"least({estimate_expr}, {n_values_expr})",
    }
    merged = aggregate_by_position(sketches, _build_column_metadata(tables), agg_exprs)
    return merged.select("table_name", "column_name", *agg_exprs)


def describe_tables(tables: Tables) -> DataFrame:
    """Return each column's ordinal position, data type and exact row, null and distinct counts."""
    value_counts = union_all(
        aggregate(unpivoted, ["position", "value"], {"n": "count(*)"}).selectExpr(
            "position", "value IS NULL AS is_null", "n"
        )
        for unpivoted in _unpivot_by_type(tables)
    )
    agg_exprs = {
        "n_rows": "coalesce(sum(n), 0)",
        "n_null": "coalesce(sum(IF(is_null, n, 0)), 0)",
        "n_distinct": "count_if(NOT is_null)",
    }
    return aggregate_by_position(
        value_counts, _build_column_metadata(tables), agg_exprs
    ).selectExpr(
        "table_name",
        "column_name",
        "int(column_no) AS column_no",
        "data_type",
        *agg_exprs,
    )


def _build_column_metadata(tables: Tables) -> dict[str, Sequence]:
    """Return column metadata as parallel sequences, indexed by position across all tables."""
    columns = [
        (table_name, column_name, column_no, data_type)
        for table_name, df in tables.items()
        for column_no, (column_name, data_type) in enumerate(df.dtypes, 1)
    ]
    return dict(
        zip(("table_name", "column_name", "column_no", "data_type"), zip(*columns))
    )


def _defect_counts_sql(field: StructField) -> str:
    """Build a SQL aggregate expression that counts a column's rows and each type of defect."""
    column = quoted(field.name)
    predicates = {"n_null": f"{column} IS NULL"}
    if is_floating(field):
        predicates["n_nan"] = f"isnan({column})"
    if isinstance(field.dataType, StringType):
        predicates["n_placeholder"] = is_any_of(column, MISSING_STRING_PLACEHOLDERS)
    elif is_day_offset(field):
        predicates |= {
            "n_sentinel": f"{column} = {MISSING_DAYS_SENTINEL}",
            "n_negative_days": f"{column} < 0",
        }
    count_exprs = {
        name: f"count_if({predicates[name]})" if name in predicates else "0L"
        for name in _DEFECT_COUNT_COLUMNS
    }
    return f"struct(count(*) AS n_rows, {', '.join(alias_exprs(count_exprs))})"


def _build_partial_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a non-null count and an HLL sketch per column and partition group, in long format."""
    sketches_expr = array_of(
        f"struct(count({column}) AS n, "
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_LG_CONFIG_K}) AS sketch)"
        for column in map(quoted, columns)
    )
    group_expr = f"spark_partition_id() % {SKETCH_MERGE_GROUPS} AS _share"
    with_group = df.selectExpr(*map(quoted, columns), group_expr)
    sketches = aggregate(with_group, ["_share"], {"sketches": sketches_expr})
    return sketches.selectExpr("posexplode_outer(sketches) AS (position, value)")


def _unpivot_by_type(tables: Tables) -> list[DataFrame]:
    """Unpivot all tables into one DataFrame per value type; positions match ``_build_column_metadata``."""
    dfs_by_type, offset = defaultdict(list), 0
    for df in tables.values():
        columns_by_type = defaultdict(dict)
        for position, field in enumerate(df.schema, offset):
            columns_by_type[_lossless_type(field)][position] = quoted(field.name)
        for sql_type, columns in columns_by_type.items():
            unpivoted = melt(
                df, (f"CAST({column} AS {sql_type})" for column in columns.values())
            )
            global_position_expr = f"int({lookup_by_position(columns)}) AS position"
            dfs_by_type[sql_type].append(
                unpivoted.selectExpr(global_position_expr, "value")
            )
        offset += len(df.columns)
    return [union_all(dfs) for dfs in dfs_by_type.values()]


def _lossless_type(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "BIGINT"
    return "DOUBLE" if is_floating(field) else "STRING"
