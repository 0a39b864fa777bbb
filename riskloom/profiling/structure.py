"""Profile column nulls, ranges and types. ``summary_df`` is the output of ``summarize_columns``."""

from pyspark.sql import DataFrame

from riskloom.features.application import DAYS_PER_YEAR
from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import case_when
from riskloom.operators.summaries import NUMERIC
from riskloom.profiling.origins import inventory_group_sql, name_family_sql

NULL_DROP_PCT = 60
DROP_RECOMMENDATION = ">60% DROP"
PLAUSIBLE_AGE_RANGE = (15, 80)

NULL_PCT = "try_divide(100 * (n_rows - n_values), n_rows)"


def null_profile(summary_df: DataFrame) -> DataFrame:
    """Report each column's nulls, recommended action, null-rate bucket and that bucket's size.

    Labels are based on the percentage rounded to two decimals, as it is displayed in reports.
    """
    rounded_pct = f"coalesce(bround({NULL_PCT}, 2), 0)"
    advice_rules = {
        DROP_RECOMMENDATION: f"{rounded_pct} > {NULL_DROP_PCT}",
        "0% clean": f"{rounded_pct} = 0",
    }
    bucket_rules = {
        "none": f"{rounded_pct} = 0",
        "to_20": f"{rounded_pct} <= 20",
        "to_60": f"{rounded_pct} <= 60",
    }
    return summary_df.selectExpr(
        "column_name",
        "n_rows - n_values AS null_count",
        f"{NULL_PCT} AS null_pct",
        f"{case_when(advice_rules, '1-60% impute')} AS advice",
        f"{case_when(bucket_rules, 'over_60')} AS null_bucket",
    ).selectExpr("*", "int(count(*) OVER (PARTITION BY null_bucket)) AS n_in_bucket")


def count_columns_by_null_bucket(summary_df: DataFrame) -> DataFrame:
    """Count the columns in each null-rate bucket."""
    return (
        null_profile(summary_df)
        .selectExpr("null_bucket", "n_in_bucket AS n_columns")
        .distinct()
    )


def compute_numeric_extremes(
    summary_df: DataFrame, age_range: tuple[int, int] = PLAUSIBLE_AGE_RANGE
) -> DataFrame:
    """Return each numeric column's min and max, with a warning if the minimum is implausible."""
    min_age = f"min_value / {DAYS_PER_YEAR}"
    warning_rules = {
        "neg amount": "contains(column_name, 'amt_') AND min_value < 0",
        "age": f"column_name = 'days_birth' AND {min_age} NOT BETWEEN {age_range[0]} AND {age_range[1]}",
    }
    return summary_df.filter(f"kind = '{NUMERIC}'").selectExpr(
        "column_name",
        "min_value",
        "max_value",
        f"{case_when(warning_rules)} AS warning",
    )


def column_inventory(summary_df: DataFrame) -> DataFrame:
    """List each column's kind, name family and source, flagging numeric-coded categoricals."""
    source_group = inventory_group_sql("column_name")
    return summary_df.selectExpr("*", f"{source_group} AS source_group").selectExpr(
        "column_name",
        "kind",
        f"{name_family_sql('column_name')} AS name_family",
        "source_group",
        "int(count(*) OVER (PARTITION BY source_group)) AS n_in_source",
        "only_small_codes AS pseudo_categorical",
    )


def count_column_types(summary_df: DataFrame) -> DataFrame:
    """Count the numeric and categorical columns, and include the table's row count."""
    return aggregate(
        summary_df, ["kind"], {"n_columns": "int(count(*))", "n_rows": "max(n_rows)"}
    )
