"""Data quality checks for history aggregations and joins. Failures are returned as rows, not raised."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.features.applicant import HISTORY_FLAGS
from riskloom.features.application import DAYS_PER_YEAR
from riskloom.features.history import build_history_features
from riskloom.features.presence import count_rows_per_applicant
from riskloom.functions.columns import aggregate, numeric_columns
from riskloom.functions.expressions import (
    array_of,
    as_double,
    case_when,
    binary_flag,
    is_any_of,
    literal,
)
from riskloom.operators.keyed import union_all
from riskloom.operators.melt import lookup_by_position, melt, aggregate_by_position
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import Tables

PASS = "PASS"
FAIL = "FAIL"
MISSING = "MISSING"
ALL_NULL = "PASS (all null)"
MISSINGNESS_TOLERANCE = 0.01
APPLICANT_AGE_RANGE = (20.0, 70.0)

# Inclusive bounds; None means unbounded. Utilization can slightly exceed 1 because of fees.
EXPECTED_RANGES = {
    "bureau_active_ratio": (0.0, 1.0),
    "bureau_bal_dpd_rate": (0.0, 1.0),
    "inst_late_rate": (0.0, 1.0),
    "inst_underpay_rate": (0.0, 1.0),
    "pos_dpd_rate": (0.0, 1.0),
    "cc_dpd_rate": (0.0, 1.0),
    "prev_approval_rate": (0.0, 1.0),
    "bureau_utilization_ratio": (0.0, 1.05),
    "cc_avg_utilization": (0.0, 1.05),
    "systemic_delinquency_score": (0.0, 4.0),
    "bureau_bal_worst_ever_status": (0.0, 5.0),
    "pos_max_dpd": (0.0, None),
    "cc_max_dpd": (0.0, None),
    "inst_max_days_late": (-365.0, 365.0),
}

_ROW_COUNT_STATUS_SQL = f"IF(n_joined = n_applicants, '{PASS}', '{FAIL}') AS status"


def check_row_count(applications_df: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Return a single row reporting whether the joined and application row counts match."""
    tagged_df = applications_df.selectExpr("true AS is_application").union(
        joined_df.selectExpr("false")
    )
    count_exprs = {
        "n_applicants": "count_if(is_application)",
        "n_joined": "count_if(NOT is_application)",
    }
    return aggregate(tagged_df, [], count_exprs).selectExpr("*", _ROW_COUNT_STATUS_SQL)


def check_missingness(
    features_df: DataFrame, flags: Mapping[str, str] = HISTORY_FLAGS
) -> DataFrame:
    """Check that each history flag's zero rate matches its representative feature's null rate."""
    indicator_exprs = (
        (
            f"array({binary_flag(f'{flag} = 0')}, {binary_flag(f'{feature} IS NULL')})"
            if {flag, feature} <= set(features_df.columns)
            else "CAST(NULL AS ARRAY<INT>)"
        )
        for flag, feature in flags.items()
    )
    labels = {"flag_name": list(flags), "representative": list(flags.values())}
    rate_exprs = {
        "flag_zero_rate": "avg(value[0])",
        "null_rate": "avg(value[1])",
        "abs_diff": "abs(avg(value[0]) - avg(value[1]))",
    }
    status_rules = {
        MISSING: "abs_diff IS NULL",
        PASS: f"abs_diff <= {literal(MISSINGNESS_TOLERANCE)}",
    }
    metrics_df = aggregate_by_position(
        melt(features_df, indicator_exprs), labels, rate_exprs
    )
    return metrics_df.selectExpr(
        *labels, *rate_exprs, f"{case_when(status_rules, FAIL)} AS status"
    )


def check_ranges(
    features_df: DataFrame,
    ranges: Mapping[str, tuple[float | None, float | None]] = EXPECTED_RANGES,
) -> DataFrame:
    """Report each checked column's min and max, and the count, min and max of out-of-range values."""
    missing_columns = [name for name in ranges if name not in features_df.columns]
    lower_bounds, upper_bounds = zip(*ranges.values())
    violation = f"IF(value < {lookup_by_position(lower_bounds)} OR value > {lookup_by_position(upper_bounds)}, value, NULL)"
    agg_exprs = {
        "min_value": "min(value)",
        "max_value": "max(value)",
        "n_violations": f"count({violation})",
        "min_violation": f"min({violation})",
        "max_violation": f"max({violation})",
    }
    value_exprs = (
        "double(NULL)" if name in missing_columns else as_double(name)
        for name in ranges
    )
    melted_df = melt(features_df, value_exprs)
    labels = {
        "column_name": list(ranges),
        "low_limit": lower_bounds,
        "high_limit": upper_bounds,
    }
    status_rules = {
        MISSING: is_any_of("column_name", missing_columns),
        FAIL: "n_violations > 0",
        ALL_NULL: "min_value IS NULL",
    }
    metrics_df = aggregate_by_position(melted_df, labels, agg_exprs)
    return metrics_df.selectExpr(
        *labels, *agg_exprs, f"{case_when(status_rules, PASS)} AS status"
    )


def find_implausible_values(
    features_df: DataFrame,
    age_range: tuple[float, float] = APPLICANT_AGE_RANGE,
    ranges: Mapping[str, tuple[float | None, float | None]] = EXPECTED_RANGES,
) -> DataFrame:
    """Find implausible ages, negative amounts and out-of-range values, one row per applicant and column.

    For ages, ``observed`` and ``broken_limit`` are in years. Nulls and values equal to a bound pass.
    """
    rules = [
        ("days_birth", "age", f"days_birth / {DAYS_PER_YEAR}", *age_range),
        *(
            (c, "negative_amount", c, 0.0, None)
            for c in numeric_columns(features_df, prefix="amt_")
        ),
        *(
            (c, "out_of_range", c, *ranges[c])
            for c in ranges
            if c in features_df.columns
        ),
    ]
    column_names, rule_names, value_exprs, lower_bounds, upper_bounds = zip(*rules)
    lower = lookup_by_position(lower_bounds)
    upper = lookup_by_position(upper_bounds)
    violated_bound = (
        f"CASE WHEN value < {lower} THEN {lower} WHEN value > {upper} THEN {upper} END"
    )
    check_lambda = f"(value, position) -> struct(position, value AS observed, {violated_bound} AS broken_limit)"
    check_results = f"transform({array_of(f'double({expr})' for expr in value_exprs)}, {check_lambda})"
    return (
        features_df.selectExpr(
            APPLICANT_ID,
            f"filter({check_results}, c -> c.broken_limit IS NOT NULL) AS found",
        )
        .selectExpr(APPLICANT_ID, "size(found) AS n_findings", "inline_outer(found)")
        .filter("position IS NOT NULL")
        .selectExpr(
            APPLICANT_ID,
            f"{lookup_by_position(column_names)} AS column_name",
            f"{lookup_by_position(rule_names)} AS rule_name",
            "observed",
            "broken_limit",
            "n_findings",
        )
    )


def check_join_coverage(sources: Tables) -> DataFrame:
    """Report each history table's matched and unmatched rows, and whether its join keeps the row count."""
    applicants_df = sources["application_train"].select(APPLICANT_ID)
    history_dfs = build_history_features(sources)
    row_counts_df = melt(count_rows_per_applicant(sources), history_dfs, [TARGET])
    joined_dfs = []
    for position, features_df in enumerate(history_dfs.values()):
        joined_df = applicants_df.join(features_df, APPLICANT_ID, "left")
        joined_dfs.append(
            joined_df.selectExpr(f"{position} AS position", "true AS is_joined")
        )
    coverage_exprs = {
        "n_rows": "coalesce(sum(value), 0)",
        "n_matched_rows": f"coalesce(sum(IF({TARGET} IS NULL, 0, value)), 0)",
        "n_unmatched_rows": f"coalesce(sum(IF({TARGET} IS NULL, value, 0)), 0)",
        "n_covered": f"count_if({TARGET} IS NOT NULL AND value > 0)",
        "n_applicants": f"count({TARGET})",
        "n_joined": "count(is_joined)",
    }
    metrics_df = aggregate_by_position(
        union_all([row_counts_df, *joined_dfs]),
        {"table_name": list(history_dfs)},
        coverage_exprs,
    )
    return metrics_df.selectExpr("table_name", *coverage_exprs, _ROW_COUNT_STATUS_SQL)
