"""Build the wide feature table: applications, history, presence flags and cross-table features."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.features.history import build_history_features
from riskloom.functions.cleaning import build_cleaning_exprs
from riskloom.functions.columns import derive_columns
from riskloom.functions.expressions import floored_ratio, binary_flag, row_mean, row_sum
from riskloom.operators.keyed import union_all
from riskloom.sources.schemas import APPLICANT_ID, HISTORY_TABLES, TARGET
from riskloom.sources.tables import Tables

# Maps each presence flag to a feature that is non-null if and only if the applicant has records
# in that source. The order must match HISTORY_TABLES.
HISTORY_FLAGS = {
    "has_bureau_record": "bureau_loan_count",
    "has_bureau_balance": "bureau_bal_total_months",
    "has_prev_application": "prev_app_count",
    "has_installments": "inst_total_count",
    "has_pos_cash": "pos_months_count",
    "has_credit_card": "cc_months_count",
}
MISSING_SOURCE_COUNT_EXPR = f"{len(HISTORY_FLAGS)} - total_credit_sources"

_HISTORY_FLAG_EXPRS = {
    flag: binary_flag(f"{feature} IS NOT NULL")
    for flag, feature in HISTORY_FLAGS.items()
}
_DELINQUENCY_FLAG_EXPRS = {
    "bureau_bal_any_dpd": binary_flag("bureau_bal_total_dpd > 0"),
    "pos_any_dpd": binary_flag("pos_dpd_month_count > 0"),
    "cc_any_dpd": binary_flag("cc_dpd_month_count > 0"),
    "inst_any_late": binary_flag("inst_late_count > 0"),
}
_REQUESTED_AMOUNT_COLUMNS = ("amt_credit", "amt_annuity")
_INTERNAL_DELINQUENCY = row_mean(["pos_dpd_rate", "cc_dpd_rate", "inst_late_rate"])

CROSS_TABLE_FEATURES = {
    **_DELINQUENCY_FLAG_EXPRS,
    "systemic_delinquency_score": row_sum(_DELINQUENCY_FLAG_EXPRS.values()),
    "internal_dpd_composite": _INTERNAL_DELINQUENCY,
    "internal_vs_external_dpd_diff": f"{_INTERNAL_DELINQUENCY} - bureau_bal_dpd_rate",
    "credit_request_ratio": floored_ratio("amt_credit", "prev_avg_credit"),
    "annuity_request_ratio": floored_ratio("amt_annuity", "prev_avg_annuity"),
    "total_credit_sources": row_sum(_HISTORY_FLAG_EXPRS.values()),
}
NON_NULL_FEATURES = (
    *_HISTORY_FLAG_EXPRS,
    *_DELINQUENCY_FLAG_EXPRS,
    "systemic_delinquency_score",
    "total_credit_sources",
)

# Baselines for each cross-table or trend feature, which must perform at least as well to be kept.
CROSS_TABLE_COMPONENTS = {
    "systemic_delinquency_score": (
        "bureau_bal_total_dpd",
        "pos_dpd_month_count",
        "cc_dpd_month_count",
        "inst_late_count",
    ),
    "internal_vs_external_dpd_diff": ("internal_dpd_composite", "bureau_bal_dpd_rate"),
    "pos_dpd_trend": ("pos_avg_dpd",),
    "cc_dpd_trend": ("cc_avg_dpd",),
    "cc_utilization_trend": ("cc_avg_utilization",),
    "credit_request_ratio": ("amt_credit", "prev_avg_credit"),
    "annuity_request_ratio": ("amt_annuity", "prev_avg_annuity"),
    "inst_std_days_late": ("inst_avg_days_late",),
}


def join_history_features(
    applications_df: DataFrame, history_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Clean raw applications and add history features, flags and cross-table features.

    Each DataFrame in ``history_dfs`` must have one row per applicant, so the left joins neither
    drop nor duplicate applications. No values are imputed: if an applicant is missing from a
    source, all of that source's features are null.
    """
    joined_df = derive_columns(
        _join_history_tables(applications_df, history_dfs),
        build_cleaning_exprs(applications_df.schema),
    )
    return derive_columns(joined_df, _HISTORY_FLAG_EXPRS | CROSS_TABLE_FEATURES)


def build_history_for_applicants(
    applicants_df: DataFrame, sources: Tables
) -> DataFrame:
    """Return all history features, with one row per distinct ID in ``applicants_df``.

    The rollups are already partitioned by applicant, so joining them shuffles only the IDs. Wide
    application rows then need a single join with the result instead of one join per source.
    """
    # Pack each source into a struct so the joins copy it whole rather than field by field.
    packed_dfs = (
        features_df.selectExpr(
            APPLICANT_ID, f"struct(* EXCEPT ({APPLICANT_ID})) AS {name}"
        )
        for name, features_df in build_history_features(sources).items()
    )
    joined_df = _join_history_tables(
        applicants_df.select(APPLICANT_ID).distinct(), packed_dfs
    )
    return joined_df.selectExpr(APPLICANT_ID, *(f"{name}.*" for name in HISTORY_TABLES))


def build_history_for_all_applicants(sources: Tables) -> DataFrame:
    """Return all history features for every applicant found in any history table."""
    keyed_dfs = (
        sources[name]
        for name in HISTORY_TABLES
        if APPLICANT_ID in sources[name].columns
    )
    return build_history_for_applicants(
        union_all(df.select(APPLICANT_ID) for df in keyed_dfs).dropna(), sources
    )


def applicant_features(sources: Tables) -> DataFrame:
    """Build the feature table for the labelled applications."""
    applications_df = sources["application_train"]
    return join_history_features(
        applications_df, [build_history_for_applicants(applications_df, sources)]
    )


def build_applicant_history(sources: Tables, keep: Sequence[str] = ()) -> DataFrame:
    """Build the feature table without application fields other than requested amounts and ``keep``."""
    projected_df = sources["application_train"].select(
        APPLICANT_ID, TARGET, *_REQUESTED_AMOUNT_COLUMNS, *keep
    )
    return join_history_features(projected_df, build_history_features(sources).values())


def _join_history_tables(
    applicants_df: DataFrame, history_dfs: Iterable[DataFrame]
) -> DataFrame:
    for features_df in history_dfs:
        applicants_df = applicants_df.join(features_df, APPLICANT_ID, "left")
    return applicants_df
