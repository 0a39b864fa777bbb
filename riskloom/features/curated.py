"""Static list of columns excluded from training by default, grouped by reason."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskloom.sources.schemas import APPLICANT_ID, BUILDING_STATISTICS, TARGET


def _expand_building_columns(
    measures: str, statistics: Iterable[str] = BUILDING_STATISTICS
) -> tuple[str, ...]:
    return tuple(
        f"{measure}_{statistic}"
        for measure in measures.split()
        for statistic in statistics
    )


# Unlike the drop lists generated by exploration, this one is independent of the input data. It
# includes engineered features that are not in the feature table, so they are excluded if added.
CURATED_DROPS_BY_REASON = {
    "high_null": (
        *_expand_building_columns(
            "commonarea nonlivingapartments livingapartments floorsmin years_build"
        ),
        "fondkapremont_mode",
        "own_car_age",
    ),
    "redundant": (
        *_expand_building_columns("apartments livingarea"),
        *_expand_building_columns(
            "floorsmax entrances elevators basementarea nonlivingarea", ("mode", "medi")
        ),
        *_expand_building_columns("years_beginexpluatation landarea", ("avg", "mode")),
        "totalarea_mode",
        "amt_credit",
        "region_rating_client",
        "cnt_fam_members",
        "live_region_not_work_region",
        "obs_60_cnt_social_circle",
        "def_60_cnt_social_circle",
        "internal_dpd_composite",
        "days_since_last_application",
        "has_pos_cash",
        "bureau_loan_count",
        "bureau_total_prolonged",
        "inst_underpay_count",
        "pos_months_count",
        "pos_avg_dpd",
        "pos_max_dpd",
        "pos_avg_dpd_def",
        "cc_avg_dpd",
        "cc_dpd_rate",
        "cc_avg_utilization",
        "cc_max_utilization",
        "cc_max_balance",
        "age_years",
        "employed_years",
        "employment_ratio",
        "ext_source_min",
    ),
    "weak_derived": (
        "internal_vs_external_dpd_diff",
        "credit_request_ratio",
        "annuity_request_ratio",
        "inst_std_days_late",
    ),
    "out_of_range": ("bureau_utilization_ratio", "inst_max_days_late"),
}
CURATED_DROP_LIST = tuple(
    name for names in CURATED_DROPS_BY_REASON.values() for name in names
)


def curate_features(
    features_df: DataFrame, drop_list: Iterable[str] = CURATED_DROP_LIST
) -> DataFrame:
    """Drop the listed columns if present. The applicant ID and target are always kept."""
    return features_df.drop(
        *(name for name in drop_list if name not in (APPLICANT_ID, TARGET))
    )
