"""Audit how replacing a zero divisor with a small floor value affects the ratio features."""

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame

from riskloom.features.history import (
    BUREAU_ROLLUP,
    IS_RECENT_MONTH,
    PREVIOUS_APPLICATIONS_ROLLUP,
)
from riskloom.functions.cleaning import clean_table
from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import (
    is_below_floor,
    floored_ratio,
    guarded_ratio,
    alias_exprs,
)
from riskloom.operators.melt import lookup_by_position
from riskloom.operators.rollup import Rollup, maximum, mean, only, trend
from riskloom.operators.summaries import summarize_columns
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import Tables

RATIO_SOURCE_TABLES = (
    "application_train",
    "bureau",
    "previous_application",
    "credit_card_balance",
)
RATIO_VARIANTS: dict[str, Callable[[str, str], str]] = {
    "floored": floored_ratio,
    "guarded": guarded_ratio,
}

# Applicant-level ratios, mapped to their (dividend, divisor) columns.
_APPLICANT_RATIOS = {
    "bureau_utilization_ratio": ("bureau_total_debt", "bureau_total_credit"),
    "credit_request_ratio": ("amt_credit", "prev_avg_credit"),
    "annuity_request_ratio": ("amt_annuity", "prev_avg_annuity"),
}

# Credit card utilization is computed per month, then aggregated per applicant.
_CARD_BALANCE = "amt_balance"
_CARD_LIMIT = "amt_credit_limit_actual"
_CARD_MEASURES = {
    "cc_avg_utilization": mean,
    "cc_max_utilization": maximum,
    "cc_utilization_trend": lambda ratio: trend(ratio, IS_RECENT_MONTH),
}

_REPORTED_STATISTICS = {
    "n": "n_values",
    "min": "min_value",
    "max": "max_value",
    "abs_corr": "abs(target_corr)",
}


def compute_ratio_variants(sources: Tables) -> DataFrame:
    """Compute ``_floored``, ``_guarded`` and ``_affected`` columns per applicant and ratio feature.

    ``_floored`` matches the feature table. ``_guarded`` treats a ratio as null if its divisor is
    below the floor. ``_affected`` is 1 for applicants with such a divisor and null otherwise.
    """
    card_aggs = {}
    for name, agg_fn in _CARD_MEASURES.items():
        card_aggs[f"{name}_affected"] = maximum(only(is_below_floor(_CARD_LIMIT), "1"))
        for variant, ratio_fn in RATIO_VARIANTS.items():
            card_aggs[f"{name}_{variant}"] = agg_fn(
                ratio_fn(_CARD_BALANCE, _CARD_LIMIT)
            )
    applicant_exprs = {}
    for name, (dividend, divisor) in _APPLICANT_RATIOS.items():
        applicant_exprs[f"{name}_affected"] = only(is_below_floor(divisor), "1")
        applicant_exprs |= {
            f"{name}_{variant}": ratio_fn(dividend, divisor)
            for variant, ratio_fn in RATIO_VARIANTS.items()
        }

    rollups = {
        "bureau": BUREAU_ROLLUP,
        "previous_application": PREVIOUS_APPLICATIONS_ROLLUP,
        "credit_card_balance": Rollup(APPLICANT_ID, card_aggs),
    }
    joined_df = clean_table(sources["application_train"])
    for table_name, rollup in rollups.items():
        joined_df = joined_df.join(
            rollup.apply(clean_table(sources[table_name])), APPLICANT_ID, "left"
        )
    return joined_df.selectExpr(
        APPLICANT_ID, TARGET, *alias_exprs(applicant_exprs), *card_aggs
    )


def audit_zero_divisors(sources: Tables) -> DataFrame:
    """Report each ratio's affected applicants and per-variant count, range and target correlation."""
    feature_variants = list(
        product(_APPLICANT_RATIOS | _CARD_MEASURES, (*RATIO_VARIANTS, "affected"))
    )
    columns = ["_".join(pair) for pair in feature_variants]
    summary_df = summarize_columns(
        materialize(compute_ratio_variants(sources)), TARGET, columns
    )
    features, variants = zip(*feature_variants)
    labeled_df = summary_df.selectExpr(
        "*",
        f"{lookup_by_position(features)} AS feature",
        f"{lookup_by_position(variants)} AS form",
    )
    agg_exprs = {"n_affected": "max(IF(form = 'affected', n_values, NULL))"} | {
        f"{name}_{variant}": f"max(IF(form = '{variant}', {statistic}, NULL))"
        for name, statistic in _REPORTED_STATISTICS.items()
        for variant in RATIO_VARIANTS
    }
    return aggregate(labeled_df, ["feature"], agg_exprs)
