"""Feature selection: use the profiling results to decide which columns to drop, and record why."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import is_any_of, round_for_comparison
from riskloom.operators.keyed import union_all
from riskloom.profiling.ranking import DROP_CANDIDATE
from riskloom.profiling.structure import DROP_RECOMMENDATION
from riskloom.profiling.validation import FAIL
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import create_literal_table

MOSTLY_NULL_PCT = 80
KEEP_DECISIONS = ("informative_flag", "unlisted")


def application_drop_list(
    null_profile_df: DataFrame, redundant_pairs_df: DataFrame
) -> DataFrame:
    """List the application columns to drop: mostly null, redundant, or the row identifier."""
    identifier_df = create_literal_table(
        null_profile_df.sparkSession, [(APPLICANT_ID,)], "column_name string"
    )
    return _deduplicate_drop_reasons(
        {
            "high_null": null_profile_df.filter(f"advice = '{DROP_RECOMMENDATION}'"),
            "redundant": _get_redundant_columns(redundant_pairs_df),
            "identifier": identifier_df,
        }
    )


def joined_drop_list(
    cross_table_eval_df: DataFrame,
    redundant_pairs_df: DataFrame,
    range_check_df: DataFrame,
) -> DataFrame:
    """List the joined columns to drop: weaker than their components, redundant, or out of range."""
    weak_features_df = cross_table_eval_df.filter(
        f"recommendation = '{DROP_CANDIDATE}'"
    )
    return _deduplicate_drop_reasons(
        {
            "weak_derived": weak_features_df.selectExpr("feature AS column_name"),
            "redundant": _get_redundant_columns(redundant_pairs_df),
            "out_of_range": range_check_df.filter(f"status = '{FAIL}'"),
        }
    )


def build_feature_decisions(
    null_rates_df: DataFrame,
    flag_signal_df: DataFrame,
    application_drops_df: DataFrame,
    joined_drops_df: DataFrame,
) -> DataFrame:
    """Decide whether to keep or drop each ``(column_name, null_pct)`` entry in ``null_rates_df``.

    Informative flags are always kept, even if they appear on either drop list.
    """
    candidates_df = null_rates_df.filter(f"column_name != '{TARGET}'")
    informative_df = flag_signal_df.filter("informative")
    decisions_df = _deduplicate_drop_reasons(
        {
            "informative_flag": informative_df.selectExpr("flag_name AS column_name"),
            "application_list": application_drops_df,
            "joined_list": joined_drops_df,
            "mostly_null": candidates_df.filter(f"null_pct > {MOSTLY_NULL_PCT}"),
            "unlisted": candidates_df,
        }
    )
    return decisions_df.join(candidates_df, "column_name", "left_semi").selectExpr(
        "column_name",
        "reason AS decision",
        f"{is_any_of('reason', KEEP_DECISIONS)} AS kept",
    )


def _get_redundant_columns(redundant_pairs_df: DataFrame) -> DataFrame:
    """Return each non-preferred column with the preferred column it correlates with most."""
    redundant_df = redundant_pairs_df.selectExpr(
        "IF(preferred = column_1, column_2, column_1) AS column_name",
        f"-{round_for_comparison('abs_corr')} AS distance",
        "preferred",
    )
    agg_exprs = {"kept_instead": "min(struct(distance, preferred)).preferred"}
    return aggregate(redundant_df, ["column_name"], agg_exprs)


def _deduplicate_drop_reasons(dfs_by_reason: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``(column_name, reason, kept_instead)`` row per column, using its first reason."""
    reasons_df = union_all(
        df.selectExpr(
            "column_name",
            f"{priority} AS priority",
            f"'{reason}' AS reason",
            (
                "kept_instead"
                if "kept_instead" in df.columns
                else "string(NULL) AS kept_instead"
            ),
        )
        for priority, (reason, df) in enumerate(dfs_by_reason.items())
    )
    agg_exprs = {
        name: f"min_by({name}, priority)" for name in ("reason", "kept_instead")
    }
    return aggregate(reasons_df, ["column_name"], agg_exprs)
