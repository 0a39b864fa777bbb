"""Rank features by their correlation with the target (loan default).

``target_corr_df`` has one ``(column_name, position, n_values, abs_corr)`` row per feature, plus one
for the target. It is derived from a column summary, or from the correlation matrix if that has
already been computed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.features.applicant import CROSS_TABLE_COMPONENTS
from riskloom.features.application import ENGINEERED_COMPONENTS
from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import (
    rank_descending,
    is_any_of,
    round_for_comparison,
)
from riskloom.operators.summaries import NUMERIC
from riskloom.profiling.origins import APPLICATION_GROUP, ranking_group_sql
from riskloom.profiling.signal import class_separation
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_COLUMNS, TARGET
from riskloom.sources.tables import create_literal_table

KEEP, DROP_CANDIDATE = "KEEP", "DROP candidate"

# Sanity check: these features should rank high if the history was aggregated correctly.
KEY_HISTORY_FEATURES = (
    "inst_late_rate",
    "bureau_bal_worst_ever_status",
    "systemic_delinquency_score",
    "internal_vs_external_dpd_diff",
)


def get_target_correlations_from_summary(summary_df: DataFrame) -> DataFrame:
    """Return each numeric column's absolute target correlation without computing the full matrix."""
    return summary_df.filter(
        f"kind = '{NUMERIC}' AND column_name != '{APPLICANT_ID}'"
    ).selectExpr("column_name", "position", "n_values", "abs(target_corr) AS abs_corr")


def get_target_correlations_from_matrix(corr_df: DataFrame) -> DataFrame:
    """Extract each column's absolute target correlation from a correlation matrix."""
    target_is_first = f"column_1 = '{TARGET}'"
    return corr_df.filter(f"'{TARGET}' IN (column_1, column_2)").selectExpr(
        f"IF({target_is_first}, column_2, column_1) AS column_name",
        f"IF({target_is_first}, position_2, position_1) AS position",
        "n_pairs AS n_values",
        "abs(correlation) AS abs_corr",
    )


def rank_by_target_correlation(target_corr_df: DataFrame) -> DataFrame:
    """Rank features by descending absolute target correlation. The target itself ranks first."""
    return target_corr_df.selectExpr(
        "column_name AS feature",
        "n_values AS n_pairs",
        "abs_corr",
        f"{rank_descending(round_for_comparison('abs_corr'), 'column_name')} AS corr_rank",
    )


def rank_features_with_source(target_corr_df: DataFrame) -> DataFrame:
    """Rank features, adding each one's source group and a separate rank among history features."""
    ranked_df = rank_by_target_correlation(target_corr_df).selectExpr(
        "feature",
        f"{ranking_group_sql('feature')} AS source_group",
        "abs_corr",
        "corr_rank",
    )
    is_history = f"source_group != '{APPLICATION_GROUP}'"
    running_history_count = f"int(count_if({is_history}) OVER (ORDER BY corr_rank))"
    return ranked_df.selectExpr(
        "*", f"IF({is_history}, {running_history_count}, NULL) AS history_rank"
    )


def get_top_history_features(ranking_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top history features from the output of ``rank_features_with_source``."""
    return ranking_df.filter(f"history_rank <= {top_n}")


def get_feature_ranks(
    ranking_df: DataFrame, features: Sequence[str] = KEY_HISTORY_FEATURES
) -> DataFrame:
    """Look up the given features in a ranking, returning nulls for any that are missing."""
    requested_df = create_literal_table(
        ranking_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return requested_df.join(broadcast(ranking_df), "feature", "left")


def rank_history_by_separation(summary_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top history features by class separation, along with their correlation rank."""
    history_df = summary_df.filter(
        f"NOT {is_any_of('column_name', APPLICATION_COLUMNS)}"
    )
    corr_ranking_df = rank_by_target_correlation(
        get_target_correlations_from_summary(history_df)
    )
    ranks_df = corr_ranking_df.selectExpr("feature", "corr_rank AS history_rank")
    top_features_df = class_separation(history_df).filter(f"separation_rank <= {top_n}")
    return top_features_df.join(broadcast(ranks_df), "feature")


def evaluate_engineered_features(target_corr_df: DataFrame) -> DataFrame:
    """Flag engineered features whose target correlation strictly exceeds that of every component."""
    outperforms = f"{round_for_comparison('abs_corr')} > {round_for_comparison('best_component_corr')}"
    comparison_df = compare_with_components(target_corr_df, ENGINEERED_COMPONENTS)
    return comparison_df.selectExpr(
        "*", f"coalesce({outperforms}, false) AS outperforms"
    )


def evaluate_cross_table_features(target_corr_df: DataFrame) -> DataFrame:
    """Recommend keeping or dropping each cross-table or trend feature.

    A feature is kept if its target correlation is at least its best component's, to 4 decimals.
    """
    should_keep = f"{round_for_comparison('abs_corr', 4)} >= {round_for_comparison('best_component_corr', 4)}"
    comparison_df = compare_with_components(target_corr_df, CROSS_TABLE_COMPONENTS)
    recommendation = (
        f"IF({should_keep}, '{KEEP}', '{DROP_CANDIDATE}') AS recommendation"
    )
    return comparison_df.selectExpr("*", recommendation)


def compare_with_components(
    target_corr_df: DataFrame, components: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each derived feature's target correlation alongside that of its best component."""
    rows = [
        (feature, name)
        for feature, columns in components.items()
        for name in (feature, *columns)
    ]
    mapping_df = create_literal_table(
        target_corr_df.sparkSession, rows, "feature string, column_name string"
    )
    agg_exprs = {
        "abs_corr": "max(IF(column_name = feature, abs_corr, NULL))",
        "best_component_corr": "max(IF(column_name != feature, abs_corr, NULL))",
    }
    return aggregate(
        mapping_df.join(broadcast(target_corr_df), "column_name", "left"),
        ["feature"],
        agg_exprs,
    )


def get_comparison_columns(components: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the sorted names of all columns used by ``compare_with_components``."""
    return sorted({*components}.union(*components.values()))
