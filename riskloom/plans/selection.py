"""Data-driven feature selection, as an alternative to the fixed curated list."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import applicant_features
from riskloom.features.application import ENGINEERED_FEATURES, add_engineered_features
from riskloom.features.curated import curate_features
from riskloom.functions.expressions import is_any_of
from riskloom.operators.summaries import summarize_columns
from riskloom.plans.exploration import compute_feature_correlations
from riskloom.profiling import (
    ranking,
    redundancy,
    selection,
    signal,
    structure,
    validation,
)
from riskloom.session import run_concurrently
from riskloom.sources.publishing import publication
from riskloom.sources.schemas import APPLICATION_COLUMNS, TARGET
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import Tables, checked_sources, write_table

DECISIONS = "feature_decisions"
SELECTED = "selected_features"


def run_feature_selection(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Tables:
    """Write a keep/drop decision per column, and the feature table without the dropped columns."""
    features = materialize(applicant_features(checked_sources(spark, input_dir)))
    with publication(spark, output_dir) as folder:
        decisions = write_table(select_features(features), folder, DECISIONS)
        drop_list = [row.column_name for row in decisions.filter("NOT kept").collect()]
        selected = write_table(curate_features(features, drop_list), folder, SELECTED)
        return {DECISIONS: decisions, SELECTED: selected}


def select_features(features: DataFrame) -> DataFrame:
    """Build both drop lists from a materialized feature table and combine them into decisions.

    The feature table contains the cleaned applications, so both lists share one correlation matrix.
    """
    summary, correlations = run_concurrently(
        features.sparkSession,
        lambda: materialize(summarize_columns(features, TARGET)),
        lambda: materialize(
            compute_feature_correlations(add_engineered_features(features))
        ),
    )
    application_correlations = redundancy.filter_correlations(
        correlations, [*APPLICATION_COLUMNS, *ENGINEERED_FEATURES]
    )
    application_drops = selection.application_drop_list(
        structure.null_profile(
            summary.filter(is_any_of("column_name", APPLICATION_COLUMNS))
        ),
        redundancy.find_redundant_pairs(application_correlations),
    )
    joined_correlations = redundancy.filter_correlations(correlations, features.columns)
    joined_drops = selection.joined_drop_list(
        ranking.evaluate_cross_table_features(
            ranking.get_target_correlations_from_matrix(joined_correlations)
        ),
        redundancy.find_redundant_pairs(joined_correlations),
        validation.check_ranges(features),
    )
    null_profile = summary.selectExpr(
        "column_name", f"{structure.NULL_PCT} AS null_pct"
    )
    flag_signal = signal.history_flag_signal(summary)
    return selection.build_feature_decisions(
        null_profile, flag_signal, application_drops, joined_drops
    )
