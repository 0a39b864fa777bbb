"""Validation and profiling queries for the joined feature table.

Per-column statistics are computed separately for application and history columns to avoid
shuffling wide rows: the former need no join, and the latter join little more than the target.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import CROSS_TABLE_COMPONENTS, HISTORY_FLAGS
from riskloom.features.application import add_ext_source_mean
from riskloom.features.presence import build_history_flags
from riskloom.functions.columns import all_columns, numeric_columns
from riskloom.functions.expressions import as_double
from riskloom.operators.correlation import compute_pairwise_correlations
from riskloom.operators.melt import melt, melt_columnar, union_melted
from riskloom.operators.quantiles import compute_approx_quantiles
from riskloom.operators.summaries import summarize_columns
from riskloom.plans.exploration import (
    compute_feature_correlations,
    run_exploration,
    run_joined_profile,
)
from riskloom.plans.selection import DECISIONS, run_feature_selection
from riskloom.profiling import (
    divisors,
    ranking,
    redundancy,
    selection,
    signal,
    structure,
    validation,
)
from riskloom.profiling.origins import HISTORY_PREFIXES
from riskloom.queries.inputs import (
    load_cleaned_applications,
    load_joined_features,
    load_joined_history,
)
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_COLUMNS,
    EXTERNAL_SCORES,
    TARGET,
)
from riskloom.sources.scratch import materialize, create_scratch_folder
from riskloom.sources.tables import read_sources

CLIPPING_LEVELS = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's type, name group and source, flagging numerically encoded categoricals."""
    return structure.column_inventory(
        _summarize_selected_columns(spark, data_dir, all_columns)
    )


def missingness_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each missing-history flag against the null rate of its source's features."""
    return validation.check_missingness(load_joined_history(spark, data_dir))


def feature_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check aggregated features against their expected ranges."""
    return validation.check_ranges(load_joined_history(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each applicant's values that violate a plausibility rule, for inspection."""
    return validation.find_implausible_values(load_joined_features(spark, data_dir))


def zero_divisor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how zero-credit denominators distort each ratio feature versus leaving it null."""
    return divisors.audit_zero_divisors(
        read_sources(spark, data_dir, divisors.RATIO_SOURCE_TABLES)
    )


def history_flag_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether having no records in a history source predicts default."""
    flags = build_history_flags(read_sources(spark, data_dir)).select(
        TARGET, *HISTORY_FLAGS
    )
    return signal.history_flag_signal(summarize_columns(materialize(flags), TARGET))


def no_history_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicant counts and default rates by number of missing history sources."""
    return signal.no_history_segments(
        build_history_flags(read_sources(spark, data_dir))
    )


def joined_target_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by correlation with the target and label each with its source."""
    summary = _summarize_selected_columns(spark, data_dir, numeric_columns)
    return ranking.rank_features_with_source(
        ranking.get_target_correlations_from_summary(summary)
    )


def key_feature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target correlation ranks for the delinquency features expected to matter most."""
    return ranking.get_feature_ranks(joined_target_ranking(spark, data_dir))


def history_separation_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 history features by class separation, with their correlation ranks."""
    history = materialize(load_joined_history(spark, data_dir))
    summary = summarize_columns(history, TARGET, numeric_columns(history))
    return ranking.rank_history_by_separation(materialize(summary))


def cross_features_vs_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross-table or trend feature with its components by target correlation."""
    comparison_columns = ranking.get_comparison_columns(CROSS_TABLE_COMPONENTS)
    history = materialize(
        load_joined_history(spark, data_dir).select(TARGET, *comparison_columns)
    )
    summary = summarize_columns(history, TARGET, comparison_columns)
    return ranking.evaluate_cross_table_features(
        ranking.get_target_correlations_from_summary(summary)
    )


def joined_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all pairwise correlations in the joined table."""
    return redundancy.get_pairwise_correlations(
        compute_feature_correlations(load_joined_features(spark, data_dir))
    )


def joined_redundant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated pairs across all sources and the feature to keep from each."""
    correlations = materialize(
        compute_feature_correlations(load_joined_features(spark, data_dir))
    )
    return redundancy.add_source_groups(redundancy.find_redundant_pairs(correlations))


def redundancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of highly correlated features and the feature to keep from each."""
    correlations = materialize(
        compute_feature_correlations(load_joined_features(spark, data_dir))
    )
    return redundancy.find_redundancy_clusters(correlations)


def within_source_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate features derived from the same history table."""
    features = load_joined_history(spark, data_dir)
    aggregate_columns = numeric_columns(
        features, prefix=tuple(HISTORY_PREFIXES.values())
    )
    return redundancy.find_within_source_redundancy(
        compute_pairwise_correlations(features, aggregate_columns)
    )


def delinquency_signal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how delinquency features correlate with each other and with the external scores."""
    features = add_ext_source_mean(
        load_joined_history(spark, data_dir, EXTERNAL_SCORES)
    )
    columns = [*redundancy.SCORE_FEATURES, *redundancy.DELINQUENCY_FEATURES]
    return redundancy.check_delinquency_overlap(
        compute_pairwise_correlations(features, columns)
    )


def delinquency_correlation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot delinquency feature correlations into a square matrix for a heatmap."""
    features = load_joined_history(spark, data_dir)
    columns = redundancy.DELINQUENCY_FEATURES
    return redundancy.pivot_correlations(
        compute_pairwise_correlations(features, columns)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's clipping bounds and median to within 0.001 relative rank error."""
    applications = load_cleaned_applications(spark, data_dir)
    history = load_joined_history(spark, data_dir)
    application_columns = numeric_columns(applications, without=[APPLICANT_ID, TARGET])
    history_columns = numeric_columns(history, without=APPLICATION_COLUMNS)
    melted_parts = [
        (
            melt_columnar(applications, map(as_double, application_columns)),
            len(application_columns),
        ),
        (melt(history, map(as_double, history_columns)), len(history_columns)),
    ]
    quantiles = compute_approx_quantiles(
        union_melted(melted_parts),
        application_columns + history_columns,
        CLIPPING_LEVELS,
    )
    return quantiles.withColumnRenamed("column_name", "feature")


def joined_drop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List joined table columns to drop as weak, redundant or out of range."""
    features = materialize(load_joined_features(spark, data_dir))
    correlations = materialize(compute_feature_correlations(features))
    return selection.joined_drop_list(
        ranking.evaluate_cross_table_features(
            ranking.get_target_correlations_from_matrix(correlations)
        ),
        redundancy.find_redundant_pairs(correlations),
        validation.check_ranges(features),
    )


def final_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the selected feature table and return the selection decision for each column."""
    return run_feature_selection(
        spark, data_dir, create_scratch_folder(spark, "selection")
    )[DECISIONS]


def joined_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all joined table profiling reports in one job and return a per-column overview."""
    outputs = run_joined_profile(
        spark, data_dir, create_scratch_folder(spark, "joined-profile")
    )
    return outputs["joined_overview"]


def exploration_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the application and joined table profiling reports and return the headline metrics."""
    return run_exploration(
        spark, data_dir, create_scratch_folder(spark, "exploration")
    )["headline"]


def exploration_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profiling reports and return key metrics, conclusions and drop lists by section."""
    return run_exploration(
        spark, data_dir, create_scratch_folder(spark, "exploration")
    )["digest"]


def _summarize_selected_columns(
    spark: SparkSession, data_dir: str, column_selector: Callable[..., list[str]]
) -> DataFrame:
    """Summarize the application and history columns returned by ``column_selector``."""
    applications = load_cleaned_applications(spark, data_dir)
    history = load_joined_history(spark, data_dir)
    application_columns = column_selector(applications)
    history_columns = column_selector(history, without=APPLICATION_COLUMNS)
    materialized_history = materialize(history.selectExpr(TARGET, *history_columns))
    summary_parts = [
        (
            summarize_columns(applications, TARGET, application_columns),
            len(application_columns),
        ),
        (
            summarize_columns(materialized_history, TARGET, history_columns),
            len(history_columns),
        ),
    ]
    return union_melted(summary_parts)
