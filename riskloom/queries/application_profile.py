"""Profiling queries for the labelled application table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import ENGINEERED_COMPONENTS
from riskloom.functions.columns import numeric_columns, get_string_columns
from riskloom.operators.correlation import compute_pairwise_correlations
from riskloom.operators.summaries import count_categories, summarize_columns
from riskloom.plans.exploration import (
    compute_feature_correlations,
    run_application_profile,
)
from riskloom.profiling import (
    categories,
    ranking,
    redundancy,
    selection,
    signal,
    structure,
)
from riskloom.queries.inputs import (
    load_cleaned_applications,
    load_engineered_applications,
)
from riskloom.session import run_concurrently
from riskloom.sources.schemas import APPLICANT_ID, EXTERNAL_SCORES, TARGET
from riskloom.sources.scratch import materialize, create_scratch_folder
from riskloom.sources.tables import read_source


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts per column with a recommended action."""
    return structure.null_profile(
        summarize_columns(load_cleaned_applications(spark, data_dir))
    )


def numeric_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's min and max, flagging negative amounts and implausible ages."""
    applications = load_cleaned_applications(spark, data_dir)
    summary = summarize_columns(applications, columns=numeric_columns(applications))
    return structure.compute_numeric_extremes(summary)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per string column to identify those that need target encoding."""
    applications = load_cleaned_applications(spark, data_dir)
    counts = count_categories(applications)
    return categories.compute_category_cardinality(
        counts, get_string_columns(applications)
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each category, flagging likely placeholder values."""
    return categories.compute_category_frequencies(
        count_categories(load_cleaned_applications(spark, data_dir))
    )


def rare_categories_to_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's string columns with rare categories grouped into 'Other'."""
    applications = load_cleaned_applications(spark, data_dir)
    categorical_df = applications.selectExpr(
        APPLICANT_ID, *get_string_columns(applications)
    )
    return categories.group_rare_categories(categorical_df, APPLICANT_ID)


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate per category, flagging high-risk, low-risk and rare categories."""
    counts = count_categories(load_cleaned_applications(spark, data_dir), TARGET)
    return categories.compute_category_default_rates(counts)


def category_spread_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five string columns with the widest default rate spread across categories."""
    return categories.rank_by_default_rate_spread(
        count_categories(load_cleaned_applications(spark, data_dir), TARGET)
    )


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and the positive class weight for training."""
    return signal.compute_class_balance(
        read_source(spark, data_dir, "application_train")
    )


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by the separation between their class means."""
    return signal.class_separation(
        signal.summarize_numeric_columns(load_cleaned_applications(spark, data_dir))
    )


def skewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly skewed numeric features with their tail statistics."""
    applications = load_cleaned_applications(spark, data_dir)
    return signal.find_skewed_features(
        applications, signal.summarize_numeric_columns(applications)
    )


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class density curves for the most discriminative features and external scores."""
    applications = load_cleaned_applications(spark, data_dir)
    return signal.compute_class_density_curves(
        applications, signal.summarize_numeric_columns(applications)
    )


def external_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null rates, class means and pairwise correlations of the three external scores."""
    applications = load_cleaned_applications(spark, data_dir)
    return signal.profile_external_scores(
        summarize_columns(applications, TARGET, EXTERNAL_SCORES),
        compute_pairwise_correlations(applications, EXTERNAL_SCORES),
    )


def flag_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates between the 0 and 1 values of each numeric flag."""
    applications = read_source(spark, data_dir, "application_train")
    flag_columns = numeric_columns(applications, prefix=signal.FLAG_PREFIX)
    return signal.compute_flag_signal(
        summarize_columns(applications, TARGET, flag_columns)
    )


def application_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank application and engineered features by correlation with the target."""
    summary = signal.summarize_numeric_columns(
        load_engineered_applications(spark, data_dir)
    )
    return ranking.rank_by_target_correlation(
        ranking.get_target_correlations_from_summary(summary)
    )


def engineered_vs_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the target correlation of each engineered feature with that of its components."""
    comparison_columns = ranking.get_comparison_columns(ENGINEERED_COMPONENTS)
    summary = summarize_columns(
        load_engineered_applications(spark, data_dir), TARGET, comparison_columns
    )
    return ranking.evaluate_engineered_features(
        ranking.get_target_correlations_from_summary(summary)
    )


def application_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all pairwise correlations among application and engineered features."""
    correlations = compute_feature_correlations(
        load_engineered_applications(spark, data_dir)
    )
    return redundancy.get_pairwise_correlations(correlations)


def application_redundant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated application feature pairs and the feature to keep from each."""
    correlations = compute_feature_correlations(
        load_engineered_applications(spark, data_dir)
    )
    return redundancy.find_redundant_pairs(materialize(correlations))


def named_group_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for collinearity within predefined groups of related columns."""
    related_columns = [
        name for group in redundancy.RELATED_COLUMN_GROUPS.values() for name in group
    ]
    correlations = compute_pairwise_correlations(
        load_cleaned_applications(spark, data_dir), related_columns
    )
    return redundancy.get_group_correlations(correlations)


def application_drop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List application columns to drop, each with its highest-priority reason."""
    null_stats, redundant_pairs = run_concurrently(
        spark,
        lambda: materialize(null_profile(spark, data_dir)),
        lambda: application_redundant_pairs(spark, data_dir),
    )
    return selection.application_drop_list(null_stats, redundant_pairs)


def application_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all application profiling reports in one job and return a per-column overview."""
    outputs = run_application_profile(
        spark, data_dir, create_scratch_folder(spark, "application-profile")
    )
    return outputs["application_overview"]
