"""Profile the application table and the joined feature table, and write the reports.

Column summaries, category counts and pairwise correlations are computed once per table. Reports are
derived from them concurrently, so adding a report does not add another scan of the data.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import applicant_features
from riskloom.features.application import add_engineered_features, add_ext_source_mean
from riskloom.functions.cleaning import clean_table
from riskloom.functions.columns import aggregate, numeric_columns, get_string_columns
from riskloom.operators.correlation import compute_pairwise_correlations
from riskloom.operators.keyed import union_all
from riskloom.operators.summaries import count_categories, summarize_columns
from riskloom.plans.digest import build_exploration_digest, write_exploration_summary
from riskloom.plans.feature_table import FEATURE_TABLE
from riskloom.profiling import (
    audits,
    categories,
    divisors,
    ranking,
    redundancy,
    selection,
    signal,
    structure,
    validation,
)
from riskloom.session import run_concurrently
from riskloom.sources.publishing import publication
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.scratch import materialize, scratch_scope
from riskloom.sources.tables import (
    Tables,
    read_validated_source,
    checked_sources,
    read_table,
    write_table,
    write_tables,
)

DROP_LISTS = ("application_drop_list", "joined_drop_list")

log = logging.getLogger(__name__)


def run_application_profile(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Tables:
    """Write the profiling reports for the application table only."""
    applications = read_validated_source(spark, input_dir, "application_train")
    with scratch_scope(), publication(spark, output_dir) as folder:
        return profile_applications(applications, folder)


def run_joined_profile(spark: SparkSession, input_dir: str, output_dir: str) -> Tables:
    """Write quality checks and profiling reports for the joined feature table, before imputation."""
    sources = checked_sources(spark, input_dir)
    with scratch_scope(), publication(spark, output_dir) as folder:
        features = materialize(applicant_features(sources))
        return profile_joined(sources["application_train"], features, folder)


def run_exploration(spark: SparkSession, input_dir: str, output_dir: str) -> Tables:
    """Write the feature table, both sets of reports, and the ``headline`` and ``digest`` tables."""
    sources = checked_sources(spark, input_dir)
    applications = sources["application_train"]

    def build_and_profile_features(folder: str) -> Tables:
        features = write_table(applicant_features(sources), folder, FEATURE_TABLE)
        return profile_joined(applications, features, folder)

    with scratch_scope(), publication(spark, output_dir) as folder:
        application_reports, joined_reports = run_concurrently(
            spark,
            partial(profile_applications, applications, folder),
            partial(build_and_profile_features, folder),
        )
        reports = application_reports | joined_reports
        reports["headline"] = write_table(
            _build_headline_metrics(reports), folder, "headline"
        )
        reports["digest"] = write_table(
            build_exploration_digest(reports), folder, "digest"
        )
        write_exploration_summary(reports["digest"], folder)
        return reports


def run_value_audit(spark: SparkSession, input_dir: str, output_dir: str) -> Tables:
    """Report all implausible values and the effect of zero divisors on the ratio features."""
    sources = checked_sources(spark, input_dir)
    report_builders = {
        "implausible_values": lambda: validation.find_implausible_values(
            applicant_features(sources)
        ),
        "zero_divisor_audit": lambda: divisors.audit_zero_divisors(sources),
    }
    with scratch_scope(), publication(spark, output_dir) as folder:
        return _write_findings(spark, report_builders, folder)


def read_drop_lists(spark: SparkSession, report_dir: str) -> list[str]:
    """Return the columns an exploration run recommends dropping, excluding informative flags."""
    drop_candidates = union_all(
        read_table(spark, report_dir, name) for name in DROP_LISTS
    )
    informative_flags = read_table(spark, report_dir, "history_flag_signal").filter(
        "informative"
    )
    to_drop = drop_candidates.select("column_name").subtract(
        informative_flags.select("flag_name")
    )
    return sorted(row.column_name for row in to_drop.collect())


def compute_feature_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise correlations for all numeric columns except the applicant ID."""
    return compute_pairwise_correlations(
        df, numeric_columns(df, without=[APPLICANT_ID])
    )


def profile_applications(applications: DataFrame, folder: str) -> Tables:
    """Write all reports for the raw applications, plus the per-column ``application_overview``."""
    spark = applications.sparkSession
    cleaned = clean_table(applications)
    string_columns = get_string_columns(applications)

    def compute_summary_and_quantiles() -> tuple[DataFrame, signal.TailQuantiles]:
        summary = materialize(summarize_columns(cleaned, TARGET))
        return summary, signal.compute_tail_quantiles(cleaned, summary)

    (summary, tail_quantiles), category_counts, correlations = run_concurrently(
        spark,
        compute_summary_and_quantiles,
        lambda: materialize(count_categories(cleaned, TARGET)),
        lambda: materialize(
            compute_feature_correlations(add_engineered_features(cleaned))
        ),
    )
    target_correlations = ranking.get_target_correlations_from_matrix(correlations)
    null_profile = structure.null_profile(summary)
    redundant_pairs = redundancy.find_redundant_pairs(correlations)
    report_builders = {
        "class_density_curves": lambda: signal.compute_class_density_curves(
            cleaned, summary, tail_quantiles
        ),
        "skewed_features": lambda: signal.find_skewed_features(
            cleaned, summary, tail_quantiles
        ),
        "duplicate_ids": lambda: audits.count_duplicate_keys(
            {"application_train": applications}
        ),
        "type_counts": lambda: structure.count_column_types(summary),
        "application_columns": lambda: structure.column_inventory(summary),
        "null_profile": lambda: null_profile,
        "null_buckets": lambda: structure.count_columns_by_null_bucket(summary),
        "numeric_extremes": lambda: structure.compute_numeric_extremes(summary),
        "category_cardinality": lambda: categories.compute_category_cardinality(
            category_counts, string_columns
        ),
        "category_value_counts": lambda: categories.compute_category_frequencies(
            category_counts
        ),
        "target_balance": lambda: signal.compute_class_balance(applications),
        "class_separation": lambda: signal.class_separation(summary),
        "external_score_profile": lambda: signal.profile_external_scores(
            summary, correlations
        ),
        "flag_signal": lambda: signal.compute_flag_signal(summary),
        "category_default_rates": lambda: categories.compute_category_default_rates(
            category_counts
        ),
        "category_spread_top5": lambda: categories.rank_by_default_rate_spread(
            category_counts
        ),
        "application_target_correlation": lambda: ranking.rank_by_target_correlation(
            target_correlations
        ),
        "application_correlation_matrix": lambda: redundancy.get_pairwise_correlations(
            correlations
        ),
        "application_redundant_pairs": lambda: redundant_pairs,
        "named_group_correlations": lambda: redundancy.get_group_correlations(
            correlations
        ),
        "engineered_vs_components": lambda: ranking.evaluate_engineered_features(
            target_correlations
        ),
        "application_drop_list": lambda: selection.application_drop_list(
            null_profile, redundant_pairs
        ),
    }
    reports = _write_findings(spark, report_builders, folder)
    overview = _join_findings_by_column(
        summary.select("column_name", "kind"),
        reports["null_profile"].select("column_name", "null_pct"),
        reports["numeric_extremes"].select("column_name", "min_value", "max_value"),
        reports["category_cardinality"].select("column_name", "n_unique"),
        reports["class_separation"].select("feature", "norm_diff"),
        reports["application_target_correlation"].select("feature", "abs_corr"),
        reports["application_drop_list"].selectExpr(
            "column_name", "reason AS drop_reason"
        ),
    )
    return reports | write_tables(spark, {"application_overview": overview}, folder)


def profile_joined(applications: DataFrame, features: DataFrame, folder: str) -> Tables:
    """Write all reports for a materialized feature table, plus the per-column ``joined_overview``.

    Failed checks are written and logged, and do not stop the run.
    """
    spark = features.sparkSession
    summary, range_checks, all_correlations = run_concurrently(
        spark,
        lambda: materialize(summarize_columns(features, TARGET)),
        lambda: materialize(validation.check_ranges(features)),
        lambda: materialize(
            compute_feature_correlations(add_ext_source_mean(features))
        ),
    )
    correlations = redundancy.filter_correlations(all_correlations, features.columns)
    target_correlations = ranking.get_target_correlations_from_matrix(correlations)
    ranked = ranking.rank_features_with_source(target_correlations)
    cross_table_eval = ranking.evaluate_cross_table_features(target_correlations)
    redundant_pairs = redundancy.find_redundant_pairs(correlations)
    report_builders = {
        "row_count_check": lambda: validation.check_row_count(applications, features),
        "missingness_consistency_check": lambda: validation.check_missingness(features),
        "feature_range_check": lambda: range_checks,
        "column_inventory": lambda: structure.column_inventory(summary),
        "joined_target_ranking": lambda: ranked,
        "top_history_features": lambda: ranking.get_top_history_features(ranked),
        "key_feature_ranks": lambda: ranking.get_feature_ranks(ranked),
        "history_separation_top20": lambda: ranking.rank_history_by_separation(summary),
        "cross_features_vs_components": lambda: cross_table_eval,
        "history_flag_signal": lambda: signal.history_flag_signal(summary),
        "no_history_segments": lambda: signal.no_history_segments(features),
        "joined_correlation_matrix": lambda: redundancy.get_pairwise_correlations(
            correlations
        ),
        "joined_redundant_pairs": lambda: redundancy.add_source_groups(redundant_pairs),
        "within_source_redundancy": lambda: redundancy.find_within_source_redundancy(
            correlations
        ),
        "delinquency_signal_overlap": lambda: redundancy.check_delinquency_overlap(
            all_correlations
        ),
        "delinquency_correlation_grid": lambda: redundancy.pivot_correlations(
            correlations
        ),
        "joined_drop_list": lambda: selection.joined_drop_list(
            cross_table_eval, redundant_pairs, range_checks
        ),
    }
    reports = _write_findings(spark, report_builders, folder)
    row_check = reports["row_count_check"].first()
    if row_check.status != validation.PASS:
        log.warning(
            "joining changed the row count from %d to %d",
            row_check.n_applicants,
            row_check.n_joined,
        )
    consistency_checks = reports["missingness_consistency_check"]
    overview = _join_findings_by_column(
        summary.selectExpr("column_name", f"{structure.NULL_PCT} AS null_pct"),
        reports["joined_target_ranking"].drop("history_rank"),
        reports["feature_range_check"].selectExpr(
            "column_name", "status AS range_status"
        ),
        consistency_checks.selectExpr("flag_name", "status AS consistency_status"),
        reports["history_flag_signal"].select("flag_name", "informative"),
        reports["cross_features_vs_components"].select("feature", "recommendation"),
        reports["joined_drop_list"].selectExpr("column_name", "reason AS drop_reason"),
    )
    return reports | write_tables(spark, {"joined_overview": overview}, folder)


def _write_findings(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> Tables:
    def write_report(name: str) -> DataFrame:
        return write_table(builders[name](), folder, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(write_report, name) for name in builders)
            ),
        )
    )


def _join_findings_by_column(overview: DataFrame, *reports: DataFrame) -> DataFrame:
    """Left-join each report on ``column_name``, using the report's first column as its join key."""
    for report in reports:
        keyed_report = report.withColumnRenamed(report.columns[0], "column_name")
        overview = overview.join(keyed_report, "column_name", "left")
    return overview


def _build_headline_metrics(reports: Tables) -> DataFrame:
    metric_exprs = {
        "duplicate_ids": {
            "n_applicants": "max(n_rows)",
            "n_duplicate_ids": "max(n_duplicates)",
        },
        "target_balance": {
            name: f"max({name})" for name in ("positive_rate", "scale_pos_weight")
        },
        "application_redundant_pairs": {"n_application_pairs": "count(*)"},
        "application_drop_list": {"n_application_drops": "count(*)"},
        "row_count_check": {"n_joined_rows": "max(n_joined)"},
        "column_inventory": {"n_joined_columns": "int(count(*))"},
        "feature_range_check": {
            "n_range_failures": f"count_if(status = '{validation.FAIL}')"
        },
        "history_flag_signal": {"n_informative_flags": "count_if(informative)"},
        "joined_redundant_pairs": {"n_joined_pairs": "count(*)"},
        "joined_drop_list": {"n_joined_drops": "count(*)"},
        "top_history_features": {
            "top_history_feature": "min_by(feature, history_rank)"
        },
    }
    metrics = union_all(
        aggregate(reports[name], [], exprs) for name, exprs in metric_exprs.items()
    )
    return aggregate(metrics, [], {name: f"max({name})" for name in metrics.columns})
