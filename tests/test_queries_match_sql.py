"""Check every query that has a SQL equivalent against its reference SQL on deliberately dirty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.queries import application_profile as applications
from riskloom.queries import (
    features,
    preparation,
    refresh,
    score_evaluation,
    source_quality,
)
from riskloom.queries import joined_profile as joined
from riskloom.queries.sql import application_profile as application_sql
from riskloom.queries.sql import features as features_sql
from riskloom.queries.sql import joined_profile as joined_sql
from riskloom.queries.sql import preparation as preparation_sql
from riskloom.queries.sql import refresh as refresh_sql
from riskloom.queries.sql import report_runs as report_sql
from riskloom.queries.sql import score_evaluation as score_sql
from riskloom.queries.sql import source_quality as quality_sql
from tests.comparing import assert_tables_equal

REFERENCE_SQL = {
    source_quality.duplicate_key_counts: quality_sql.DUPLICATE_KEY_COUNTS,
    source_quality.duplicate_application_rows: quality_sql.DUPLICATE_APPLICATION_ROWS,
    source_quality.cleaning_audit: quality_sql.CLEANING_AUDIT,
    source_quality.join_coverage_check: quality_sql.JOIN_COVERAGE_CHECK,
    features.clean_applications: features_sql.CLEAN_APPLICATIONS,
    features.engineered_application_features: features_sql.ENGINEERED_APPLICATION_FEATURES,
    features.bureau_features: features_sql.BUREAU_FEATURES,
    features.bureau_loan_history: features_sql.BUREAU_LOAN_HISTORY,
    features.bureau_balance_features: features_sql.BUREAU_BALANCE_FEATURES,
    features.previous_application_features: features_sql.PREVIOUS_APPLICATION_FEATURES,
    features.installment_features: features_sql.INSTALLMENT_FEATURES,
    features.pos_cash_features: features_sql.POS_CASH_FEATURES,
    features.credit_card_features: features_sql.CREDIT_CARD_FEATURES,
    features.history_flags: features_sql.HISTORY_FLAGS,
    features.cross_table_features: features_sql.CROSS_TABLE_FEATURES,
    features.applicant_feature_table: features_sql.APPLICANT_FEATURE_TABLE,
    features.curated_feature_table: features_sql.CURATED_FEATURE_TABLE,
    applications.null_profile: application_sql.NULL_PROFILE,
    applications.numeric_extremes: application_sql.NUMERIC_EXTREMES,
    applications.category_cardinality: application_sql.CATEGORY_CARDINALITY,
    applications.category_value_counts: application_sql.CATEGORY_VALUE_COUNTS,
    applications.rare_categories_to_other: application_sql.RARE_CATEGORIES_TO_OTHER,
    applications.category_default_rates: application_sql.CATEGORY_DEFAULT_RATES,
    applications.category_spread_top5: application_sql.CATEGORY_SPREAD_TOP5,
    applications.target_balance: application_sql.TARGET_BALANCE,
    applications.class_separation: application_sql.CLASS_SEPARATION,
    applications.skewed_features: application_sql.SKEWED_FEATURES,
    applications.external_score_profile: application_sql.EXTERNAL_SCORE_PROFILE,
    applications.flag_signal: application_sql.FLAG_SIGNAL,
    applications.application_target_correlation: application_sql.APPLICATION_TARGET_CORRELATION,
    applications.engineered_vs_components: application_sql.ENGINEERED_VS_COMPONENTS,
    applications.application_correlation_matrix: application_sql.APPLICATION_CORRELATION_MATRIX,
    applications.application_redundant_pairs: application_sql.APPLICATION_REDUNDANT_PAIRS,
    applications.named_group_correlations: application_sql.NAMED_GROUP_CORRELATIONS,
    applications.application_drop_list: application_sql.APPLICATION_DROP_LIST,
    applications.application_profile_run: report_sql.APPLICATION_PROFILE_RUN,
    joined.column_inventory: joined_sql.COLUMN_INVENTORY,
    joined.missingness_consistency_check: joined_sql.MISSINGNESS_CONSISTENCY_CHECK,
    joined.feature_range_check: joined_sql.FEATURE_RANGE_CHECK,
    joined.history_flag_signal: joined_sql.HISTORY_FLAG_SIGNAL,
    joined.no_history_segments: joined_sql.NO_HISTORY_SEGMENTS,
    joined.joined_target_ranking: joined_sql.JOINED_TARGET_RANKING,
    joined.key_feature_ranks: joined_sql.KEY_FEATURE_RANKS,
    joined.history_separation_top20: joined_sql.HISTORY_SEPARATION_TOP20,
    joined.cross_features_vs_components: joined_sql.CROSS_FEATURES_VS_COMPONENTS,
    joined.joined_correlation_matrix: joined_sql.JOINED_CORRELATION_MATRIX,
    joined.joined_redundant_pairs: joined_sql.JOINED_REDUNDANT_PAIRS,
    joined.redundancy_clusters: joined_sql.REDUNDANCY_CLUSTERS,
    joined.within_source_redundancy: joined_sql.WITHIN_SOURCE_REDUNDANCY,
    joined.delinquency_signal_overlap: joined_sql.DELINQUENCY_SIGNAL_OVERLAP,
    joined.delinquency_correlation_grid: joined_sql.DELINQUENCY_CORRELATION_GRID,
    joined.joined_drop_list: joined_sql.JOINED_DROP_LIST,
    joined.final_feature_selection: joined_sql.FINAL_FEATURE_SELECTION,
    joined.joined_profile_run: report_sql.JOINED_PROFILE_RUN,
    joined.exploration_report_run: report_sql.EXPLORATION_REPORT_RUN,
    joined.implausible_values: joined_sql.IMPLAUSIBLE_VALUES,
    joined.zero_divisor_audit: joined_sql.ZERO_DIVISOR_AUDIT,
    joined.exploration_digest: report_sql.EXPLORATION_DIGEST,
    preparation.ordinal_encoding: preparation_sql.ORDINAL_ENCODING,
    preparation.unseen_categories: preparation_sql.UNSEEN_CATEGORIES,
    preparation.target_encoding: preparation_sql.TARGET_ENCODING,
    preparation.median_imputation: preparation_sql.MEDIAN_IMPUTATION,
    preparation.role_based_imputation: preparation_sql.ROLE_BASED_IMPUTATION,
    score_evaluation.score_auc_overview: score_sql.SCORE_AUC_OVERVIEW,
    score_evaluation.score_roc_curve: score_sql.SCORE_ROC_CURVE,
    score_evaluation.score_confusion_counts: score_sql.SCORE_CONFUSION_COUNTS,
    score_evaluation.score_class_metrics: score_sql.SCORE_CLASS_METRICS,
    refresh.bureau_upsert: refresh_sql.BUREAU_UPSERT,
    refresh.bureau_feature_refresh: refresh_sql.BUREAU_FEATURE_REFRESH,
    refresh.monthly_card_refresh: features_sql.CREDIT_CARD_FEATURES,
}


@pytest.fixture(scope="module")
def results(request, spark, rough_dir):
    """Yield a future per selected query. The data is small enough to run several concurrently."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    queries = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(3)
    yield {
        query: pool.submit(lambda q: q(spark, rough_dir).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, rough_sql, query):
    expected = rough_sql(REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_tables_equal(results[query].result(), expected)
