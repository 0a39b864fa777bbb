"""Queries for cleaned applications, history table aggregates and the joined feature table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import history, presence
from riskloom.features.applicant import (
    CROSS_TABLE_FEATURES,
    HISTORY_FLAGS,
    MISSING_SOURCE_COUNT_EXPR,
)
from riskloom.features.application import ENGINEERED_FEATURES
from riskloom.features.curated import curate_features
from riskloom.functions.columns import pack_columns_into_arrays
from riskloom.plans.feature_table import run_feature_table
from riskloom.queries.inputs import (
    load_cleaned_applications,
    load_engineered_applications,
    load_joined_features,
    load_joined_history,
)
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import read_source, read_sources


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications with sentinels and placeholders nulled and day offsets made positive."""
    return pack_columns_into_arrays(
        load_cleaned_applications(spark, data_dir), [APPLICANT_ID, TARGET]
    )


def engineered_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affordability ratios, age, employment and external score features per applicant."""
    return load_engineered_applications(spark, data_dir).selectExpr(
        APPLICANT_ID, *ENGINEERED_FEATURES
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau loans (loans from other lenders) per applicant."""
    return history.bureau_features(read_source(spark, data_dir, "bureau"))


def bureau_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly statuses per bureau loan."""
    return history.build_bureau_loan_history(
        read_source(spark, data_dir, "bureau_balance")
    )


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau statuses per loan, then per applicant."""
    loans = read_source(spark, data_dir, "bureau")
    return history.build_bureau_balance_features(
        bureau_loan_history(spark, data_dir), loans
    )


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications per applicant."""
    previous_applications = read_source(spark, data_dir, "previous_application")
    return history.build_previous_application_features(previous_applications)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installment payments per applicant."""
    return history.build_installment_features(
        read_source(spark, data_dir, "installments_payments")
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan snapshots per applicant."""
    return history.build_pos_cash_features(
        read_source(spark, data_dir, "pos_cash_balance")
    )


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly credit card snapshots per applicant."""
    return history.build_credit_card_features(
        read_source(spark, data_dir, "credit_card_balance")
    )


def history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's missing-history flags and the number of sources with no records."""
    missing_count_expr = f"{MISSING_SOURCE_COUNT_EXPR} AS no_history_count"
    flags = presence.build_history_flags(read_sources(spark, data_dir))
    return flags.selectExpr(APPLICANT_ID, *HISTORY_FLAGS, missing_count_expr)


def cross_table_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-source features: delinquency scores, request ratios and credit breadth."""
    return load_joined_history(spark, data_dir).selectExpr(
        APPLICANT_ID, *CROSS_TABLE_FEATURES
    )


def applicant_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that validates and writes the full feature table, and return the stored table."""
    feature_table = run_feature_table(
        spark, data_dir, create_scratch_folder(spark, "feature-table")
    )
    return pack_columns_into_arrays(feature_table, [APPLICANT_ID, TARGET])


def curated_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table used for training, excluding columns in the curated drop list."""
    return pack_columns_into_arrays(
        curate_features(load_joined_features(spark, data_dir)), [APPLICANT_ID, TARGET]
    )
