"""Preprocessing queries that turn features into model inputs: splitting, encoding and imputation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import NON_NULL_FEATURES
from riskloom.features.application import deduplicate_applications
from riskloom.functions.cleaning import clean_table
from riskloom.functions.columns import numeric_columns, get_string_columns
from riskloom.functions.expressions import (
    array_of,
    as_double,
    binary_flag,
    alias_exprs,
    row_sum,
)
from riskloom.modeling import imputation
from riskloom.modeling.encoding import (
    HIGH_CARDINALITY_COLUMNS,
    OrdinalEncoder,
    TargetEncoder,
)
from riskloom.modeling.guards import run_training_data_checks
from riskloom.modeling.preparation import FEATURE_VALUES
from riskloom.modeling.split import N_FOLDS, StratifiedSplit, mark_explanation_sample
from riskloom.plans.model_inputs import load_training_data, run_preparation
from riskloom.queries.inputs import load_cleaned_applications, load_joined_history
from riskloom.sources.schemas import APPLICANT_ID, SUBMISSION_ID, TARGET
from riskloom.sources.scratch import materialize, create_scratch_folder
from riskloom.sources.tables import read_source, write_table

EMPLOYER_TYPE_COLUMN = "organization_type"
MAX_LOGGED_EXAMPLES = 10
ROW_KEY = ("origin", "row_id")

log = logging.getLogger(__name__)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each applicant to train or test using a reproducible, stratified 80/20 split."""
    applicants = read_source(spark, data_dir, "application_train").select(
        APPLICANT_ID, TARGET
    )
    split = StratifiedSplit.fit(applicants)
    return split.with_class_sizes(
        split.assign(applicants).select(APPLICANT_ID, TARGET, "split")
    )


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the test set applicants sampled for detailed model explanations."""
    applicants = read_source(spark, data_dir, "application_train").select(
        APPLICANT_ID, TARGET
    )
    split_df = StratifiedSplit.fit(applicants).assign(applicants)
    return mark_explanation_sample(split_df.select(APPLICANT_ID, "split"))


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode training and intake applications with an encoder fitted on the training data.

    Also writes unseen categories with their column names and logs a warning with examples.
    """
    train_df = load_cleaned_applications(spark, data_dir)
    columns = get_string_columns(train_df, without=HIGH_CARDINALITY_COLUMNS)
    encoder = OrdinalEncoder.fit(train_df, columns)
    intake_df = _load_intake_forms(spark, data_dir, columns)
    report_dir = create_scratch_folder(spark, "encoding")
    unseen_df = write_table(encoder.unseen(intake_df), report_dir, "unseen_categories")
    if examples := [
        f"{row.column_name}={row.category!r}"
        for row in unseen_df.take(MAX_LOGGED_EXAMPLES)
    ]:
        log.warning(
            "no code for %s; the full list is in %s", ", ".join(examples), report_dir
        )
    n_unseen = row_sum(binary_flag(f"{name} IS NULL") for name in columns)
    encoded_df = encoder.encode(
        _union_train_and_intake(train_df, intake_df, columns), ROW_KEY
    )
    return encoded_df.selectExpr("*", f"{n_unseen} AS n_unseen")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intake applications for each category that is absent from the training data."""
    train_df = load_cleaned_applications(spark, data_dir)
    columns = get_string_columns(train_df)
    return OrdinalEncoder.fit(train_df, columns).unseen(
        _load_intake_forms(spark, data_dir, columns)
    )


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each intake application's employer type as a smoothed training default rate."""
    encoder = TargetEncoder.fit(
        _load_employer_types(spark, data_dir), [EMPLOYER_TYPE_COLUMN]
    )
    return encoder.explain(
        _load_intake_forms(spark, data_dir, [EMPLOYER_TYPE_COLUMN]),
        [SUBMISSION_ID],
        EMPLOYER_TYPE_COLUMN,
    )


def cross_fitted_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each labelled applicant's employer type out-of-fold, from the other four folds."""
    applicants = _load_employer_types(spark, data_dir)
    folds_df = StratifiedSplit.fit(applicants, test_share=0).assign(applicants)
    folds_df = folds_df.selectExpr(*applicants.columns, "fold")
    encoder = TargetEncoder.fit(folds_df, [EMPLOYER_TYPE_COLUMN], N_FOLDS)
    return encoder.explain(folds_df, [APPLICANT_ID], EMPLOYER_TYPE_COLUMN, "fold").drop(
        "n_train"
    )


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in training and intake applications with training medians."""
    train_df = load_cleaned_applications(spark, data_dir)
    columns = numeric_columns(train_df, without=[APPLICANT_ID, TARGET])
    imputed_expr = imputation.imputed_array_expr(
        imputation.fit_medians(train_df, columns)
    )
    imputed_df = _union_train_and_intake(
        train_df,
        _load_intake_forms(spark, data_dir, columns),
        [f"{imputed_expr} AS numeric_values"],
    )
    return imputation.assert_no_missing_values(imputed_df, "numeric_values")


def role_based_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute history features and pack them into arrays by role: counts and rates, amounts, other."""
    history = materialize(load_joined_history(spark, data_dir))
    array_exprs = {
        f"{role}_values": array_of(
            as_double(name) for name in names if name not in NON_NULL_FEATURES
        )
        for role, names in imputation.group_history_features_by_role(history).items()
    }
    return imputation.impute_by_role(history).selectExpr(
        APPLICANT_ID,
        *alias_exprs(array_exprs),
        *get_string_columns(history),
        *NON_NULL_FEATURES,
    )


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imputed numeric training matrix and save the fitted encoders and medians with it."""
    training_data = run_preparation(
        spark, data_dir, create_scratch_folder(spark, "model-inputs")
    )
    flag_exprs = {
        name: f"{FEATURE_VALUES}[{index}]"
        for index, name in enumerate(training_data.preparation.features)
        if name in NON_NULL_FEATURES
    }
    return training_data.matrix.drop("held_out").selectExpr(
        "*", *alias_exprs(flag_exprs)
    )


def training_guard_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check training matrix size, drift, completeness and leakage. Failures are returned, not raised."""
    return run_training_data_checks(load_training_data(spark, data_dir, min_rows=0))


def _load_employer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    applications = read_source(spark, data_dir, "application_train")
    return clean_table(applications.select(APPLICANT_ID, TARGET, EMPLOYER_TYPE_COLUMN))


def _load_intake_forms(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    intake_df = read_source(spark, data_dir, "application_intake")
    return clean_table(
        deduplicate_applications(intake_df.selectExpr(SUBMISSION_ID, *columns))
    )


def _union_train_and_intake(
    train_df: DataFrame, intake_df: DataFrame, columns: list[str]
) -> DataFrame:
    return train_df.selectExpr(
        "'train' AS origin", f"{APPLICANT_ID} AS row_id", *columns
    ).unionByName(
        intake_df.selectExpr(
            "'intake' AS origin", f"{SUBMISSION_ID} AS row_id", *columns
        )
    )
