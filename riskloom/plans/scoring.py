"""Batch scoring and feature attribution for new applications, using a saved model."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import (
    join_history_features,
    build_history_for_applicants,
)
from riskloom.features.application import (
    get_latest_applications,
    add_engineered_features,
)
from riskloom.modeling.attribution import attributions
from riskloom.modeling.model import DefaultModel
from riskloom.modeling.tracking import RunStore
from riskloom.operators.keyed import KeySet
from riskloom.sources.publishing import publication
from riskloom.sources.schemas import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    HISTORY_TABLES,
    SUBMISSION_ID,
)
from riskloom.sources.tables import Tables, checked_sources, write_table

APPLICATION_SCORES = "application_scores"
ATTRIBUTIONS = "attributions"


def load_model(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> DefaultModel:
    """Load a registered model from a run store, defaulting to the latest version."""
    return DefaultModel.load(
        spark, RunStore(spark, model_dir).registered_run(version).model_folder
    )


def run_scoring(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    version: int | None = None,
) -> DataFrame:
    """Score each intake applicant's latest application, then write and return the scores."""
    model = load_model(spark, model_dir, version)
    features = build_intake_features(spark, input_dir)
    scores = model.predict(
        features, [APPLICANT_ID], [SUBMISSION_ID, "total_credit_sources"]
    )
    with publication(spark, output_dir) as folder:
        return write_table(scores, folder, APPLICATION_SCORES)


def run_explanation(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    version: int | None = None,
) -> DataFrame:
    """Write each feature's contribution to each intake applicant's score."""
    contributions = explain_intake(
        spark, input_dir, load_model(spark, model_dir, version)
    )
    with publication(spark, output_dir) as folder:
        return write_table(contributions, folder, ATTRIBUTIONS)


def explain_intake(
    spark: SparkSession, input_dir: str, model: DefaultModel
) -> DataFrame:
    """Decompose each intake applicant's predicted log-odds into signed per-feature contributions."""
    matrix = model.preparation.transform(
        build_intake_features(spark, input_dir), [APPLICANT_ID]
    )
    return attributions(model, matrix, [APPLICANT_ID])


def build_intake_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the feature table from each intake applicant's latest application.

    Engineered features are included because some models use them.
    """
    sources = checked_sources(spark, input_dir, ["application_intake", *HISTORY_TABLES])
    intake = sources["application_intake"]
    history = build_history_for_applicants(
        intake, _prefilter_sources(sources, KeySet(intake, APPLICANT_ID))
    )
    return add_engineered_features(
        join_history_features(get_latest_applications(intake), [history])
    )


def _prefilter_sources(sources: Tables, applicant_keys: KeySet) -> Tables:
    """Filter history to the given applicants before the rollups, where possible without a shuffle."""
    filtered_sources = {
        name: applicant_keys.prefilter(sources[name])
        for name in HISTORY_TABLES
        if APPLICANT_ID in sources[name].columns
    }
    loan_keys = KeySet(filtered_sources["bureau"], BUREAU_LOAN_ID)
    return filtered_sources | {
        "bureau_balance": loan_keys.prefilter(sources["bureau_balance"])
    }
