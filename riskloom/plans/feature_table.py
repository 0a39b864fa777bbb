"""Build and publish the applicant feature table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import CheckFailed
from riskloom.features.applicant import applicant_features
from riskloom.profiling.validation import PASS, check_row_count
from riskloom.sources.publishing import publication
from riskloom.sources.tables import checked_sources, write_table

FEATURE_TABLE = "applicant_features"


def run_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Build the feature table from the seven source tables, write it and return the stored table."""
    sources = checked_sources(spark, input_dir)
    return publish_features(
        sources["application_train"], applicant_features(sources), output_dir
    )


def publish_features(
    applications: DataFrame, features: DataFrame, output_dir: str
) -> DataFrame:
    """Write the features and publish them only if the joins preserved the application row count."""
    with publication(features.sparkSession, output_dir) as folder:
        stored_features = write_table(features, folder, FEATURE_TABLE)
        row_check = check_row_count(applications, stored_features).first()
        if row_check.status != PASS:
            raise CheckFailed(
                f"{row_check.n_applicants} applications became {row_check.n_joined} rows"
            )
        return stored_features
