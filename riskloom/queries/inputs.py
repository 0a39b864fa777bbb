"""Loaders for the input DataFrames shared by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import applicant_features, build_applicant_history
from riskloom.features.application import add_engineered_features
from riskloom.functions.cleaning import clean_table
from riskloom.sources.tables import read_source, read_sources


def load_cleaned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the labelled applications."""
    return clean_table(read_source(spark, data_dir, "application_train"))


def load_engineered_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned applications and add engineered features."""
    return add_engineered_features(load_cleaned_applications(spark, data_dir))


def load_joined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feature table without materializing it."""
    return applicant_features(read_sources(spark, data_dir))


def load_joined_history(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the history columns of the feature table. Spark prunes unused aggregations."""
    return build_applicant_history(read_sources(spark, data_dir), extra_columns)
