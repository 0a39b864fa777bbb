"""Ingest CSV data into typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.cleaning import build_cleaning_exprs
from riskloom.functions.columns import derive_columns
from riskloom.sources.csv_files import read_csv_sources
from riskloom.sources.csv_lines import parse_csv_lines
from riskloom.sources.publishing import publication
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import Tables, read_validated_source, write_tables

ACCEPTED = "accepted_applications"
QUARANTINE = "quarantined_lines"


def run_csv_load(spark: SparkSession, csv_dir: str, output_dir: str) -> Tables:
    """Load the seven source tables from CSV. Nothing is written if any input is missing."""
    sources = read_csv_sources(spark, csv_dir)
    with publication(spark, output_dir) as folder:
        return write_tables(spark, sources, folder)


def run_branch_ingestion(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Tables:
    """Write the branches' previous applications as a cleaned table and quarantine malformed lines."""
    lines = read_validated_source(spark, input_dir, "previous_csv_lines")
    parsed = materialize(parse_branch_lines(lines))
    accepted = parsed.filter("reject_reason IS NULL")
    rejected = parsed.filter("reject_reason IS NOT NULL")
    outputs = {
        ACCEPTED: accepted.selectExpr(
            "line_id", *SCHEMAS["previous_application"].names
        ),
        QUARANTINE: rejected.selectExpr(*lines.columns, "reject_reason"),
    }
    with publication(spark, output_dir) as folder:
        return write_tables(spark, outputs, folder)


def parse_branch_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into cleaned columns and a ``reject_reason``, skipping headers and empty lines."""
    schema = SCHEMAS["previous_application"]
    data_lines = lines.filter("line_no != 1 AND raw_line != ''")
    return derive_columns(
        parse_csv_lines(data_lines, schema), build_cleaning_exprs(schema)
    )
