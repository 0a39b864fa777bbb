"""Source data quality queries: malformed records, duplicate keys, invalid values and cardinality."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.cleaning import clean_table
from riskloom.functions.columns import pack_columns_into_arrays
from riskloom.operators.keyed import union_all
from riskloom.plans.ingestion import ACCEPTED, QUARANTINE, run_branch_ingestion
from riskloom.profiling import audits, validation
from riskloom.sources.schemas import APPLICANT_ID, NATURAL_KEYS, SUBMISSION_ID
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import read_source, read_sources


def ingest_previous_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest branch CSV lines and return the parsed application or quarantine reason for each."""
    outputs = run_branch_ingestion(
        spark, data_dir, create_scratch_folder(spark, "branch-lines")
    )
    return union_all(
        [outputs[QUARANTINE].select("line_id", "reject_reason"), outputs[ACCEPTED]]
    )


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys in each table."""
    return audits.count_duplicate_keys(read_sources(spark, data_dir, NATURAL_KEYS))


def duplicate_application_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned intake records for applicants that appear more than once, for inspection."""
    intake_df = read_source(spark, data_dir, "application_intake")
    duplicates_df = clean_table(audits.find_duplicate_applicant_forms(intake_df))
    id_columns = [SUBMISSION_ID, "submitted_at", "received_at", APPLICANT_ID]
    return pack_columns_into_arrays(
        duplicates_df, id_columns, ["n_copies", "n_applicant_rows"]
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of cleaning on each column of the seven source tables."""
    return audits.audit_cleaning(read_sources(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the seven cleaned source tables."""
    sources = read_sources(spark, data_dir)
    return audits.estimate_distinct_counts(
        {name: clean_table(df) for name, df in sources.items()}
    )


def join_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history table's applicant match rate and check that joining preserves row count."""
    return validation.check_join_coverage(read_sources(spark, data_dir))
