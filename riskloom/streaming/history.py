"""Streaming jobs that incrementally update history features.

The streams run the same rollups as the batch jobs. Spark keeps the running aggregates as state
and emits only the keys updated by each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.features.history import (
    BUREAU_BALANCE_ROLLUP,
    build_bureau_balance_features,
    build_bureau_loan_history,
    build_installment_features,
)
from riskloom.operators.keyed import KeySet
from riskloom.operators.upsert_table import UpsertTable
from riskloom.sources import files
from riskloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID
from riskloom.sources.scratch import create_scratch_folder
from riskloom.streaming.runner import StreamJob


def build_installment_feature_stream(
    payments_df: DataFrame, output_dir: str
) -> StreamJob:
    """Build a streaming job that upserts installment features per applicant."""
    features_df = build_installment_features(payments_df)
    table_dir = files.join(output_dir, "installment_features")
    table = UpsertTable(
        payments_df.sparkSession, table_dir, features_df.schema, [APPLICANT_ID]
    )
    return StreamJob(features_df, table)


def build_bureau_balance_feature_stream(
    bureau_balance_df: DataFrame, bureau_df: DataFrame, output_dir: str
) -> StreamJob:
    """Build a streaming job that upserts each applicant's delinquency features at other lenders.

    State is keyed by loan, so a loan counts once even if its months span several micro-batches.
    ``bureau_df`` maps loans to applicants. Updated loans are upserted under their applicant, whose
    features are then re-aggregated from all of their loans.
    """
    spark = bureau_balance_df.sparkSession
    loan_history_df = build_bureau_loan_history(bureau_balance_df)
    loan_owners_df = bureau_df.select(BUREAU_LOAN_ID, APPLICANT_ID).filter(
        f"{APPLICANT_ID} IS NOT NULL"
    )
    owners_table = UpsertTable.of(
        loan_owners_df, create_scratch_folder(spark, "owners"), BUREAU_LOAN_ID
    )
    loans_table = UpsertTable(
        spark,
        files.join(output_dir, "bureau_loan_history"),
        StructType([*loan_history_df.schema, owners_table.schema[APPLICANT_ID]]),
        [APPLICANT_ID, BUREAU_LOAN_ID],
    )

    def refresh_applicant_features(
        updated_loans_df: DataFrame, delivery_id: str
    ) -> DataFrame:
        batch_owners_df = owners_table.look_up(KeySet(updated_loans_df, BUREAU_LOAN_ID))
        # Both sides grow with the batch, so use a sort-merge join instead of a broadcast join.
        loans_table.upsert(
            delivery_id,
            updated_loans_df.join(batch_owners_df.hint("merge"), BUREAU_LOAN_ID),
        )
        return BUREAU_BALANCE_ROLLUP.apply(
            loans_table.look_up(
                KeySet(loans_table.delivered(delivery_id), APPLICANT_ID)
            )
        )

    schema = build_bureau_balance_features(loan_history_df, bureau_df).schema
    table_dir = files.join(output_dir, "bureau_balance_features")
    return StreamJob(
        loan_history_df,
        UpsertTable(spark, table_dir, schema, [APPLICANT_ID]),
        refresh_applicant_features,
    )
