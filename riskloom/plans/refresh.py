"""Incrementally refresh stored tables from batches of new rows.

Refreshes are idempotent: each batch has an ID, and batches that were already applied are skipped.
To recover from an interrupted run, resubmit the same batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnull

from riskloom.features.history import (
    BUREAU_ROLLUP,
    CREDIT_CARDS_ROLLUP,
    bureau_features,
)
from riskloom.functions.cleaning import clean_table, nan_to_null
from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import case_when
from riskloom.operators.keyed import KeySet, get_first_row_per_key
from riskloom.operators.rollup import Rollup, any_where
from riskloom.operators.upsert_table import DELETED_COLUMN, UpsertTable
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID, SCHEMAS
from riskloom.sources.scratch import materialize, scratch_scope
from riskloom.sources.tables import create_empty_source

# Updates to the same loan are ordered by these columns; the greatest is the latest.
UPDATE_ORDER_COLUMNS = ("reported_at", "update_id")

_BUREAU_ROLLUP_WITH_UPDATE_FLAG = Rollup(
    APPLICANT_ID,
    {**BUREAU_ROLLUP.features, "owns_updated": any_where("update_id IS NOT NULL")},
)


class BureauLoans:
    """Stored bureau table holding the latest version of each loan, regardless of arrival order.

    Two columns are preserved across updates: ``was_there`` (whether the loan was in the initial
    load) and ``first_owner`` (its applicant in that load).
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = self._starting(create_empty_source(spark, "bureau")).schema
        path = files.join(folder, "bureau_loans")
        origin_columns = ("was_there", "first_owner")
        self.table = UpsertTable(
            spark, path, schema, [BUREAU_LOAN_ID], UPDATE_ORDER_COLUMNS, origin_columns
        )

    def start(self, bureau: DataFrame) -> None:
        """Write the initial load of loans. Any update takes precedence over these rows."""
        self.table.start(self._starting(bureau))

    def apply(self, batch_id: str, updates: DataFrame) -> None:
        """Upsert a batch of updates, which may be late, duplicated or out of order."""
        latest_updates = get_first_row_per_key(
            updates, [BUREAU_LOAN_ID], [desc(name) for name in UPDATE_ORDER_COLUMNS]
        )
        origin_defaults = ("false AS was_there", "bigint(NULL) AS first_owner")
        self.table.upsert(
            batch_id, nan_to_null(latest_updates).selectExpr("*", *origin_defaults)
        )

    def read(self) -> DataFrame:
        """Return the current loans with their latest ``update_id`` and cumulative ``outcome``."""
        outcome_conditions = {"unchanged": "update_id IS NULL", "updated": "was_there"}
        outcome_expr = f"{case_when(outcome_conditions, 'inserted')} AS outcome"
        return self.table.read().selectExpr(
            *SCHEMAS["bureau"].names, "update_id", outcome_expr
        )

    @staticmethod
    def _starting(bureau: DataFrame) -> DataFrame:
        update_defaults = (
            "timestamp(NULL) AS reported_at",
            "bigint(NULL) AS update_id",
        )
        origin_exprs = ("true AS was_there", f"{APPLICANT_ID} AS first_owner")
        return nan_to_null(bureau).selectExpr("*", *update_defaults, *origin_exprs)


class BureauFeatures:
    """Stored bureau features, kept in sync with the stored loans.

    Two flags are stored with the features: ``owns_updated`` (the applicant currently owns an updated
    loan) and ``owned_updated`` (a loan they owned in the initial load was updated; never reset).
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = self._starting(create_empty_source(spark, "bureau")).schema
        path = files.join(folder, "bureau_features")
        self.loans = BureauLoans(spark, folder)
        self.table = UpsertTable(
            spark, path, schema, [APPLICANT_ID], lasting=["owned_updated"]
        )

    def start(self, bureau: DataFrame) -> None:
        """Write the initial load of loans and their features."""
        run_concurrently(
            bureau.sparkSession,
            lambda: self.loans.start(bureau),
            lambda: self.table.start(self._starting(bureau)),
        )

    def is_started(self) -> bool:
        """Return whether the initial load has completed for both tables."""
        return not (self.table.is_empty() or self.loans.table.is_empty())

    def apply(self, batch_id: str, updates: DataFrame) -> None:
        """Upsert the loans and recompute features only for their previous and current owners."""
        if self.table.has(batch_id):
            return
        self.loans.apply(batch_id, updates)
        with scratch_scope():
            loans = self.loans.table
            updated_keys = KeySet(updates, BUREAU_LOAN_ID)
            loan_versions = loans.look_up(updated_keys, before=batch_id).unionByName(
                loans.look_up(updated_keys)
            )
            first_owner_agg = {
                "owned_updated": f"bool_or({APPLICANT_ID} <=> first_owner)"
            }
            affected_owners = materialize(
                aggregate(loan_versions, [APPLICANT_ID], first_owner_agg).dropna()
            )
            features = _BUREAU_ROLLUP_WITH_UPDATE_FLAG.apply(
                clean_table(loans.having(KeySet(affected_owners, APPLICANT_ID)))
            )
            recomputed = affected_owners.join(features, APPLICANT_ID, "left")
            self.table.upsert(
                batch_id, recomputed.withColumn(DELETED_COLUMN, isnull("owns_updated"))
            )

    def read(self) -> DataFrame:
        """Return the current features with a ``refreshed`` flag.

        The flag is set if the applicant owns an updated loan or owned one in the initial load, so it
        does not depend on how the updates were split into batches.
        """
        refreshed_expr = "owned_updated OR owns_updated = 1 AS refreshed"
        return self.table.read().selectExpr(
            APPLICANT_ID, *BUREAU_ROLLUP.features, refreshed_expr
        )

    @staticmethod
    def _starting(bureau: DataFrame) -> DataFrame:
        flag_defaults = ("0 AS owns_updated", "false AS owned_updated")
        return bureau_features(bureau).selectExpr("*", *flag_defaults)


class CardFeatures:
    """Stored credit-card features, with the partial sums and maxima needed for incremental updates."""

    def __init__(self, spark: SparkSession, folder: str):
        empty_snapshots = create_empty_source(spark, "credit_card_balance")
        empty_features = CREDIT_CARDS_ROLLUP.finish(
            CREDIT_CARDS_ROLLUP.partials(empty_snapshots)
        )
        path = files.join(folder, "card_features")
        self.table = UpsertTable(spark, path, empty_features.schema, [APPLICANT_ID])

    def apply(self, batch_id: str, snapshots: DataFrame) -> None:
        """Merge a batch of new monthly snapshots into the affected applicants' features."""
        if self.table.has(batch_id):
            return
        partials = CREDIT_CARDS_ROLLUP.partials(clean_table(snapshots))
        if not self.table.is_empty():
            stored_partials = self.table.look_up(KeySet(partials, APPLICANT_ID))
            partials = CREDIT_CARDS_ROLLUP.merge(stored_partials, partials)
        self.table.upsert(batch_id, CREDIT_CARDS_ROLLUP.finish(partials))

    def read(self) -> DataFrame:
        """Return the current features."""
        return self.table.read().selectExpr(APPLICANT_ID, *CREDIT_CARDS_ROLLUP.features)
