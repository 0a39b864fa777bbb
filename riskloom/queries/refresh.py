"""Queries that refresh stored tables incrementally, one batch at a time."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.refresh import BureauFeatures, BureauLoans, CardFeatures
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import read_source

# Updates are batched by arrival delay, so the most delayed records are merged last.
_ARRIVAL_DELAY = "received_at - reported_at"
UPDATE_BATCH_FILTERS = {
    "within-a-day": f"{_ARRIVAL_DELAY} < INTERVAL 1 DAY",
    "within-three-days": f"{_ARRIVAL_DELAY} >= INTERVAL 1 DAY AND {_ARRIVAL_DELAY} < INTERVAL 3 DAYS",
    "later": f"{_ARRIVAL_DELAY} >= INTERVAL 3 DAYS",
}
CARD_BATCH_FILTERS = {
    "backlog": "months_balance < -3 OR months_balance IS NULL",
    "three-months-back": "months_balance = -3",
    "two-months-back": "months_balance = -2",
    "latest": "months_balance > -2",
}


def bureau_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the bureau table and return it with each loan's change status."""
    loans = BureauLoans(spark, create_scratch_folder(spark, "bureau"))
    loans.start(read_source(spark, data_dir, "bureau"))
    updates = read_source(spark, data_dir, "bureau_updates")
    for batch_id, condition in UPDATE_BATCH_FILTERS.items():
        loans.apply(batch_id, updates.filter(condition))
    return loans.read()


def bureau_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bureau features from the updates, recomputing only the affected applicants."""
    features = BureauFeatures(spark, create_scratch_folder(spark, "bureau"))
    features.start(read_source(spark, data_dir, "bureau"))
    updates = read_source(spark, data_dir, "bureau_updates")
    for batch_id, condition in UPDATE_BATCH_FILTERS.items():
        features.apply(batch_id, updates.filter(condition))
    return features.read()


def monthly_card_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build credit card features incrementally, merging the most recent months one at a time."""
    features = CardFeatures(spark, create_scratch_folder(spark, "cards"))
    snapshots = read_source(spark, data_dir, "credit_card_balance")
    for batch_id, condition in CARD_BATCH_FILTERS.items():
        features.apply(batch_id, snapshots.filter(condition))
    return features.read()
