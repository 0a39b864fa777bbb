"""Check that streaming results match batch results across micro-batch boundaries and restarts."""

from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from riskloom.features import history as batch
from riskloom.features.applicant import join_history_features
from riskloom.features.application import get_latest_applications
from riskloom.queries import features as queries
from riskloom.sources.schemas import HISTORY_TABLES
from riskloom.sources.tables import read_source, read_sources
from riskloom.streaming import history, intake
from riskloom.streaming.runner import read_source_stream
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.samples import make_source_df, stop_before_publishing


def make_file_stream(spark, folder: Path, name, *batches):
    """Write one file per batch to the landing folder and stream it one file per micro-batch."""
    for batch_df in batches:
        batch_df.coalesce(1).write.mode("append").parquet(str(folder / "landing"))
    return read_source_stream(spark, str(folder / "landing"), name, files_per_batch=1)


def make_form(submission_id, applicant_id, day, hour=12, **fields):
    submitted_at = datetime(2025, 3, day, hour, tzinfo=UTC)
    return {
        "submission_id": submission_id,
        "sk_id_curr": applicant_id,
        "submitted_at": submitted_at,
        **fields,
    }


def test_replaying_committed_batch_is_idempotent(spark, rough_dir, tmp_path):
    payments_df = read_source(spark, rough_dir, "installments_payments")
    batches = payments_df.randomSplit([1.0] * 3, seed=1)
    stream = make_file_stream(spark, tmp_path, "installments_payments", *batches)
    job = history.build_installment_feature_stream(stream, str(tmp_path))
    original_upsert = job.table.upsert

    def upsert_then_fail(delivery, df):
        original_upsert(delivery, df)
        if delivery == "batch-1":
            raise OSError("stopped for the test")

    with patch.object(job.table, "upsert", upsert_then_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            job.catch_up()
    resumed_df = history.build_installment_feature_stream(
        stream, str(tmp_path)
    ).catch_up()
    assert_tables_equal(resumed_df, batch.build_installment_features(payments_df))


def test_loans_spanning_batches_recover_from_failure_between_table_commits(
    spark, rough_dir, tmp_path
):
    balance_df = read_source(spark, rough_dir, "bureau_balance")
    stream = make_file_stream(
        spark, tmp_path, "bureau_balance", *balance_df.randomSplit([1.0] * 2, seed=1)
    )
    bureau_df = read_source(spark, rough_dir, "bureau")
    job = history.build_bureau_balance_feature_stream(stream, bureau_df, str(tmp_path))
    with stop_before_publishing("features/commits/0000000001"):
        job.catch_up()
    assert_tables_equal(
        job.catch_up(), queries.bureau_balance_features(spark, rough_dir)
    )


def test_late_and_duplicate_submissions_do_not_overwrite_newer_ones(
    spark, tiny_dir, tmp_path
):
    known_id = read_source(spark, tiny_dir, "bureau").dropna().first().sk_id_curr
    early_forms = [make_form(5, known_id, 9, amt_credit=10.0), make_form(6, -1, 9)]
    late_forms = [
        make_form(9, known_id, 8),
        make_form(4, known_id, 9),
        make_form(7, -1, 9),
        early_forms[1],
    ]
    batches = [
        make_source_df(spark, "application_intake", *forms)
        for forms in (early_forms, late_forms)
    ]
    stream = make_file_stream(spark, tmp_path, "application_intake", batches[0])
    history_features = intake.materialize_history_features(spark, tiny_dir)
    job = intake.build_application_feature_stream(
        stream, history_features, str(tmp_path)
    )
    job.catch_up()
    make_file_stream(spark, tmp_path, "application_intake", batches[1])
    actual_df = job.catch_up()

    assert collect_sorted_rows(actual_df.select("sk_id_curr", "submission_id")) == [
        (-1, 7),
        (known_id, 5),
    ]
    rollups = batch.build_history_features(
        read_sources(spark, tiny_dir, HISTORY_TABLES)
    ).values()
    expected_df = join_history_features(
        get_latest_applications(batches[0].union(batches[1])), rollups
    )
    assert_tables_equal(actual_df, expected_df.drop("received_at"))


def test_null_rates_deduplicate_submissions_and_group_by_utc_day(spark, tmp_path):
    first_batch = [
        make_form(1, 1, 3, hour=23, ext_source_2=0.5),
        make_form(2, 2, 4, hour=0, ext_source_2=0.5),
    ]
    second_batch = [
        first_batch[0],
        make_form(3, 3, 3, ext_source_2=float("nan")),
        make_form(4, 4, 3),
    ]
    batches = [
        make_source_df(spark, "application_intake", *forms)
        for forms in (first_batch, second_batch)
    ]
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    stream = make_file_stream(tokyo_session, tmp_path, "application_intake", *batches)
    baseline_df = make_source_df(spark, "application_train", {"ext_source_2": 0.1})
    null_rates_df = intake.build_null_rate_stream(
        stream, baseline_df, str(tmp_path)
    ).catch_up()

    assert null_rates_df.count() == 2 * 120
    expected_alert = (date(2025, 3, 3), "ext_source_2", 3, 2, 200 / 3, 0.0, True)
    assert collect_sorted_rows(null_rates_df.filter("alert")) == [expected_alert]
