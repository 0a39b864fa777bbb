"""Tests for upsert tables and the refresh jobs built on them, including crash recovery."""

import re
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from riskloom.errors import InputError
from riskloom.operators import keyed
from riskloom.operators.upsert_table import NUM_BUCKETS_CONFIG_KEY, UpsertTable
from riskloom.plans.refresh import BureauFeatures, BureauLoans, CardFeatures
from riskloom.sources import files
from riskloom.sources.scratch import materialize, create_scratch_folder, scratch_scope
from riskloom.sources.tables import create_literal_table
from tests.comparing import collect_sorted_rows
from tests.samples import make_source_df, stop_before_publishing


def changes(spark, *rows):
    return create_literal_table(
        spark, rows, "id int, version int, colour string, _deleted boolean"
    )


def make_upsert_table(spark, folder, **options):
    schema = changes(spark).drop("_deleted").schema
    return UpsertTable(spark, str(folder), schema, ["id"], **options)


def make_bureau_updates(spark, *updates):
    rows = [
        {
            "update_id": update_id,
            "reported_at": datetime(2025, 3, day, tzinfo=UTC),
            "sk_id_bureau": loan_id,
            "sk_id_curr": applicant_id,
        }
        for update_id, day, loan_id, applicant_id in updates
    ]
    return make_source_df(spark, "bureau_updates", *rows)


@pytest.mark.parametrize(("compact_after", "max_broadcast"), [(16, 1000), (2, 0)])
def test_upsert_keeps_latest_row_per_key(
    spark, tmp_path, monkeypatch, compact_after, max_broadcast
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", max_broadcast)
    table = make_upsert_table(
        spark, tmp_path, recency=["version"], compact_after=compact_after
    )
    assert table.read().isEmpty()
    initial_df = changes(
        spark, (1, 5, "red", False), (2, 1, "red", False), (3, 1, "red", False)
    )
    table.upsert("a", initial_df)
    table.upsert("b", changes(spark, (1, 4, "stale", False), (2, 2, None, False)))
    table.upsert("c", changes(spark, (3, 2, None, True), (4, 1, "blue", False)))
    table.upsert("b", changes(spark, (2, 9, "repeated", False)))
    table.upsert("d", changes(spark, (4, 1, "green", False)))
    reopened = UpsertTable.open(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == [
        (1, 5, "red"),
        (2, 2, None),
        (4, 1, "green"),
    ]

    id_keys = keyed.KeySet(create_literal_table(spark, [(3,), (4,)], "id int"), "id")
    assert collect_sorted_rows(table.look_up(id_keys, before="c")) == [(3, 1, "red")]
    colour_keys = keyed.KeySet(
        create_literal_table(spark, [("red",)], "colour string"), "colour"
    )
    assert collect_sorted_rows(table.having(colour_keys)) == [(1, 5, "red")]


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(NUM_BUCKETS_CONFIG_KEY, 4)
    table = make_upsert_table(session, tmp_path, compact_after=2)
    table.start(changes(session, *((n, 0, "grey", False) for n in range(400))))
    table.upsert("a", changes(session, (7, 1, "red", False)))
    table.upsert("b", changes(session, (7, 2, None, True)))

    commits = sorted(tmp_path.glob("rows/*"))
    initial_buckets, *later_buckets = (
        {bucket.name for bucket in commit.glob("_part=*")} for commit in commits
    )
    assert (
        len(initial_buckets) == 4
        and len(later_buckets) == 3
        and len(set().union(*later_buckets)) == 1
    )
    (compacted_file,) = tmp_path.glob("rows/*.merged.*/*/*.parquet")
    assert pq.read_metadata(compacted_file).num_rows == 1
    lookup_df = table.look_up(keyed.KeySet(changes(session, (7, 0, None, False)), "id"))
    scanned_files = (path for path in lookup_df.inputFiles() if str(tmp_path) in path)
    assert {Path(path).parent.name for path in scanned_files} == later_buckets[0]
    assert lookup_df.isEmpty() and table.read().count() == 399


@pytest.mark.parametrize("method", ["having", "look_up"])
def test_skewed_key_is_salted_and_partially_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, capsys, method
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    loans_df = session.range(90).selectExpr("IF(id % 3 = 0, 0, id) AS owner", "id")
    key_columns = ["id"] if method == "having" else ["owner", "id"]
    table = UpsertTable(session, str(tmp_path), loans_df.schema, key_columns)
    table.start(loans_df)
    table.upsert("again", loans_df)

    owner_counts_df = (
        getattr(table, method)(keyed.KeySet(loans_df, "owner")).groupBy("owner").count()
    )
    owner_counts_df.explain()
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(owner#\d+L, \d+\).*\n(.*)", plan
    )
    assert shuffle_inputs and all("partial_count" in line for line in shuffle_inputs)
    assert collect_sorted_rows(owner_counts_df)[:2] == [(0, 30), (1, 1)]


def test_keys_over_limit_are_not_broadcast_regardless_of_file_size(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 4)
    loans_df = spark.range(100).selectExpr("id % 20 AS owner", "id")
    keys = keyed.KeySet(loans_df.filter("owner < 5"), "owner")
    filtered_dfs = [
        keys.matching(loans_df),
        keys.matching(loans_df, spread_by=["id"]),
        keys.others(loans_df),
    ]
    for df in filtered_dfs:
        df.explain()
        assert "Broadcast" not in capsys.readouterr().out
    assert [df.count() for df in filtered_dfs] == [25, 25, 75]


def test_keys_over_broadcast_limit_still_prefilter_by_range(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(keyed, "MAX_STRETCHES", 20)
    keys = keyed.KeySet(
        create_literal_table(spark, [(-70,), (3,), (70,), (None,)], "id bigint"), "id"
    )
    filtered_df = keys.prefilter(spark.range(-200, 200))
    assert sorted(row.id for row in filtered_df.collect()) == [
        *range(-70, -64),
        *range(8),
        *range(64, 71),
    ]


def test_interrupted_upsert_is_not_visible_to_readers(spark, tmp_path):
    table = make_upsert_table(spark, tmp_path)
    table.upsert("a", changes(spark, (1, 1, "red", False)))
    with stop_before_publishing(".changes."):
        table.upsert("b", changes(spark, (1, 2, "lost", False), (2, 2, "lost", False)))
    assert collect_sorted_rows(table.read()) == [(1, 1, "red")]
    table.upsert("b", changes(spark, (1, 2, "blue", False)))
    assert collect_sorted_rows(table.read()) == [(1, 2, "blue")]


def test_failed_upsert_stays_uncommitted_when_its_sequence_number_is_reused(
    spark, tmp_path
):
    table = make_upsert_table(spark, tmp_path)
    with stop_before_publishing("commits/"):
        table.upsert("a", changes(spark, (1, 1, "lost", False)))
    assert table.is_empty() and not table.has("a")
    table.upsert("..", changes(spark, (2, 1, "red", False)))
    assert table.has("..") and not table.has("a")
    table.upsert("a", changes(spark, (1, 1, "blue", False)))
    assert collect_sorted_rows(table.delivered("a")) == [(1, 1, "blue")]
    assert collect_sorted_rows(table.read()) == [(1, 1, "blue"), (2, 1, "red")]


@pytest.mark.parametrize("n_commits", [1023, 1024, 1500])
def test_long_commit_log_is_probed_without_listing(
    spark, tmp_path, monkeypatch, n_commits
):
    table = make_upsert_table(spark, tmp_path)
    table.upsert("a", changes(spark, (1, 1, "red", False)))
    (first_commit,) = tmp_path.glob("commits/0*")
    for sequence in range(1, n_commits):
        first_commit.with_name(f"{sequence:010d}").write_text(first_commit.read_text())

    list_names_spy = Mock(wraps=files.list_names)
    exists_spy = Mock(wraps=files.exists)
    monkeypatch.setattr(files, "list_names", list_names_spy)
    monkeypatch.setattr(files, "exists", exists_spy)
    table.upsert("b", changes(spark, (2, 1, "blue", False)))
    assert {Path(call.args[1]).name for call in list_names_spy.call_args_list} == {
        "delivery=b"
    }
    assert (
        exists_spy.call_count < 50
        and first_commit.with_name(f"{n_commits:010d}").exists()
    )
    assert table.has("a") and collect_sorted_rows(table.read()) == [
        (1, 1, "red"),
        (2, 1, "blue"),
    ]


def test_late_arriving_stale_loan_update_is_ignored(spark, tmp_path):
    loans = BureauLoans(spark, str(tmp_path))
    loans.start(make_source_df(spark, "bureau", (10, 1, "Active"), (11, 1, "Active")))
    loans.apply(
        "first", make_bureau_updates(spark, (5, 9, 10, 2), (5, 9, 10, 2), (1, 2, 12, 3))
    )
    loans.apply(
        "second",
        make_bureau_updates(spark, (9, 8, 10, 7), (4, 9, 10, 8), (2, 3, 12, 4)),
    )
    columns = ["sk_id_bureau", "sk_id_curr", "credit_active", "update_id", "outcome"]
    assert collect_sorted_rows(loans.read().select(columns)) == [
        (10, 2, None, 5, "updated"),
        (11, 1, "Active", None, "unchanged"),
        (12, 4, None, 2, "inserted"),
    ]


def test_refresh_interrupted_between_table_commits_completes_on_retry(spark, tmp_path):
    features = BureauFeatures(spark, str(tmp_path))
    features.start(make_source_df(spark, "bureau", (10, 1), (11, 2), (12, 3)))
    loan_reassignment_df = make_bureau_updates(spark, (1, 1, 10, 2))
    with stop_before_publishing("bureau_features"):
        features.apply("monday", loan_reassignment_df)
    for _ in range(2):
        features.apply("monday", loan_reassignment_df)
    stored_df = features.read().select("sk_id_curr", "bureau_loan_count", "refreshed")
    assert collect_sorted_rows(stored_df) == [(2, 2, True), (3, 1, False)]


def test_loan_reassigned_twice_leaves_intermediate_applicant_unchanged(spark, tmp_path):
    features = BureauFeatures(spark, str(tmp_path))
    features.start(make_source_df(spark, "bureau", (1, 10), (2, 10), (3, 20), (4, 30)))
    features.apply("start", make_bureau_updates(spark, (1, 1, 1, 20)))
    features.apply("next", make_bureau_updates(spark, (2, 2, 1, 30)))
    stored_df = features.read().select("sk_id_curr", "bureau_loan_count", "refreshed")
    assert collect_sorted_rows(stored_df) == [
        (10, 1, True),
        (20, 1, False),
        (30, 2, True),
    ]
    with pytest.raises(InputError, match="name a delivery"):
        features.apply("+start", make_bureau_updates(spark))


def test_card_refresh_is_idempotent(spark, tmp_path):
    balance_row = {"sk_id_curr": 1, "months_balance": -7, "sk_dpd": 2}
    oldest_df = make_source_df(spark, "credit_card_balance", balance_row)
    CardFeatures(spark, str(tmp_path)).apply("old", oldest_df)
    balance_row |= {"months_balance": -1, "sk_dpd": 5}
    latest_df = make_source_df(spark, "credit_card_balance", balance_row, balance_row)
    for _ in range(2):
        CardFeatures(spark, str(tmp_path)).apply("new", latest_df)
    (row,) = CardFeatures(spark, str(tmp_path)).read().collect()
    assert (row.cc_months_count, row.cc_avg_dpd, row.cc_dpd_trend) == (3, 4.0, 3.0)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark))
        assert materialize(spark.range(3)).count() == 3
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()
