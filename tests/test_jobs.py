"""Tests for the table-building and profiling jobs: failures, reruns, empty input and the CLI."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.errors import CheckFailed
from riskloom.operators import keyed
from riskloom.operators.upsert_table import UpsertTable
from riskloom.plans.exploration import profile_joined, read_drop_lists, run_exploration
from riskloom.plans.feature_table import publish_features
from riskloom.plans.scoring import build_intake_features
from riskloom.profiling import validation
from riskloom.queries import refresh
from riskloom.queries.features import credit_card_features
from riskloom.queries.inputs import load_joined_features
from riskloom.queries.sql import application_profile as application_sql
from riskloom.queries.sql import joined_profile as joined_sql
from riskloom.sources.publishing import get_current_version
from riskloom.sources.schemas import SOURCE_TABLES
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import create_literal_table, read_table
from tests.comparing import assert_tables_equal
from tests.samples import stop_before_publishing


def test_exploration_outputs_match_reference_sql(spark, rough_dir, rough_sql, tmp_path):
    results = run_exploration(spark, rough_dir, str(tmp_path))
    reference_sql = vars(application_sql) | vars(joined_sql)
    names_with_sql = [name for name in results if name.upper() in reference_sql]
    assert len(names_with_sql) == 32
    for name in names_with_sql:
        assert_tables_equal(results[name], rough_sql(reference_sql[name.upper()]))

    flags = results["history_flag_signal"].collect()
    informative_flags = {row.flag_name for row in flags if row.informative}
    dropped_columns = set(read_drop_lists(spark, str(tmp_path)))
    assert {"commonarea_avg", "days_since_last_application"} <= dropped_columns
    assert not dropped_columns & informative_flags
    digest_path = Path(get_current_version(spark, str(tmp_path))) / "digest.md"
    for drop_list in ("application_drop_list", "joined_drop_list"):
        lines = (
            f"| {row.column_name} | {row.reason} |"
            for row in results[drop_list].collect()
        )
        assert set(lines) <= set(digest_path.read_text().splitlines())


def test_exploration_handles_empty_tables(spark, tiny_dir, tmp_path):
    for name in SOURCE_TABLES:
        empty_table = pq.read_schema(Path(tiny_dir) / f"{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    results = run_exploration(spark, str(tmp_path), str(tmp_path / "report"))
    headline = results["headline"].first()
    assert (headline.n_applicants, headline.n_joined_pairs) == (0, 0)
    assert headline.n_joined_columns == 215
    assert (headline.positive_rate, headline.scale_pos_weight) == (0, 1)
    consistency_checks = results["missingness_consistency_check"].collect()
    assert {row.status for row in consistency_checks} == {"MISSING"}
    digest_path = (
        Path(get_current_version(spark, str(tmp_path / "report"))) / "digest.md"
    )
    assert (
        "## Redundant joined features\n\nThis section has no rows."
        in digest_path.read_text()
    )


def test_intake_features_are_unchanged_above_broadcast_key_limit(
    spark, tiny_dir, monkeypatch
):
    expected = build_intake_features(spark, tiny_dir).toArrow()
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(keyed, "MAX_STRETCHES", 8)
    assert_tables_equal(build_intake_features(spark, tiny_dir), expected)


def test_checks_report_missing_columns_without_raising(spark):
    features_df = create_literal_table(
        spark,
        [(0, 3, 1.5, None), (1, 1, 1.0, None), (1, 2, -0.25, None)],
        "has_credit_card int, cc_months_count int, cc_dpd_rate double, cc_max_dpd int",
    )
    range_checks = {
        row.column_name: row for row in validation.check_ranges(features_df).collect()
    }
    assert range_checks["cc_dpd_rate"][3:] == (-0.25, 1.5, 2, -0.25, 1.5, "FAIL")
    assert range_checks["cc_max_dpd"].status == "PASS (all null)"
    assert range_checks["pos_max_dpd"].status == "MISSING"
    status_by_flag = dict(
        validation.check_missingness(features_df)
        .select("flag_name", "status")
        .collect()
    )
    assert (status_by_flag.pop("has_credit_card"), set(status_by_flag.values())) == (
        "FAIL",
        {"MISSING"},
    )


def test_joined_profile_tolerates_missing_columns(spark, tiny_dir, tmp_path, caplog):
    features_df = materialize(
        load_joined_features(spark, tiny_dir).drop("cc_dpd_rate", "has_pos_cash")
    )
    results = profile_joined(features_df.limit(299), features_df, str(tmp_path))
    for check in ("feature_range_check", "missingness_consistency_check"):
        assert results[check].filter("status = 'MISSING'").count() == 1
    assert results["joined_overview"].count() == 213
    assert "changed the row count from 299 to 300" in caplog.text


def test_join_fan_out_blocks_publishing(spark, tmp_path):
    with pytest.raises(CheckFailed, match="3 applications became 4"):
        publish_features(spark.range(3), spark.range(4), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_rerun_after_failed_publish_leaves_one_complete_table(
    spark, tiny_dir, tmp_path
):
    with stop_before_publishing("_published"):
        publish_features(spark.range(3), spark.range(3), str(tmp_path))
    assert get_current_version(spark, str(tmp_path)) == str(tmp_path)
    assert cli.main(["features", "--input", tiny_dir, "--output", str(tmp_path)]) == 0
    with stop_before_publishing("_published"):
        publish_features(spark.range(3), spark.range(3), str(tmp_path))
    assert read_table(spark, str(tmp_path), "applicant_features").toArrow().shape == (
        300,
        215,
    )


@pytest.mark.parametrize(
    ("command", "table", "query"),
    [
        ("refresh-bureau", "bureau_features", refresh.bureau_feature_refresh),
        ("refresh-cards", "card_features", credit_card_features),
    ],
)
def test_refresh_is_idempotent_per_delivery(
    spark, tiny_dir, tmp_path, command, table, query
):
    args = [
        command,
        "--input",
        tiny_dir,
        "--output",
        str(tmp_path),
        "--delivery",
        "2025.03",
    ]
    assert [cli.main(args), cli.main(args)] == [0, 0]
    expected_df = query(spark, tiny_dir).drop("refreshed")
    stored_df = UpsertTable.open(spark, str(tmp_path / table)).read()
    assert_tables_equal(stored_df.select(expected_df.columns), expected_df)


@pytest.mark.usefixtures("spark")
def test_all_input_errors_are_reported_together(tiny_dir, tmp_path, capsys):
    for name in set(SOURCE_TABLES) - {"bureau", "bureau_balance"}:
        shutil.copy(Path(tiny_dir) / f"{name}.parquet", tmp_path)
    invalid_table = pa.table({"sk_id_bureau": ["1"], "status": ["C"]})
    pq.write_table(invalid_table, tmp_path / "bureau_balance.parquet")
    assert (
        cli.main(
            ["features", "--input", str(tmp_path), "--output", str(tmp_path / "out")]
        )
        == 1
    )
    assert capsys.readouterr().err.endswith(
        "table bureau is missing; column bureau_balance.sk_id_bureau is string, not bigint; "
        "column bureau_balance.months_balance is missing\n"
    )
    assert not (tmp_path / "out").exists()
