"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from riskloom.features.application import get_latest_applications
from riskloom.queries import features, joined_profile, preparation
from riskloom.sources.tables import read_source


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.debug.maxToStringFields", 1000)

    def explain(query) -> str:
        query(session, tiny_dir).explain()
        return capsys.readouterr().out

    return explain


def count_scanned_columns(plan: str) -> list[int]:
    return [
        columns.count("#")
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        features.installment_features,
        features.pos_cash_features,
        features.credit_card_features,
    ],
)
def test_rollup_shuffles_once_after_partial_aggregation(plan_of, query):
    post_shuffle, pre_shuffle = plan_of(query).split("Exchange")
    assert "partial_" in pre_shuffle and "sk_id_prev" not in pre_shuffle + post_shuffle


def test_joining_rollups_does_not_reshuffle_them(plan_of):
    lines = plan_of(features.curated_feature_table).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "- Exchange" in line
    ]
    # Besides partial aggregates, only applications and the loan-to-applicant mapping are shuffled.
    assert (
        sum(
            "partial_" not in line and "functions=[]" not in line
            for line in shuffle_inputs
        )
        == 2
    )


def test_history_flags_scan_at_most_two_columns_per_table(plan_of):
    assert max(count_scanned_columns(plan_of(features.history_flags))) == 2


def test_joined_target_ranking_prunes_columns(plan_of):
    assert (
        max(count_scanned_columns(plan_of(joined_profile.joined_target_ranking))) < 40
    )


def test_split_assignment_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(preparation.stratified_split)


def test_latest_applications_apply_window_group_limit_before_shuffle(plan_of):
    def read_latest_applications(spark, data_dir):
        return get_latest_applications(
            read_source(spark, data_dir, "application_intake")
        )

    plan = plan_of(read_latest_applications)
    assert "WindowGroupLimit" in plan.split("Exchange")[1]
