"""Test skew-aware joins against standard joins, with each hot key covering a third of the rows."""

import pytest

from riskloom.llm import joins
from tests.comparing import assert_tables_equal


def test_skew_aware_left_join_matches_standard_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    skewed_df = spark.range(90).selectExpr(
        "IF(id % 3 < 2, id % 3, nullif(id, 5)) AS host", "id"
    )
    lookup_df = spark.range(0, 90, 2).selectExpr("id AS host", "-id AS standing")
    assert_tables_equal(
        joins.skew_aware_left_join(skewed_df, lookup_df, "host"),
        skewed_df.join(lookup_df, "host", "left"),
    )


@pytest.mark.parametrize("n_rows", [0, 900])
def test_salted_join_matches_standard_join_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(n_rows).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 5)) AS host", "id"
    )
    right_df = session.range(200).selectExpr("id div 2 AS host", "id AS partner")

    joined_df = joins.KeySalter(skewed_df, "host").join(skewed_df, right_df)
    assert_tables_equal(joined_df, skewed_df.join(right_df, "host"))
    partitions_pdf = joined_df.selectExpr(
        "host", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        partitions_pdf.task[partitions_pdf.host == 0].value_counts(normalize=True) < 0.5
    ).all()
