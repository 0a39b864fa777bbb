"""Check that wide rows use a lower codegen method size limit and the session config is restored."""

from unittest.mock import MagicMock

import pytest

from riskloom.operators.quantiles import magnitude_bucket_expr
from riskloom.plans import model_inputs
from riskloom.session import METHOD_LIMIT_CONFIG_KEY, WIDE_METHOD_BYTES, wide_rows


def test_training_feature_table_is_materialized_with_lower_method_limit(
    spark, monkeypatch
):
    for name in ("checked_sources", "applicant_features", "StratifiedSplit"):
        monkeypatch.setattr(model_inputs, name, MagicMock())
    monkeypatch.setattr(
        model_inputs, "materialize", lambda _: spark.conf.get(METHOD_LIMIT_CONFIG_KEY)
    )
    method_limit, _ = model_inputs._curate_and_split(spark, "tables", [], 0.1)
    assert int(method_limit) == WIDE_METHOD_BYTES


@pytest.mark.parametrize(
    ("chosen", "within"), [(None, "2500"), ("8000", "2500"), ("900", "900")]
)
def test_method_limit_is_restored_after_nesting_and_failure(spark, chosen, within):
    session = spark.newSession()
    if chosen:
        session.conf.set(METHOD_LIMIT_CONFIG_KEY, chosen)
    with pytest.raises(OSError), wide_rows(session):
        with wide_rows(session):
            assert session.conf.get(METHOD_LIMIT_CONFIG_KEY) == within
        assert session.conf.get(METHOD_LIMIT_CONFIG_KEY) == within
        raise OSError
    assert session.conf.get(METHOD_LIMIT_CONFIG_KEY, None) == chosen


def test_magnitude_bucket_expr_matches_log2_buckets(spark):
    power_of_two_expr = "pow(2, id % 2098 - 1074)"
    lognormal_expr = "exp(randn(1) * 20)"
    values_df = spark.range(20_000).selectExpr(
        f"explode(array({power_of_two_expr}, {lognormal_expr})) AS value"
    )
    buckets_match = (
        f"{magnitude_bucket_expr('value', 64)} <=> floor((log2(value) + 1075) * 64)"
    )
    assert values_df.filter(f"NOT ({buckets_match})").count() == 0
