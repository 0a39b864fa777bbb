"""Tests for ROC-AUC and classification metrics against brute-force and hand-computed values."""

import numpy as np
import pytest

from riskloom.modeling import evaluation
from riskloom.sources.tables import create_literal_table
from tests.comparing import compute_pairwise_auc, collect_sorted_rows

SCHEMA = "position int, target int, risk double"


def test_exact_and_approximate_auc_handle_ties_clustered_scores_and_empty_classes(
    spark,
):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 600)
    signal = labels + rng.normal(size=600)
    risk_scores = {
        "smooth": signal,
        "reversed": -signal,
        "tied": signal.round(),
        "bunched": 0.5 + signal / 1e9,
    }
    rows = [
        (n, *row)
        for n, scores in enumerate(risk_scores.values())
        for row in zip(labels, scores)
    ]
    scored_df = create_literal_table(spark, [*rows, (4, 1, 0.3)], SCHEMA).repartition(3)
    names = [*risk_scores, "one class", "no rows"]
    expected = dict.fromkeys(names)
    expected |= {
        name: compute_pairwise_auc(labels, scores)
        for name, scores in risk_scores.items()
    }

    exact_df = evaluation.roc_auc(evaluation.compute_threshold_counts(scored_df), names)
    auc_by_name = dict(exact_df.select("score_name", "roc_auc").collect())
    assert auc_by_name == pytest.approx(expected, abs=1e-12)
    estimates = (
        evaluation.compute_approximate_auc(scored_df, names)
        .select("score_name", "roc_auc")
        .collect()
    )
    assert len(estimates) == len(names) and dict(estimates) == pytest.approx(
        expected, abs=0.0005
    )


def test_undefined_class_metrics_are_zero(spark):
    rows = [(0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 0)]
    scored_df = create_literal_table(
        spark, rows, "position int, target int, predicted int"
    )
    metrics = collect_sorted_rows(
        evaluation.class_metrics(scored_df, ["never alarmed", "no rows"])
    )
    assert [row[2:] for row in metrics] == [
        (1, 0, 0, 0),
        pytest.approx((3, 3 / 4, 1, 6 / 7)),
        pytest.approx((4, 9 / 16, 3 / 4, 9 / 14)),
        *[(0, 0, 0, 0)] * 3,
    ]


def test_auc_band_lower_bounds_are_inclusive(spark):
    auc_df = create_literal_table(
        spark, [(0.8,), (0.7999,), (0.74,), (0.7399,), (None,)], "auc double"
    )
    bands = [
        band for (band,) in auc_df.selectExpr(evaluation.auc_band_expr("auc")).collect()
    ]
    assert bands == ["strong", "good", "moderate", "below", None]
