"""Tests that the approximate queries stay within their error bounds."""

import numpy as np
import pytest

from riskloom.functions.cleaning import clean_table
from riskloom.queries import (
    application_profile,
    joined_profile,
    score_evaluation,
    source_quality,
)
from riskloom.queries.sql.application_profile import CLASS_SEPARATION
from riskloom.queries.sql.features import JOINED
from riskloom.queries.sql.fragments import APPLICATIONS
from riskloom.queries.sql.score_evaluation import SCORE_AUC_OVERVIEW
from riskloom.sources.schemas import EXTERNAL_SCORES
from riskloom.sources.tables import read_sources


def test_feature_quantiles_are_within_rank_error_bound(spark, rough_dir, rough_sql):
    features = rough_sql(JOINED).to_pandas()
    estimates = joined_profile.approx_feature_quantiles(spark, rough_dir).collect()
    assert len(estimates) == 195
    for row in estimates:
        values = features[row.feature].dropna().to_numpy()
        assert row.n_values == len(values)
        for probability, estimate in [(0.01, row.p01), (0.5, row.p50), (0.99, row.p99)]:
            tolerance = 1e-6 * abs(estimate)
            assert (values < estimate - tolerance).sum() <= (probability + 0.001) * len(
                values
            ) + 1
            assert (values <= estimate + tolerance).sum() >= (
                probability - 0.001
            ) * len(values) - 1


def test_distinct_counts_are_within_five_percent(spark, rough_dir):
    tables = {
        name: clean_table(df).toPandas()
        for name, df in read_sources(spark, rough_dir).items()
    }
    estimates = source_quality.approx_distinct_profile(spark, rough_dir).collect()
    assert len(estimates) == sum(len(table.columns) for table in tables.values())
    for row in estimates:
        values = tables[row.table_name][row.column_name]
        assert row.approx_distinct <= row.n_values == values.count()
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_approximate_auc_is_close_to_exact_auc(spark, rough_dir, rough_sql):
    exact = {
        row["score_name"]: row for row in rough_sql(SCORE_AUC_OVERVIEW).to_pylist()
    }
    estimates = score_evaluation.approx_score_auc(spark, rough_dir).collect()
    assert len(estimates) == 3
    for row in estimates:
        assert row.n_defaulters + row.n_repayers == exact[row.score_name]["n_scored"]
        assert row.approx_auc == pytest.approx(
            exact[row.score_name]["roc_auc"], abs=0.0005
        )


def test_density_panels_match_exact_gaussian_kde(spark, rough_dir, rough_sql):
    applications = rough_sql(APPLICATIONS).to_pandas()
    top_features = (
        rough_sql(CLASS_SEPARATION).to_pandas().query("separation_rank <= 20").feature
    )
    panels = {("external", name): applications[name] for name in EXTERNAL_SCORES}
    for name in top_features:
        panels["top20", name] = applications[name].clip(
            *applications[name].quantile([0.01, 0.99])
        )
    expected = {
        (panel, name, target): values.dropna().to_numpy()
        for (panel, name), column in panels.items()
        for target, values in column.groupby(applications.target)
        if values.count() > 10 and values.nunique() >= (3 if panel == "top20" else 2)
    }
    curves = application_profile.class_density_curves(spark, rough_dir).toPandas()
    actual = dict(list(curves.groupby(["panel", "feature", "target"])))
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(
            -0.5 * ((actual[key].x.to_numpy()[:, None] - values) / bandwidth) ** 2
        )
        exact = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert sorted(actual[key].point_no) == list(range(1000))
        np.testing.assert_allclose(actual[key].density, exact, atol=0.01 * exact.max())
