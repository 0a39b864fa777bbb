"""Tests for the distributed operators against brute-force NumPy implementations."""

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import correlation, quantiles
from riskloom.operators.codebook import Codebook
from riskloom.operators.density import compute_density_curves
from riskloom.operators.melt import melt
from riskloom.operators.running_totals import add_running_totals
from riskloom.operators.summaries import summarize_columns
from riskloom.sources.tables import create_literal_table
from tests.comparing import collect_sorted_rows


def make_df_from_numpy(spark, columns, num_partitions=5):
    """Create a DataFrame from NumPy columns, converting NaN to null."""
    arrays = {
        name: pa.array(values, from_pandas=True) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(num_partitions)


def generate_edge_case_columns(n):
    rng = np.random.default_rng(3)
    return {
        "smooth": rng.normal(size=n),
        "bunched": 1e9 + rng.random(n) * 1e-3,
        "wide": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-300, 300, n),
        "tied": np.where(rng.random(n) < 0.4, 2.5, rng.integers(-3, 9, n)),
        "zeros": rng.choice([0.0, -0.0, 5e-324], n),
        "sparse": np.where(np.arange(n) < 2, np.arange(n), np.nan),
    }


@pytest.mark.parametrize("buckets", [quantiles.NARROWING_BUCKETS, 16])
def test_exact_quantiles(spark, monkeypatch, buckets):
    monkeypatch.setattr(quantiles, "NARROWING_BUCKETS", buckets)
    columns = generate_edge_case_columns(5000)
    probabilities = [0, 0.01, 0.5, 0.99, 1]
    df = make_df_from_numpy(spark, columns | {"empty": np.full(5000, np.nan)})
    actual = quantiles.compute_exact_quantiles(df, df.columns, probabilities)
    assert actual.pop("empty") == [None] * len(probabilities)
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name], np.nanquantile(values, probabilities), rtol=1e-12
        )


def test_order_statistics_distinguish_bigints_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 100)
    (stats,) = quantiles.compute_order_statistics(df, ["id"], ["37", "n - 1", "n"])
    assert (stats.count, stats.values) == (100, [2**62 + 37, 2**62 + 99, None])


def test_quantile_sketches_stay_within_rank_error_on_large_input(spark):
    n = 1_000_000
    probabilities = {"low": 0.01, "middle": 0.5, "high": 0.99}
    melted_df = melt(
        spark.range(n), ["double(id)", f"double(id * 7919 % {n})", "double(NULL)"]
    )
    estimates_df = quantiles.compute_approx_quantiles(
        melted_df, ["ordered", "scattered", "void"], probabilities
    )
    expected = pytest.approx(
        [n, *(p * n for p in probabilities.values())], abs=0.001 * n
    )
    assert [list(row[1:]) for row in collect_sorted_rows(estimates_df)] == [
        expected,
        expected,
        [0, None, None, None],
    ]


@pytest.mark.parametrize("rows_per_slice", [10_000, 40])
def test_running_totals(spark, rows_per_slice):
    group_sizes = {"hot": 400, "small": 7, "single": 1}
    rows = [
        (group, step, step % 5)
        for group, size in group_sizes.items()
        for step in range(size)
    ]
    df = create_literal_table(spark, rows, "team string, step int, n int").repartition(
        4
    )
    expected = []
    for group, size in group_sizes.items():
        sums = list(accumulate(step % 5 for step in range(size)))
        expected += [
            (group, step, step % 5, sums[step], sums[-1]) for step in range(size)
        ]
    assert collect_sorted_rows(
        add_running_totals(df, "team", "step", ["n"], rows_per_slice)
    ) == sorted(expected)


def compute_exact_pearson(x, y):
    both_present = ~np.isnan(x + y)
    x, y = ([Fraction(value) for value in column[both_present]] for column in (x, y))

    def comoment(a, b):
        return len(a) * sum(u * v for u, v in zip(a, b)) - sum(a) * sum(b)

    variance_product = comoment(x, x) * comoment(y, y)
    return len(x), (
        float(comoment(x, y)) / float(variance_product) ** 0.5
        if variance_product
        else None
    )


@pytest.mark.parametrize("tasks_per_merge_task", [1, 1000])
def test_correlations_are_numerically_stable(spark, monkeypatch, tasks_per_merge_task):
    monkeypatch.setattr(correlation, "TASKS_PER_MERGE_TASK", tasks_per_merge_task)
    rng, n = np.random.default_rng(5), 300
    base = rng.normal(size=n)
    in_subset = np.arange(n) < 60
    columns = {
        "base": base,
        "offset": 1e12 + np.round(3 * base + rng.normal(size=n)),
        "constant": np.full(n, 0.1),
        "subset": np.where(in_subset, base + rng.normal(size=n), np.nan),
        "constant_on_subset": np.where(in_subset, 0.3, base),
        "huge_off_subset": np.where(in_subset, base, 1e15 * rng.random(n)),
        "single": np.where(np.arange(n) == 7, 1.0, np.nan),
        "empty": np.full(n, np.nan),
    }
    pairs = correlation.compute_pairwise_correlations(
        make_df_from_numpy(spark, columns, 7), list(columns)
    ).collect()
    assert len(pairs) == 8 * 9 // 2
    for pair in pairs:
        expected = compute_exact_pearson(columns[pair.column_1], columns[pair.column_2])
        assert (pair.n_pairs, pair.correlation) == pytest.approx(
            expected, abs=1e-12
        ), pair


def test_summary_uses_bias_corrected_skew_and_null_stats_for_constant_columns(spark):
    rows = [(0, 1.0, 0.1), (0, 2.0, 0.1), (1, 3.0, 0.1), (1, 10.0, 0.1), (1, None, 0.1)]
    df = create_literal_table(
        spark, rows, "label int, x double, flat double"
    ).repartition(3)
    summary = {row.column_name: row for row in summarize_columns(df, "label").collect()}
    assert summary["x"].skew == pytest.approx(1.763632615)
    assert summary["x"].target_corr == pytest.approx(
        np.corrcoef([0, 0, 1, 1], [1, 2, 3, 10])[0, 1]
    )
    assert (summary["flat"].skew, summary["flat"].target_corr) == (None, None)


def test_density_curve_error_is_within_one_percent_of_peak(spark):
    rng, n = np.random.default_rng(9), 4000
    columns = {
        "smooth": rng.gamma(2, size=n),
        "far_outlier": np.where(np.arange(n) < 2, 1e6, rng.normal(size=n)),
        "two_valued": rng.integers(0, 2, n).astype(float),
        "constant": np.ones(n),
    }
    labels = np.arange(n) % 2
    df = make_df_from_numpy(spark, columns | {"label": labels})
    curves = (
        compute_density_curves(df, list(columns), "label")
        .toPandas()
        .sort_values("point_no")
    )
    assert len(curves) == 3 * 2 * 1000
    for (position, label), curve in curves.groupby(["position", "label"]):
        values = list(columns.values())[position][labels == label]
        padding = np.ptp(values) / 2
        grid = np.linspace(values.min() - padding, values.max() + padding, 1000)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        exact = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.x, grid, atol=1e-9 * np.ptp(values))
        np.testing.assert_allclose(curve.density, exact, atol=0.01 * exact.max())
        assert set(curve.has_third_value) == {len(set(values)) > 2}


@pytest.mark.parametrize("max_inline", [100, 2, 0])
def test_codebook_inline_and_join_lookups_return_same_codes(spark, max_inline):
    long_category = "a made-up note " * 20
    entries = [
        ("a", "x", 9, 1),
        ("a", long_category, 1, 2),
        ("b", "x", 5, 3),
        ("b", "${it's}", 2, 4),
    ]
    codebook = Codebook(
        create_literal_table(
            spark, entries, "column_name string, category string, n_rows int, code int"
        ),
        max_inline,
    )
    rows = [
        (1, "x", "x"),
        (2, long_category, "${it's}"),
        (3, long_category + "!", "X"),
        (4, None, ""),
    ]
    df = create_literal_table(spark, rows, "id int, a string, b string")
    encoded_df = codebook.look_up(df, ["id"], {"a": "a", "b": "b"}).drop("a", "b")
    assert collect_sorted_rows(encoded_df) == [
        (1, 1, 3),
        (2, 2, 4),
        (3, None, None),
        (4, None, None),
    ]


def test_correlation_and_skew_are_shift_invariant(spark, monkeypatch):
    monkeypatch.setattr(correlation, "TASKS_PER_MERGE_TASK", 2)
    score_expr = "IF(id < 500, NULL, (id * id % 1009 + 300 * int(id % 7 = 0)) / 1024)"
    shifted_exprs = (
        f"{score_expr} + {shift} AS plus_{shift}" for shift in ("0", "1e9", "1e12")
    )
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "int(id % 7 = 0) AS label", *shifted_exprs
    )
    summary = summarize_columns(df, "label", df.columns[1:]).toPandas()
    pairs_df = correlation.compute_pairwise_correlations(df, df.columns)
    label_pairs_df = pairs_df.where("position_1 = 0 AND position_2 > 0")
    correlations = [*summary.target_corr, *label_pairs_df.toPandas().correlation]
    assert len(correlations) == 6 and min(correlations) > 0.1
    assert np.ptp(correlations) < 1e-12 and np.ptp(summary["skew"]) < 1e-12


def test_target_statistics_use_few_partial_aggregates_per_class(spark, capsys):
    rows = [
        (0, 0.0),
        (0, 1.0),
        (0, 7.0),
        (0, None),
        (1, 1.0),
        (1, 4.0),
        (1, 9.0),
        (1, 1.0),
    ]
    df = create_literal_table(spark, rows, "target int, x double")
    summary_df = summarize_columns(df, "target", ["x"])
    summary_df.explain()
    innermost_partial_agg = [
        line for line in capsys.readouterr().out.splitlines() if "partial_" in line
    ][-1]
    assert innermost_partial_agg.count("partial_") <= 11

    stats = summary_df.first()
    pandas_df = df.toPandas()
    assert (stats.n_rows, stats.n_values, stats.n_zeros) == (8, 7, 1)
    assert (stats.zero_share_target0, stats.mean_target1, stats.rate_at_1) == (
        0.25,
        3.75,
        2 / 3,
    )
    expected = pytest.approx(
        [pandas_df.x.corr(pandas_df.target), pandas_df.x.skew()], abs=1e-12
    )
    assert [stats.target_corr, stats.skew] == expected
