"""Tests for counting missing values in a training matrix."""

from types import SimpleNamespace

from riskloom.modeling import guards


def test_missing_value_count_short_circuits_on_complete_rows(spark, capsys):
    row_arrays = "array(1D, 2D), array(NULL, 2D), array(double('NaN'), 2D), array(NULL, double('NaN'))"
    features_expr = f"array({row_arrays})[int(id)] AS feature_values"
    metadata_exprs = ("id AS sk_id_curr", "0 AS target", "'train' AS split")
    matrix_df = spark.range(4).selectExpr(*metadata_exprs, features_expr)
    summary_df = guards._summarize_per_applicant(SimpleNamespace(matrix=matrix_df))
    assert [row.n_missing for row in sorted(summary_df.collect())] == [0, 1, 1, 2]
    summary_df.explain()
    assert "array_contains(" in capsys.readouterr().out
