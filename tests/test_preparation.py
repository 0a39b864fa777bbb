"""Tests for splitting, encoding and imputation: exact sizes, no leakage and reference formulas."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from riskloom.functions.columns import derive_columns
from riskloom.modeling import preparation
from riskloom.modeling.encoding import OrdinalEncoder
from riskloom.modeling.guards import run_training_data_checks
from riskloom.modeling.imputation import assert_no_missing_values
from riskloom.modeling.preparation import Preparation, prepare_training_data
from riskloom.modeling.split import IS_TRAIN, StratifiedSplit, mark_explanation_sample
from riskloom.queries import preparation as queries
from riskloom.queries.sql.features import CURATED_FEATURE_TABLE
from tests.comparing import assert_tables_equal, collect_sorted_rows


def make_applicants(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS sk_id_curr",
        "int(id % 12 = 0) AS target",
        "IF(id % 5 = 0, NULL, sqrt(id)) AS income",
        "IF(id % 9 = 0, NULL, concat('trade ', id % 4)) AS organization_type",
        "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 10 = 1 THEN string(id) END AS housing",
        "double(NULL) AS never_given",
    )


def compute_smoothed_target_rate(pdf: pd.DataFrame, category) -> float:
    category_targets = pdf.target[pdf.organization_type.isin([category])]
    n = len(category_targets)
    category_rate = category_targets.mean()
    prior = pdf.target.mean()
    denominator = n * prior * (1 - prior) + category_rate * (1 - category_rate)
    if not (n and denominator):
        return prior
    weight = n * prior * (1 - prior) / denominator
    return weight * category_rate + (1 - weight) * prior


@pytest.fixture(scope="module")
def data(spark):
    df = make_applicants(spark, 200)
    return prepare_training_data(df, StratifiedSplit.fit(df))


@pytest.mark.parametrize("n", [1, 4, 40_003])
def test_split_and_folds_have_exact_sizes(spark, n):
    df = make_applicants(spark, n)
    assigned_pdf = StratifiedSplit.fit(df).assign(df).toPandas()
    for _, class_pdf in assigned_pdf.groupby("target"):
        train_pdf = class_pdf[class_pdf.split == "train"]
        assert len(class_pdf) - len(train_pdf) == round(len(class_pdf) / 5)
        assert np.ptp([(train_pdf.fold == fold).sum() for fold in range(5)]) <= 1
        assert (
            class_pdf.held_out.sum()
            == train_pdf.held_out.sum()
            == int(len(train_pdf) / 10 + 0.5)
        )


@pytest.mark.parametrize("n", [0, 1, 2, 201])
def test_ordinal_encoder_medians_match_encoded_column_medians(spark, n):
    df = make_applicants(spark, n)
    columns = ["organization_type", "housing"]
    encoder = OrdinalEncoder.fit(df, columns)
    codes = encoder.encode(df, ["sk_id_curr"]).toPandas()[columns].astype(float)
    assert encoder.medians() == codes.median().fillna(0.0).to_dict()


@pytest.mark.parametrize("feature", ["income", "housing", "organization_type"])
def test_feature_median_is_independent_of_other_feature_types(data, feature):
    single_feature = Preparation.fit(
        data.assigned.where(IS_TRAIN), [feature], ["organization_type"]
    )
    assert single_feature.medians == pytest.approx(
        {feature: data.preparation.medians[feature]}
    )


def test_split_and_sample_are_partition_independent_and_unbiased(spark):
    df = make_applicants(spark, 50_000)
    split = StratifiedSplit.fit(df)
    assert (
        StratifiedSplit.fit(df.repartition(3).select("target", "sk_id_curr")) == split
    )
    pdf = mark_explanation_sample(split.assign(df)).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert pdf.sampled.sum() == test_pdf.sampled.sum() == 2000 and set(
        pdf.n_sampled
    ) == {2000}
    counts_by_id_range = test_pdf.groupby(test_pdf.sk_id_curr // 5000).size()
    # 21.67 is the chi-square critical value for 9 degrees of freedom at the 1% significance level.
    assert ((counts_by_id_range - 1000) ** 2).sum() / (5000 * 0.2 * 0.8) < 21.67
    np.testing.assert_allclose(
        test_pdf.groupby("target").sampled.mean(), 0.2, atol=0.04
    )


def test_small_test_set_is_fully_sampled(spark, tiny_dir):
    split_pdf = queries.stratified_split(spark, tiny_dir).toPandas()
    sample_pdf = queries.explanation_sample(spark, tiny_dir).toPandas()
    is_test = split_pdf.split == "test"
    assert set(sample_pdf.sk_id_curr[sample_pdf.sampled]) == set(
        split_pdf.sk_id_curr[is_test]
    )
    assert list(split_pdf.n_class_test) == list(
        is_test.groupby(split_pdf.target).transform("sum")
    )
    assert list(split_pdf.n_class) == list(
        is_test.groupby(split_pdf.target).transform("size")
    )


def test_cross_fitted_encoding_uses_out_of_fold_rows(spark, rough_dir):
    pdf = queries.cross_fitted_target_encoding(spark, rough_dir).toPandas()
    assert pd.crosstab(pdf.fold, pdf.target).apply(np.ptp).max() <= 1
    for row in pdf.drop_duplicates(
        ["organization_type", "fold", "encoded"]
    ).itertuples():
        expected = compute_smoothed_target_rate(
            pdf[pdf.fold != row.fold], row.organization_type
        )
        assert row.encoded == pytest.approx(expected)


def test_matrix_is_encoded_imputed_and_weighted_from_train_rows(data):
    pdf = data.assigned.toPandas().sort_values("sk_id_curr")
    train_pdf = pdf[pdf.split == "train"]
    codes = {
        label: code
        for code, label in enumerate(sorted(set(train_pdf.housing.fillna("nan"))))
    }
    expected = pdf.assign(
        organization_type=[
            compute_smoothed_target_rate(
                train_pdf[train_pdf.fold != row.fold], row.organization_type
            )
            for row in pdf.itertuples()
        ],
        housing=pdf.housing.fillna("nan").map(codes),
    )[data.preparation.features]
    assert expected.housing.isna().any()
    expected = expected.fillna(expected.loc[train_pdf.index].median()).fillna(0)

    matrix = data.matrix.toPandas().sort_values("sk_id_curr")
    np.testing.assert_allclose(np.stack(matrix.feature_values), expected)
    positive_weight = (train_pdf.target == 0).sum() / train_pdf.target.sum()
    np.testing.assert_allclose(
        matrix.class_weight, np.where(matrix.target, positive_weight, 1)
    )


def test_test_rows_do_not_leak_into_train_rows(spark, data):
    overrides = {
        "income": "IF(split = 'test', 1e9, income)",
        "housing": "IF(split = 'test', '0 first', housing)",
        "organization_type": "IF(split = 'test', 'trade 1', organization_type)",
    }
    modified_df = derive_columns(data.assigned, overrides).select(
        make_applicants(spark, 0).columns
    )
    refitted = prepare_training_data(modified_df, data.split)
    assert_tables_equal(
        *(dataset.matrix.where("split = 'train'") for dataset in (refitted, data))
    )


def test_preparation_round_trips_through_save_and_load(spark, data, tmp_path):
    data.preparation.save(spark, str(tmp_path))
    new_df = make_applicants(spark, 300)
    loaded = Preparation.load(spark, str(tmp_path))
    assert_tables_equal(
        *(prep.transform(new_df, ["sk_id_curr"]) for prep in (loaded, data.preparation))
    )


def test_prepares_table_without_categorical_columns(spark, data):
    numeric_df = make_applicants(spark, 200).select("sk_id_curr", "target", "income")
    prepared = prepare_training_data(numeric_df, data.split)
    assert_tables_equal(prepared.matrix, data.only(["income"]).matrix)


@pytest.mark.parametrize("gap", ["NULL", "'NaN'"])
def test_remaining_missing_value_fails_the_job(spark, gap):
    df = spark.range(3).selectExpr(f"array(1D, IF(id = 2, double({gap}), 0D)) AS cells")
    with pytest.raises(Exception, match="missing value remains"):
        assert_no_missing_values(df, "cells").collect()


def test_checks_detect_leakage_split_overlap_and_missing_values(
    spark, data, monkeypatch
):
    baseline_checks = run_training_data_checks(data, min_rows=200)
    assert baseline_checks.where("NOT passed AND check_name != 'test_drift'").isEmpty()
    leaked_df = data.matrix.where("split = 'test'").orderBy("sk_id_curr").limit(2)
    leaked_df = derive_columns(
        leaked_df, {"split": "'train'", "feature_values": "array(1D, 2D, 3D, 4D, NULL)"}
    )
    monkeypatch.setattr(preparation, "IS_TRAIN", "true")
    fitted_on_all = prepare_training_data(make_applicants(spark, 200), data.split)
    invalid_data = replace(fitted_on_all, matrix=data.matrix.union(leaked_df))
    failed_checks = run_training_data_checks(invalid_data).where(
        "NOT passed AND check_name NOT LIKE '%drift'"
    )
    assert dict(collect_sorted_rows(failed_checks.drop("passed"))) == {
        "min_rows": 202,
        "missing_cells": 2,
        "split_overlap": 2,
        "test_rows_fitted": 40,
        "imputed_features": 4,
    }


def test_model_input_matrix_preserves_non_null_numeric_values(
    spark, rough_dir, rough_sql
):
    curated_pdf = rough_sql(CURATED_FEATURE_TABLE).to_pandas().sort_values("sk_id_curr")
    matrix = (
        queries.model_input_matrix(spark, rough_dir)
        .toPandas()
        .sort_values("sk_id_curr")
    )
    values = np.stack(matrix.feature_values)
    raw_pdf = pd.DataFrame(np.stack(curated_pdf.numeric_values))
    assert values.shape == (len(curated_pdf), 148) and np.isfinite(values).all()

    imputed_pdf = raw_pdf.fillna(raw_pdf[(matrix.split == "train").to_numpy()].median())
    columns = iter(values.T)
    assert all(
        any(np.allclose(column, imputed_pdf[name]) for column in columns)
        for name in imputed_pdf
    )
    np.testing.assert_array_equal(matrix.total_credit_sources, values[:, -1])
