"""Sanity and leakage checks on prepared training data, each based on an observed value."""

from pyspark.sql import DataFrame

from riskloom.functions.columns import aggregate, numeric_columns
from riskloom.functions.expressions import literal
from riskloom.modeling.imputation import has_missing_values_expr
from riskloom.modeling.preparation import FEATURE_VALUES, TrainingData
from riskloom.modeling.split import IS_TEST, IS_TRAIN
from riskloom.sources.schemas import APPLICANT_ID, TARGET

MIN_TRAINING_ROWS = 300_000
MAX_DRIFT = 0.01

# Drift in a split's default rate is only reported; any other failure invalidates the model.
ADVISORY_CHECKS = ("train_drift", "test_drift")


def run_training_data_checks(
    data: TrainingData, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Run all checks and return one row ``(check_name, observed, passed)`` for each."""
    features = data.preparation.features
    encoded_df = data.preparation.encode(data.assigned, [APPLICANT_ID])
    n_unencoded = len(set(features) - set(numeric_columns(encoded_df)))
    n_fill_values = sum(
        median is not None for median in data.preparation.medians.values()
    )
    n_leaked = max(data.preparation.n_test_rows, data.n_test_rows_weighed)
    drift_condition = f"<= {literal(MAX_DRIFT)}"
    checks = {
        "min_rows": ("coalesce(sum(n_train + n_test), 0)", f">= {min_rows}"),
        "train_drift": (_target_drift_expr("train"), drift_condition),
        "test_drift": (_target_drift_expr("test"), drift_condition),
        "string_features": (literal(n_unencoded), "= 0"),
        "missing_cells": ("coalesce(sum(n_missing), 0)", "= 0"),
        "split_overlap": ("count_if(n_train > 0 AND n_test > 0)", "= 0"),
        "test_rows_fitted": (literal(n_leaked), "= 0"),
        "imputed_features": (
            literal(n_fill_values),
            f"= coalesce(max(width), {len(features)})",
        ),
    }
    stack_args = ", ".join(
        f"'{name}', double({metric}), coalesce({metric} {condition}, false)"
        for name, (metric, condition) in checks.items()
    )
    return _summarize_per_applicant(data).selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, observed, passed)"
    )


def _target_drift_expr(split: str) -> str:
    overall_rate = (
        "try_divide(sum(train_positives + test_positives), sum(n_train + n_test))"
    )
    return f"abs(try_divide(sum({split}_positives), sum(n_{split})) - {overall_rate})"


def _summarize_per_applicant(data: TrainingData) -> DataFrame:
    """Count each applicant's rows and positives per split, and their missing feature values."""
    # Spark interprets the lambda per element, so only apply it to rows with missing values.
    n_missing_expr = (
        f"size(filter({FEATURE_VALUES}, value -> value IS NULL OR isnan(value)))"
    )
    row_stats_df = data.matrix.selectExpr(
        APPLICANT_ID,
        TARGET,
        "split",
        f"size({FEATURE_VALUES}) AS width",
        f"IF({has_missing_values_expr(FEATURE_VALUES)}, {n_missing_expr}, 0) AS n_missing",
    )
    aggs = {
        "n_train": f"count_if({IS_TRAIN})",
        "n_test": f"count_if({IS_TEST})",
        "train_positives": f"count_if({IS_TRAIN} AND {TARGET} = 1)",
        "test_positives": f"count_if({IS_TEST} AND {TARGET} = 1)",
        "n_missing": "sum(n_missing)",
        "width": "max(width)",
    }
    return aggregate(row_stats_df, [APPLICANT_ID], aggs)
