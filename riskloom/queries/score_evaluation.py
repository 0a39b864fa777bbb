"""Evaluate the three external credit scores as default predictors. Lower scores mean higher risk."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import derive_columns
from riskloom.functions.expressions import binary_flag, literal
from riskloom.modeling import evaluation
from riskloom.operators.melt import melt
from riskloom.sources.schemas import EXTERNAL_SCORES, TARGET
from riskloom.sources.tables import read_source


def score_auc_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's exact ROC-AUC and band, with the evaluated row count and default rate."""
    return evaluation.summarize_auc(
        evaluation.compute_threshold_counts(_load_score_predictions(spark, data_dir)),
        EXTERNAL_SCORES,
    )


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each score's ROC-AUC to within 0.0005 without sorting the scores."""
    estimates = evaluation.compute_approximate_auc(
        _load_score_predictions(spark, data_dir), EXTERNAL_SCORES
    )
    return estimates.selectExpr(
        "score_name", "n_defaulters", "n_repayers", "roc_auc AS approx_auc"
    )


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's ROC curve, predicting default at or below each distinct score value."""
    curve = evaluation.compute_roc_curve(
        evaluation.compute_threshold_counts(_load_score_predictions(spark, data_dir)),
        EXTERNAL_SCORES,
    )
    return derive_columns(curve, {"threshold": "0 - threshold"})


def score_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, predicting default for scores below 0.5."""
    return evaluation.confusion_counts(
        _load_score_predictions(spark, data_dir), EXTERNAL_SCORES
    )


def score_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and weighted average precision, recall and F1 at the 0.5 threshold."""
    return evaluation.class_metrics(
        _load_score_predictions(spark, data_dir), EXTERNAL_SCORES
    )


def _load_score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    melted_df = melt(
        read_source(spark, data_dir, "application_train"), EXTERNAL_SCORES, [TARGET]
    )
    prediction_expr = binary_flag(f"value < {literal(evaluation.DECISION_THRESHOLD)}")
    return melted_df.filter("value IS NOT NULL AND NOT isnan(value)").selectExpr(
        "position", TARGET, "-value AS risk", f"{prediction_expr} AS predicted"
    )
