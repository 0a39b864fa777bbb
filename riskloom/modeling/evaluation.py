"""Evaluation metrics for risk scores.

Several scores are evaluated at once. ``scored_df`` has one row ``(position, target, risk)`` per
score and applicant, where ``position`` is the score's index and a higher ``risk`` means default is
more likely. Exact metrics take the output of ``compute_threshold_counts``, and classification
metrics read a 0/1 column ``predicted`` instead of ``risk``. ``score_names`` lists the names by
position; a score with no input rows still appears in the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import (
    case_when,
    literal,
    alias_exprs,
    ratio_or_default,
)
from riskloom.operators.melt import lookup_by_position, aggregate_by_position
from riskloom.operators.quantiles import magnitude_bucket_expr
from riskloom.operators.running_totals import add_running_totals
from riskloom.sources.schemas import TARGET
from riskloom.sources.scratch import materialize

DECISION_THRESHOLD = 0.5
CLASS_NAMES = ("Repays", "Defaults")
WEIGHTED_AVERAGE = "Weighted avg"

# Minimum ROC-AUC for each performance band; anything lower is 'below'.
AUC_BANDS = {"strong": 0.80, "good": 0.77, "moderate": 0.74}

AUC_TOLERANCE = 0.0005
RISK_BUCKETS_PER_OCTAVE = 1024

_CONFUSION_CELLS = ((0, 0), (0, 1), (1, 0), (1, 1))
_CLASS_COUNT_AGGS = {
    "positives": f"count_if({TARGET} = 1)",
    "negatives": f"count_if({TARGET} = 0)",
}
_PAIR_COUNT_EXPR = "double(sum(positives)) * sum(negatives)"
_AUC_AGGS = {
    "n_defaulters": "coalesce(sum(positives), 0)",
    "n_repayers": "coalesce(sum(negatives), 0)",
    "roc_auc": f"try_divide(sum(negatives * (running_positives - positives / 2)), {_PAIR_COUNT_EXPR})",
}


def auc_band_expr(auc: str) -> str:
    """Return SQL for the performance band of a ROC-AUC, which is null if the AUC is null."""
    bands = {
        band: f"{auc} >= {literal(min_auc)}" for band, min_auc in AUC_BANDS.items()
    }
    return case_when(bands | {"below": f"{auc} IS NOT NULL"})


def compute_threshold_counts(scored_df: DataFrame) -> DataFrame:
    """Count each class per distinct risk, with running totals in descending risk order."""
    negated_df = scored_df.selectExpr("position", TARGET, "-risk AS safety")
    counts_df = aggregate(negated_df, ["position", "safety"], _CLASS_COUNT_AGGS)
    return add_running_totals(counts_df, "position", "safety", list(_CLASS_COUNT_AGGS))


def compute_roc_curve(
    threshold_counts_df: DataFrame, score_names: Sequence[str]
) -> DataFrame:
    """Return one ROC point per score and distinct risk, treating ``risk >= threshold`` as positive."""
    return threshold_counts_df.selectExpr(
        f"{lookup_by_position(score_names)} AS score_name",
        "0 - safety AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
    )


def roc_auc(threshold_counts_df: DataFrame, score_names: Sequence[str]) -> DataFrame:
    """Compute class sizes and exact ROC-AUC per score.

    Tied pairs count as half. The AUC is null if either class is empty.
    """
    return aggregate_by_position(
        threshold_counts_df, {"score_name": score_names}, _AUC_AGGS
    ).drop("n_rows")


def summarize_auc(
    threshold_counts_df: DataFrame, score_names: Sequence[str]
) -> DataFrame:
    """Return the row count, default rate, exact ROC-AUC and performance band per score."""
    return roc_auc(threshold_counts_df, score_names).selectExpr(
        "score_name",
        "n_defaulters + n_repayers AS n_scored",
        "try_divide(n_defaulters, n_defaulters + n_repayers) AS positive_rate",
        "roc_auc",
        f"{auc_band_expr('roc_auc')} AS band",
    )


def compute_bucketed_auc(scored_df: DataFrame, score_names: Sequence[str]) -> DataFrame:
    """Estimate ``roc_auc`` in one pass by binning risks into a bounded number of narrow buckets.

    Pairs within a bucket count as ties, so each is off by at most half. ``max_error`` is the
    resulting error bound.
    """
    bucket_expr = magnitude_bucket_expr("risk", RISK_BUCKETS_PER_OCTAVE)
    bucket_aggs = _CLASS_COUNT_AGGS | {"is_mixed": "min(risk) < max(risk)"}
    bucketed_df = scored_df.selectExpr("*", f"{bucket_expr} AS bucket")
    counts_df = aggregate(bucketed_df, ["position", "bucket"], bucket_aggs)
    window_spec = "PARTITION BY position ORDER BY bucket DESC ROWS UNBOUNDED PRECEDING"
    cumulative_df = counts_df.selectExpr(
        "*", f"sum(positives) OVER ({window_spec}) AS running_positives"
    )
    error_agg = {
        "max_error": f"try_divide(sum(IF(is_mixed, positives / 2 * negatives, 0)), {_PAIR_COUNT_EXPR})"
    }
    return aggregate_by_position(
        cumulative_df, {"score_name": score_names}, _AUC_AGGS | error_agg
    ).drop("n_rows")


def compute_approximate_auc(
    scored_df: DataFrame, score_names: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate ``roc_auc`` to within ``tolerance``.

    Falls back to the exact AUC for scores too tightly clustered for the buckets to resolve.
    """
    estimates_df = materialize(compute_bucketed_auc(scored_df, score_names))
    imprecise_df = estimates_df.filter(f"max_error > {literal(tolerance)}")
    imprecise_positions = [row.position for row in imprecise_df.collect()]
    estimates_df = estimates_df.drop("max_error")
    if not imprecise_positions:
        return estimates_df
    needs_exact = f"position IN ({', '.join(map(str, imprecise_positions))})"
    exact_df = roc_auc(
        compute_threshold_counts(scored_df.filter(needs_exact)), score_names
    ).filter(needs_exact)
    return estimates_df.filter(f"NOT {needs_exact}").unionByName(exact_df)


def confusion_counts(scored_df: DataFrame, score_names: Sequence[str]) -> DataFrame:
    """Return one row for each of the four cells of each score's confusion matrix."""
    stack_args = ", ".join(
        f"{actual}, {pred}, n_{actual}{pred}" for actual, pred in _CONFUSION_CELLS
    )
    return _aggregate_confusion_matrix(scored_df, score_names).selectExpr(
        "score_name", f"stack(4, {stack_args}) AS ({TARGET}, predicted, n_rows)"
    )


def class_metrics(scored_df: DataFrame, score_names: Sequence[str]) -> DataFrame:
    """Compute support, precision, recall and F1 per class, plus support-weighted averages.

    Undefined metrics are reported as 0.
    """
    stack_args = ", ".join(
        f"'{name}', n_{label}{label}, n_{label}0 + n_{label}1, n_0{label} + n_1{label}"
        for label, name in enumerate(CLASS_NAMES)
    )
    metrics = {
        "precision_score": ratio_or_default("n_right", "n_predicted"),
        "recall_score": ratio_or_default("n_right", "support"),
        "f1_score": ratio_or_default("2 * n_right", "support + n_predicted"),
    }
    per_class_df = (
        _aggregate_confusion_matrix(scored_df, score_names)
        .selectExpr(
            "score_name",
            f"stack(2, {stack_args}) AS (own, n_right, support, n_predicted)",
        )
        .selectExpr("*", *alias_exprs(metrics))
        .selectExpr("*", f"explode(array(own, '{WEIGHTED_AVERAGE}')) AS class_name")
    )
    averages = {
        name: ratio_or_default(f"sum({name} * support)", "sum(support)")
        for name in metrics
    }
    aggs = {"support": "sum(support)"} | averages
    return aggregate(per_class_df, ["score_name", "class_name"], aggs)


def _aggregate_confusion_matrix(
    scored_df: DataFrame, score_names: Sequence[str]
) -> DataFrame:
    cell_aggs = {
        f"n_{actual}{pred}": f"count_if({TARGET} = {actual} AND predicted = {pred})"
        for actual, pred in _CONFUSION_CELLS
    }
    return aggregate_by_position(scored_df, {"score_name": score_names}, cell_aggs)
