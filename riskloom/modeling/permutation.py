"""Permutation feature importance: the drop in a model's ROC-AUC when one feature is permuted."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.batches import apply_numpy_udf
from riskloom.functions.expressions import rank_descending, literal
from riskloom.modeling.array_auc import roc_auc_by_element, slice_starts
from riskloom.modeling.model import DefaultModel
from riskloom.modeling.preparation import FEATURE_VALUES
from riskloom.modeling.split import SEED
from riskloom.modeling.trees import Tree
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import create_literal_table

ROWS_PER_SHUFFLE_BUCKET = 1000


def compute_permutation_importance(
    model: DefaultModel, matrix_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the exact ROC-AUC before and after permuting each feature, ranked by AUC drop.

    All features are evaluated in one pass. Variant 0 is the unpermuted baseline, which is also
    reused for features that no tree splits on.
    """
    used_features = sorted(set().union(*(tree.used_features for tree in model.trees)))
    score_variants = partial(log_odds_with_each_swap, model.trees, used_features)
    variants_df = add_permuted_values(matrix_df, seed).withColumn(
        "variants",
        apply_numpy_udf(
            score_variants, "array<double>", FEATURE_VALUES, "donor_values"
        ),
    )
    slice_bounds = slice_starts(model.score(matrix_df), "log_odds", matrix_df.count())
    variant_names = ["", *(model.features[feature] for feature in used_features)]
    auc_df = roc_auc_by_element(variants_df, "variants", variant_names, slice_bounds)

    positions = {feature: position for position, feature in enumerate(used_features, 1)}
    feature_rows = [
        (name, positions.get(feature, 0)) for feature, name in enumerate(model.features)
    ]
    rows_with_baseline = [(None, 0), *feature_rows]
    positions_df = create_literal_table(
        matrix_df.sparkSession, rows_with_baseline, "feature string, position int"
    )
    return (
        positions_df.join(broadcast(auc_df), "position")
        .selectExpr(
            "feature",
            "n_defaulters + n_repayers AS n_test",
            "max(IF(feature IS NULL, roc_auc, NULL)) OVER () AS baseline_auc",
            "roc_auc AS shuffled_auc",
        )
        .filter("feature IS NOT NULL")
        .selectExpr("*", "baseline_auc - shuffled_auc AS auc_drop")
        .selectExpr("*", f"{rank_descending('auc_drop', 'feature')} AS drop_rank")
    )


def add_permuted_values(matrix_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``donor_values``, the feature arrays pseudo-randomly permuted across rows.

    Rows are hashed into small buckets and each takes the values of the next row in its bucket,
    wrapping around at the end. Any other row is equally likely to be the donor, and no global
    sort is needed.
    """
    n_buckets = max(1, math.ceil(matrix_df.count() / ROWS_PER_SHUFFLE_BUCKET))
    hash_expr = f"xxhash64('shuffle', {literal(seed)}, {APPLICANT_ID})"
    bucketed_df = matrix_df.selectExpr(
        "*", f"{hash_expr} AS draw", f"pmod({hash_expr}, {n_buckets}) AS ring"
    )
    over_bucket = "OVER (PARTITION BY ring ORDER BY draw)"
    donor_expr = f"coalesce(lead({FEATURE_VALUES}) {over_bucket}, first({FEATURE_VALUES}) {over_bucket})"
    return bucketed_df.selectExpr(*matrix_df.columns, f"{donor_expr} AS donor_values")


def log_odds_with_each_swap(
    trees: Sequence[Tree], features: Sequence[int], own: np.ndarray, donor: np.ndarray
) -> np.ndarray:
    """Return baseline log-odds, then log-odds with each of ``features`` in turn taken from ``donor``.

    A swap changes a row's leaf only if the donor value diverges from the original decision path,
    so each tree is re-traversed only from those divergence points rather than once per feature.
    """
    row_indices = np.arange(own.shape[1])
    log_odds = np.zeros(len(row_indices))
    deltas = np.zeros(own.shape)
    stacked_values = np.stack([own, donor])
    for tree in trees:
        leaves = tree.leaves(own)
        feature_offsets = tree.features * len(row_indices)
        baseline_values = tree.leaf_values.take(leaves)
        log_odds += baseline_values
        diverged_offsets = []
        for level in range(tree.depth):
            children = (
                (leaves + len(tree.leaf_values)) >> (tree.depth - level - 1)
            ) - 1
            nodes = (children - 1) >> 1
            swap_offsets = feature_offsets.take(nodes)
            nodes = (
                2 * nodes
                + 1
                + (
                    donor.take(swap_offsets + row_indices)
                    >= tree.thresholds.take(nodes)
                )
            )
            diverges = np.all(
                [
                    nodes != children,
                    *(swap_offsets != prev for prev in diverged_offsets),
                ],
                axis=0,
            )
            diverged_offsets.append(np.where(diverges, swap_offsets, -1))
            diverged_rows = np.flatnonzero(diverges)
            nodes, swap_offsets = nodes.take(diverged_rows), swap_offsets.take(
                diverged_rows
            )
            for _ in range(level + 1, tree.depth):
                split_offsets = feature_offsets.take(nodes)
                values = stacked_values.take(
                    (split_offsets == swap_offsets) * own.size
                    + split_offsets
                    + diverged_rows
                )
                nodes = 2 * nodes + 1 + (values >= tree.thresholds.take(nodes))
            delta = tree.leaf_values.take(
                nodes - len(tree.features)
            ) - baseline_values.take(diverged_rows)
            deltas.ravel()[swap_offsets + diverged_rows] += delta
    return np.vstack([log_odds, log_odds + deltas[list(features)]])
