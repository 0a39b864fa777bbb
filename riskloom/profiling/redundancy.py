"""Detect redundant features. ``corr_df`` is the output of ``compute_pairwise_correlations``."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from riskloom.functions.expressions import is_any_of, literal, round_for_comparison
from riskloom.profiling.origins import history_group_sql, ranking_group_sql
from riskloom.profiling.ranking import get_target_correlations_from_matrix
from riskloom.sources.schemas import DOCUMENT_FLAGS, EXTERNAL_SCORES, TARGET
from riskloom.sources.tables import create_literal_table

REDUNDANCY_THRESHOLD = 0.85
NEAR_DUPLICATE_THRESHOLD = 0.90
SCORE_OVERLAP_THRESHOLD = 0.70

# Groups of application columns that are known to be related, each in schema order.
RELATED_COLUMN_GROUPS = {
    "amounts": ("amt_credit", "amt_annuity", "amt_goods_price"),
    "documents": DOCUMENT_FLAGS,
    "external": EXTERNAL_SCORES,
}

# Delinquency features from different sources, and the subset compared with the external scores.
DELINQUENCY_FEATURES = (
    "bureau_bal_dpd_rate",
    "bureau_bal_worst_ever_status",
    "inst_late_rate",
    "inst_avg_days_late",
    "pos_dpd_rate",
    "pos_max_dpd",
    "cc_dpd_rate",
    "cc_max_dpd",
    "systemic_delinquency_score",
)
BEHAVIOUR_FEATURES = (
    "inst_late_rate",
    "bureau_bal_worst_ever_status",
    "bureau_bal_dpd_rate",
    "systemic_delinquency_score",
)
SCORE_FEATURES = (*EXTERNAL_SCORES, "ext_source_mean")


def filter_correlations(corr_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter the correlation matrix to pairs where both columns are in ``columns``."""
    first_selected = is_any_of("column_1", columns)
    second_selected = is_any_of("column_2", columns)
    return corr_df.filter(f"{first_selected} AND {second_selected}")


def get_pairwise_correlations(corr_df: DataFrame) -> DataFrame:
    """Return the off-diagonal pairs with their shared row count and signed correlation."""
    off_diagonal_df = corr_df.filter("position_1 < position_2")
    return off_diagonal_df.select("column_1", "column_2", "n_pairs", "correlation")


def pivot_correlations(
    corr_df: DataFrame, columns: Sequence[str] = DELINQUENCY_FEATURES
) -> DataFrame:
    """Pivot the correlations into a square matrix with a row and column for each of ``columns``."""
    selected_df = _symmetrize_correlations(corr_df).filter(
        col("column_1").isin(*columns)
    )
    grouped = selected_df.groupBy(col("column_1").alias("feature"))
    return grouped.pivot("column_2", list(columns)).max("correlation")


def find_redundant_pairs(
    corr_df: DataFrame, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Find highly correlated pairs, preferring the column more correlated with the target.

    Ties go to the earlier column. The matrix must include the target.
    """
    target_corr_df = get_target_correlations_from_matrix(corr_df)
    pairs_df = _filter_correlated_pairs(corr_df, threshold)
    for side in (1, 2):
        side_corr_df = target_corr_df.selectExpr(
            f"column_name AS column_{side}",
            f"{round_for_comparison('abs_corr')} AS strength_{side}",
        )
        pairs_df = pairs_df.join(broadcast(side_corr_df), f"column_{side}")
    preferred = "IF(strength_1 >= strength_2, column_1, column_2)"
    return pairs_df.selectExpr(
        "column_1", "column_2", "abs_corr", f"{preferred} AS preferred"
    )


def add_source_groups(pairs_df: DataFrame) -> DataFrame:
    """Add the source group of both columns to the output of ``find_redundant_pairs``."""
    source_exprs = (
        f"{ranking_group_sql(f'column_{side}')} AS source_{side}" for side in (1, 2)
    )
    return pairs_df.selectExpr(
        "column_1", "column_2", *source_exprs, "abs_corr", "preferred"
    )


def find_within_source_redundancy(
    corr_df: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find near-duplicate features that were aggregated from the same history table."""
    source_1 = history_group_sql("column_1")
    source_2 = history_group_sql("column_2")
    same_source_df = _filter_correlated_pairs(corr_df, threshold).filter(
        f"{source_1} = {source_2}"
    )
    return same_source_df.selectExpr(f"{source_1} AS source_group", "*")


def get_group_correlations(
    corr_df: DataFrame, groups: Mapping[str, Sequence[str]] = RELATED_COLUMN_GROUPS
) -> DataFrame:
    """Return the correlation of every pair within each named group, flagging collinear pairs."""
    blocks = {
        name: (combinations(columns, 2), REDUNDANCY_THRESHOLD)
        for name, columns in groups.items()
    }
    flagged_df = _check_block_correlations(corr_df, blocks)
    return flagged_df.withColumnsRenamed(
        {"block": "group_name", "overlapping": "collinear"}
    )


def check_delinquency_overlap(corr_df: DataFrame) -> DataFrame:
    """Check how delinquency features correlate with each other and with the external scores."""
    blocks = {
        "delinquency": (combinations(DELINQUENCY_FEATURES, 2), REDUNDANCY_THRESHOLD),
        "external": (
            product(SCORE_FEATURES, BEHAVIOUR_FEATURES),
            SCORE_OVERLAP_THRESHOLD,
        ),
    }
    return _check_block_correlations(corr_df, blocks)


def find_redundancy_clusters(
    corr_df: DataFrame, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Cluster highly correlated features into connected components and keep one from each.

    Evaluating pairs independently can drop every member of a cluster; this always keeps the member
    most correlated with the target. The graph's nodes are columns, so the data collected to the
    driver is bounded by the schema.
    """
    edges_df = _filter_correlated_pairs(corr_df, threshold).filter(
        f"'{TARGET}' NOT IN (column_1, column_2)"
    )
    clusters: dict[str, frozenset[str]] = {}
    for edge in edges_df.select("column_1", "column_2").collect():
        merged = frozenset(edge).union(*(clusters.get(name, ()) for name in edge))
        clusters.update(dict.fromkeys(merged, merged))
    clusters_df = create_literal_table(
        corr_df.sparkSession,
        [(name, min(members), len(members)) for name, members in clusters.items()],
        "column_name string, first_member string, n_members int",
    )
    target_corr_df = get_target_correlations_from_matrix(corr_df).filter(
        f"column_name != '{TARGET}'"
    )
    cluster_key = "coalesce(first_member, column_name)"
    window_spec = f"PARTITION BY {cluster_key} ORDER BY {round_for_comparison('abs_corr')} DESC NULLS LAST, position"
    return (
        target_corr_df.join(broadcast(clusters_df), "column_name", "left")
        .selectExpr(
            "column_name AS feature",
            f"{cluster_key} AS cluster_name",
            "coalesce(n_members, 1) AS cluster_size",
            f"first(column_name) OVER ({window_spec}) AS representative",
        )
        .selectExpr("*", "feature = representative AS kept")
    )


def _filter_correlated_pairs(corr_df: DataFrame, threshold: float) -> DataFrame:
    correlated_df = get_pairwise_correlations(corr_df).filter(
        f"abs(correlation) > {literal(threshold)}"
    )
    return correlated_df.selectExpr(
        "column_1", "column_2", "abs(correlation) AS abs_corr"
    )


def _symmetrize_correlations(corr_df: DataFrame) -> DataFrame:
    transposed_df = get_pairwise_correlations(corr_df).select(
        "column_2", "column_1", "correlation"
    )
    return corr_df.select("column_1", "column_2", "correlation").union(transposed_df)


def _check_block_correlations(
    corr_df: DataFrame, blocks: Mapping[str, tuple[Iterable[tuple[str, str]], float]]
) -> DataFrame:
    """Look up each block's pairs, in either column order, and flag those above its threshold."""
    rows = [
        (name, *pair, threshold)
        for name, (pairs, threshold) in blocks.items()
        for pair in pairs
    ]
    schema = "block string, column_1 string, column_2 string, above double"
    requested_df = create_literal_table(corr_df.sparkSession, rows, schema)
    join_key_exprs = (
        "least(column_1, column_2) AS one",
        "greatest(column_1, column_2) AS other",
    )
    lookup_df = corr_df.selectExpr(*join_key_exprs, "correlation")
    joined_df = requested_df.selectExpr("*", *join_key_exprs).join(
        broadcast(lookup_df), ["one", "other"], "left"
    )
    overlapping = "coalesce(abs(correlation) > above, false) AS overlapping"
    return joined_df.selectExpr(
        "block", "column_1", "column_2", "correlation", overlapping
    )
