"""Connected components and personalised PageRank using iterative joins and aggregations.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
PageRank salts the edges of high-degree nodes. In connected components the edges change on every
iteration, so the joins use a plain shuffle on both sides and let AQE split skewed partitions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from riskloom.errors import InputError
from riskloom.llm.joins import KeySalter
from riskloom.session import get_parallelism
from riskloom.sources.scratch import LoopState, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for ``(high, low)`` edges; a root is its component's smallest node.

    ``high`` must exceed ``low``. Roots get no row of their own. Alternates large-star and
    small-star steps (Kiveris et al., 2014), converging in roughly log(longest path) iterations.
    After each pair of steps, every task also contracts the components within its own partition.
    Even a small graph uses full parallelism; a large one gets a task per ``edges_per_task`` edges.
    """
    state = LoopState()
    edges = state.store(edges.select("high", "low"))
    while not _is_star_forest(edges):
        n_tasks = max(
            get_parallelism(edges.sparkSession),
            math.ceil(edges.count() / edges_per_task),
        )
        next_edges = _small_star(_large_star(edges)).repartition(n_tasks)
        edges = state.store(
            next_edges.mapInArrow(_contract_local_components, edges.schema)
        )
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_get_min_neighbours(edges), col("low") == col("node"), "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_get_min_neighbours(edges), col("high") == col("node"))
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each non-root node to its local component root."""
    if not (pairs := [np.stack([batch["high"], batch["low"]]) for batch in batches]):
        return
    nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
    roots = np.arange(len(nodes))
    while np.ptp(endpoint_roots := roots[endpoints], axis=0).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots][is_non_root]}
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    # Aggregating the node id forces a new shuffle for the join, which AQE needs to split hot keys.
    minima = edges.groupBy("high").agg(
        F.max("high").alias("node"), F.min("low").alias("least")
    )
    return minima.drop("high")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return ``(node, score)`` for all nodes reachable from the seeds.

    ``edges`` must be materialised, distinct ``(source, target)`` rows. Each seed ``node`` starts
    with a mass of 1, and every node distributes ``damping`` times the mass it receives evenly over
    its targets. The scores are proportional to personalised PageRank, on a scale that does not
    shrink as the graph grows. Iteration stops once the total residual mass is at most
    ``tolerance``, regardless of the number of seeds. The scores then underestimate by at most
    ``tolerance * damping / (1 - damping)`` in total.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise InputError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    salter = KeySalter(edges, "source")
    out_degrees = edges.groupBy("source").count()
    weighted_edges = salter.join(edges, out_degrees).withColumn(
        "share", damping / col("count")
    )
    weighted_edges = materialize(weighted_edges.drop("count"))
    state = LoopState()
    ranks = state.store(
        seeds.selectExpr("node", "1D AS score", "1D AS under_way").distinct()
    )
    residual = ranks.count()
    while residual > tolerance:
        active_nodes = ranks.filter("under_way > 0").selectExpr(
            "node AS source", "under_way"
        )
        contributions = (
            salter.join(weighted_edges, active_nodes)
            .selectExpr("target AS node", "under_way * share AS amount")
            .selectExpr("node", "amount AS score", "amount AS under_way")
        )
        by_node = contributions.union(ranks.withColumn("under_way", lit(0.0))).groupBy(
            "node"
        )
        ranks = state.store(
            by_node.agg(*(F.sum(c).alias(c) for c in ("score", "under_way")))
        )
        residual = ranks.agg(F.sum("under_way")).first()[0]
    return ranks.select("node", "score")
