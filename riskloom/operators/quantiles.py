"""Exact order statistics for many columns at once, without sorting or collecting their values.

Spark's exact ``percentile`` holds all values of a column in one task. Here, each pass builds a
histogram with a bounded number of buckets and finds the bucket containing each requested rank,
which the next pass subdivides. Each pass narrows the range by a factor of 65,536 and ties resolve
immediately, so a million rows take about two passes and a trillion about four.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from riskloom.errors import CheckFailed
from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import array_of, as_double, literal
from riskloom.operators.melt import melt_columnar, aggregate_by_position
from riskloom.sources.tables import create_literal_table

FIRST_PASS_BUCKETS_PER_OCTAVE = 32
NARROWING_BUCKETS = 65_536

# A KLL sketch of this size has a rank error of at most 0.0005 for all ranks, with 99% confidence.
SKETCH_SIZE = 6000

# Every positive double is greater than 2 ** -_OCTAVE_OFFSET.
_OCTAVE_OFFSET = 1075


@dataclass
class OrderStatistics:
    """A column's non-null count and its value at each requested rank (None if there is none)."""

    count: int
    values: list


def magnitude_bucket_expr(value_expr: str, buckets_per_octave: int) -> str:
    """Return SQL for a monotonically non-decreasing, log-scale bucket ID that needs no known range."""
    # Spark's log2 computes the same quotient, but re-evaluates ln(2) for every value.
    log_bucket = f"floor((ln(abs(double({value_expr}))) / ln(2D) + {_OCTAVE_OFFSET}) * {buckets_per_octave})"
    return f"CASE WHEN {value_expr} > 0 THEN {log_bucket} WHEN {value_expr} < 0 THEN -{log_bucket} ELSE 0 END"


def compute_order_statistics(
    df: DataFrame, value_exprs: Sequence[str], rank_exprs: Sequence[str]
) -> list[OrderStatistics]:
    """Return the non-null values at the given zero-based ranks for each value expression.

    The values must be all doubles or all bigints. Ranks are SQL expressions over ``n``, the
    non-null count. The input is scanned once per pass, so it should be materialized.
    Each pass collects at most one row per column and rank to the driver.
    """
    results = [OrderStatistics(0, [None] * len(rank_exprs)) for _ in value_exprs]
    brackets = (
        _compute_initial_brackets(df, value_exprs, rank_exprs) if value_exprs else []
    )
    for bracket in brackets:
        results[bracket.source].count = bracket.n
    while brackets:
        unresolved = []
        for bracket in brackets:
            if bracket.rank == 0 or bracket.low == bracket.high:
                results[bracket.source].values[bracket.slot] = bracket.low
            elif bracket.rank == bracket.size - 1:
                results[bracket.source].values[bracket.slot] = bracket.high
            else:
                unresolved.append(bracket)
        brackets = _refine_brackets(df, value_exprs, unresolved) if unresolved else []
        if len(brackets) != len(unresolved):
            raise CheckFailed("the table changed between two passes over it")
    return results


def _compute_initial_brackets(
    df: DataFrame, value_exprs: Sequence[str], rank_exprs: Sequence[str]
) -> list[Row]:
    """Find the log-scale bucket that contains each requested rank."""
    bucket_expr = magnitude_bucket_expr("value", FIRST_PASS_BUCKETS_PER_OCTAVE)
    melted_df = melt_columnar(df, value_exprs).filter("value IS NOT NULL")
    buckets_df = _compute_bucket_stats(
        melted_df.selectExpr("position AS span", f"{bucket_expr} AS bucket", "value")
    )
    ranks_array = array_of(f"bigint({rank})" for rank in rank_exprs)
    candidates_df = buckets_df.selectExpr(
        "*", "span AS source", f"posexplode({ranks_array}) AS (slot, rank)"
    )
    return _find_rank_buckets(candidates_df)


def _refine_brackets(
    df: DataFrame, value_exprs: Sequence[str], brackets: Sequence[Row]
) -> list[Row]:
    """Narrow each bracket using equal-width buckets, scanning only the unresolved columns."""
    spark = df.sparkSession
    column_indices = sorted({bracket.source for bracket in brackets})
    melted_df = melt_columnar(df, (value_exprs[index] for index in column_indices))
    value_type = dict(melted_df.dtypes)["value"]
    # Adjacent ranks usually share a bucket, so deduplicate the ranges to split each only once.
    span_ids, rank_rows = {}, []
    for bracket in brackets:
        bounds = (column_indices.index(bracket.source), bracket.low, bracket.high)
        span_id = span_ids.setdefault(bounds, len(span_ids))
        rank_rows.append((span_id, bracket.source, bracket.slot, bracket.rank))
    spans_df = create_literal_table(
        spark,
        [(span_id, *bounds) for bounds, span_id in span_ids.items()],
        f"span int, position int, low {value_type}, high {value_type}",
    )
    in_range_df = melted_df.join(broadcast(spans_df), "position").filter(
        "value BETWEEN low AND high"
    )
    bucket_expr = f"floor((value - low) / (high - low) * {NARROWING_BUCKETS})"
    buckets_df = _compute_bucket_stats(
        in_range_df.selectExpr("span", f"{bucket_expr} AS bucket", "value")
    )
    ranks_df = create_literal_table(
        spark, rank_rows, "span int, source int, slot int, rank bigint"
    )
    return _find_rank_buckets(buckets_df.join(broadcast(ranks_df), "span"))


def _compute_bucket_stats(bucketed_df: DataFrame) -> DataFrame:
    agg_exprs = {"size": "count(*)", "low": "min(value)", "high": "max(value)"}
    return aggregate(bucketed_df, ["span", "bucket"], agg_exprs).selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY span ORDER BY bucket) - size AS below",
        "sum(size) OVER (PARTITION BY span) AS n",
    )


def _find_rank_buckets(candidates_df: DataFrame) -> list[Row]:
    """Collect the bucket containing each requested rank (``slot``) of each column (``source``).

    Each returned bracket holds the bucket's ``low`` and ``high`` values, its ``size``, and the
    ``rank`` relative to the start of the bucket.
    """
    matched_df = candidates_df.filter("rank >= below AND rank < below + size")
    relative_rank = "rank - below AS rank"
    return matched_df.selectExpr(
        "source", "slot", "n", "low", "high", "size", relative_rank
    ).collect()


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, interpolated at ``q * (n - 1)``; None if it has no values."""
    rank_exprs = [
        f"{round_fn}({literal(float(q))} * (n - 1))"
        for q in probabilities
        for round_fn in ("floor", "ceil")
    ]
    order_stats = compute_order_statistics(
        df, [as_double(name) for name in columns], rank_exprs
    )
    return {
        name: _interpolate_quantiles(stats, probabilities)
        for name, stats in zip(columns, order_stats)
    }


def _interpolate_quantiles(
    stats: OrderStatistics, probabilities: Sequence[float]
) -> list[float | None]:
    if stats.count == 0:
        return [None] * len(probabilities)
    bounds = zip(probabilities, stats.values[::2], stats.values[1::2])
    max_rank = stats.count - 1
    return [low + (high - low) * (q * max_rank % 1) for q, low, high in bounds]


def compute_approx_quantiles(
    melted_df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles in one pass using KLL sketches.

    Returns one ``(column_name, n_values, *probabilities)`` row per melted column. Each estimate is
    an actual value from the column, with a normalized rank error below 0.001.
    """
    sketch_expr = f"kll_sketch_agg_double(value, {SKETCH_SIZE})"
    quantiles_expr = f"kll_sketch_get_quantile_double({sketch_expr}, {array_of(map(literal, probabilities.values()))})"
    agg_exprs = {
        name: f"IF(count(value) > 0, {quantiles_expr}[{i}], NULL)"
        for i, name in enumerate(probabilities)
    }
    quantiles_df = aggregate_by_position(
        melted_df.filter("value IS NOT NULL"), {"column_name": columns}, agg_exprs
    )
    return quantiles_df.selectExpr("column_name", "n_rows AS n_values", *probabilities)
