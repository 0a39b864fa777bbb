"""Array expressions whose cost is linear in document length. Indices are zero-based."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    explode_outer,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def add_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that Spark will not inline into downstream expressions.

    Filters on it do not recompute it, and a Python UDF can take it even if it contains a lambda.
    """
    return df.withColumn(name, explode_outer(F.array(value)))


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def count_sliding_windows(items: Column, width: int) -> Column:
    """Count sliding windows, treating a non-empty array shorter than ``width`` as one window."""
    return greatest(size(items) - (width - 1), least(size(items), lit(1)))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""

    # With starts and ends sorted independently, a gap occurs where a start exceeds the prior end.
    def merge(starts: Column, ends: Column) -> Column:
        default = lit(True)
        lower = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), default)
        )
        upper = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, default)
        )
        return zip_with(lower, upper, span)

    def sort_endpoints(bound: Column) -> Column:
        return span(sort_array(bound["start"]), sort_array(bound["end"]))

    return bind_once(
        bind_once(spans, sort_endpoints), lambda x: merge(x["start"], x["end"])
    )


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by ``spans``, which must already be merged."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the items covered by ``spans``, which must already be merged."""

    def slice_gaps(array: Column) -> Column:
        starts = concat(F.array(lit(0)), spans["end"])
        ends = concat(spans["start"], F.array(size(array)))
        return zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    return flatten(bind_once(items, slice_gaps))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal in a single Spark call. Pass structs as dictionaries."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(sorted_values: Sequence, element_type: str, value: Column) -> Column:
    """Count the sorted constants that are at most ``value`` using binary search; 0 for null."""
    bounds = constant_array(sorted_values, element_type)
    steps = [2**power for power in range(len(sorted_values).bit_length(), -1, -1)]

    def bisect(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                get(bounds, count + step - 1) <= target, count + step
            ).otherwise(count)

        return aggregate(lit(steps), lit(0), advance)

    return bind_once(value, bisect)
