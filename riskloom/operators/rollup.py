"""Aggregate a child table to one row per key from declarative feature definitions.

Each feature is a ``Measure``: a few simple aggregates and a formula over them. Row filters and time
windows are expressed as conditional aggregates, so a whole rollup is a single ``groupBy``. Spark
partially aggregates before the shuffle, so a skewed key with a third of the rows is as cheap as any
other. Partial aggregates can also be stored and merged incrementally without rereading old rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import (
    floored_ratio,
    binary_flag,
    alias_exprs,
    quoted,
)
from riskloom.operators.melt import melt


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate expression and the optional function that merges it across disjoint row sets."""

    aggregate: str
    merge: str | None = None


@dataclass(frozen=True)
class Measure:
    """A feature definition whose ``formula`` builds its SQL from one expression per partial aggregate."""

    parts: tuple[PartialAggregate, ...]
    formula: Callable[..., str] = str


def count(value: str = "*") -> Measure:
    """Count all rows, or the non-null values of an expression."""
    return Measure((PartialAggregate(f"count({value})", "sum"),))


def count_where(condition: str) -> Measure:
    """Count the rows that match the condition."""
    return count(only(condition, "1"))


def sum_or_zero(value: str) -> Measure:
    """Sum the non-null values, defaulting to 0 if there are none."""
    return Measure(
        (PartialAggregate(f"sum({value})", "sum"),), "coalesce({}, 0)".format
    )


def mean(value: str) -> Measure:
    """Average the non-null values."""
    partial_aggs = (
        PartialAggregate(f"sum(CAST({value} AS DOUBLE))", "sum"),
        *count(value).parts,
    )
    return Measure(partial_aggs, "try_divide({}, {})".format)


def maximum(value: str) -> Measure:
    """Compute the maximum value."""
    return Measure((PartialAggregate(f"max({value})", "max"),))


def minimum(value: str) -> Measure:
    """Compute the minimum value."""
    return Measure((PartialAggregate(f"min({value})", "min"),))


def any_where(condition: str) -> Measure:
    """Compute a flag that is 1 if any row matches the condition and 0 otherwise."""
    return maximum(binary_flag(condition))


def sample_stddev(value: str) -> Measure:
    """Compute the sample standard deviation, or null with fewer than two values. Not mergeable."""
    return Measure((PartialAggregate(f"stddev_samp({value})"),))


def count_distinct(value: str) -> Measure:
    """Compute the exact distinct count. Not mergeable."""
    return Measure((PartialAggregate(f"count(DISTINCT {value})"),))


def only(condition: str, value: str) -> str:
    """Return SQL that nulls out the value on non-matching rows so that aggregates ignore them."""
    return f"IF({condition}, {value}, NULL)"


def combine_measures(formula: Callable[..., str], *measures: Measure) -> Measure:
    """Derive a measure from others, passing each one's SQL expression to ``formula``."""

    def combined_formula(*partial_exprs: str) -> str:
        expr_iter = iter(partial_exprs)
        return formula(
            *(m.formula(*(next(expr_iter) for _ in m.parts)) for m in measures)
        )

    return Measure(
        tuple(agg for measure in measures for agg in measure.parts), combined_formula
    )


def rate(numerator: Measure, denominator: Measure) -> Measure:
    """Divide one count by another, clamping the denominator to at least 1."""
    return combine_measures(
        lambda num, denom: floored_ratio(num, denom, 1), numerator, denominator
    )


def trend(value: str, is_recent: str) -> Measure:
    """Compute the mean of recent rows minus the mean of earlier rows, or null if either is missing."""
    recent_mean = mean(only(is_recent, value))
    earlier_mean = mean(only(f"NOT ({is_recent})", value))
    return combine_measures("({} - {})".format, recent_mean, earlier_mean)


@dataclass(frozen=True)
class Rollup:
    """A set of features aggregated by ``key``. Rows with a null key are dropped."""

    key: str
    features: Mapping[str, Measure]

    def apply(self, df: DataFrame) -> DataFrame:
        """Compute the features for a batch or streaming DataFrame."""
        feature_exprs = {
            name: measure.formula(*(agg.aggregate for agg in measure.parts))
            for name, measure in self.features.items()
        }
        return self._per_key(df, feature_exprs)

    def partials(self, df: DataFrame) -> DataFrame:
        """Compute the partial aggregates consumed by ``merge`` and ``finish``."""
        return self._per_key(
            df, {name: agg.aggregate for name, agg in self._parts().items()}
        )

    def merge(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Merge the partial aggregates of two disjoint sets of rows."""
        partial_aggs = self._parts()
        unmergeable = [
            agg.aggregate for agg in partial_aggs.values() if agg.merge is None
        ]
        if unmergeable:
            raise ValueError(
                f"cannot be merged without the raw rows: {', '.join(unmergeable)}"
            )
        merge_exprs = {
            name: f"{agg.merge}({name})" for name, agg in partial_aggs.items()
        }
        return self._per_key(
            stored_df.selectExpr(self.key, *partial_aggs).unionByName(new_df),
            merge_exprs,
        )

    def finish(self, partials_df: DataFrame) -> DataFrame:
        """Compute the final features, keeping the partial aggregates as trailing columns."""
        feature_exprs = {
            name: measure.formula(*self._part_names(name))
            for name, measure in self.features.items()
        }
        return partials_df.selectExpr(
            self.key, *alias_exprs(feature_exprs), *self._parts()
        )

    def _per_key(self, df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
        return aggregate(df.filter(f"{self.key} IS NOT NULL"), [self.key], agg_exprs)

    def _part_names(self, feature_name: str) -> list[str]:
        return [
            f"{feature_name}_part{i}"
            for i in range(len(self.features[feature_name].parts))
        ]

    def _parts(self) -> dict[str, PartialAggregate]:
        return {
            column_name: agg
            for name, measure in self.features.items()
            for column_name, agg in zip(self._part_names(name), measure.parts)
        }


def compute_modes(df: DataFrame, key: str, features: Mapping[str, str]) -> DataFrame:
    """Compute the mode of each column per key, breaking ties by the smallest value.

    ``features`` maps output names to columns of the same type. Counting by key and value first
    spreads a hot key across tasks, whereas Spark's ``mode`` would hold all its values in one buffer.
    """
    melted_df = melt(df, map(quoted, features.values()), keep=[key])
    non_null_df = melted_df.filter(f"{key} IS NOT NULL AND value IS NOT NULL")
    counts_df = aggregate(
        non_null_df, [key, "position", "value"], {"rarity": "-count(*)"}
    )
    mode_exprs = {
        name: f"min({only(f'position = {position}', 'struct(rarity, value)')}).value"
        for position, name in enumerate(features)
    }
    return aggregate(counts_df, [key], mode_exprs)
