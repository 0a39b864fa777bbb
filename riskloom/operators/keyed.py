"""Key-based deduplication and filtering."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, pmod, shiftright

from riskloom.sources.scratch import materialize

MAX_BROADCAST_KEYS = 1_000_000
MAX_STRETCHES = 1_000_000
N_SALTS = 16


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark applies this limit in every task before the shuffle, so even a hot key shuffles at most
    one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a numeric key, however far apart the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task, so duplicates within each
    Arrow batch are removed first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch[key], return_index=True)[1]) for batch in batches
        )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


class KeySet:
    """Materialized distinct values of short key columns, used to filter other tables.

    A small key set is broadcast so that a large table can be filtered without a shuffle; a larger
    one uses a sort-merge join. A table sorted by key is scanned only within the key range.
    """

    def __init__(self, df: DataFrame, *columns: str):
        self.columns = list(columns)
        self.rows = materialize(df.select(*columns).dropna().distinct())
        leading_key = col(columns[0])
        n_keys, min_key, max_key = self.rows.agg(
            count("*"), F.min(leading_key), F.max(leading_key)
        ).first()
        self.is_small = n_keys <= MAX_BROADCAST_KEYS
        # Without a join hint, Spark would broadcast millions of keys because their file is small.
        self._strategy = "broadcast" if self.is_small else "merge"
        self._side = self.rows.hint(self._strategy)
        self._bounds = (min_key, max_key)
        self._in_range = leading_key.between(min_key, max_key)

    def matching(self, df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set (left semi join).

        For skewed keys, ``spread_by`` names columns that distinguish rows with the same key. A
        shuffle join is then salted with them, adaptive query execution can split it further, and a
        downstream aggregation by key can partially aggregate before its own shuffle.
        """
        in_range_df = df.filter(self._in_range)
        if self.is_small or set(spread_by) <= set(self.columns):
            return in_range_df.join(self._side, self.columns, "left_semi")
        salted_df = in_range_df.withColumn(
            "_salt", pmod(F.hash(*spread_by), lit(N_SALTS))
        )
        salted_keys_df = self.rows.withColumn(
            "_salt", explode(lit(list(range(N_SALTS))))
        )
        matched_df = salted_df.join(
            salted_keys_df.hint(self._strategy), [*self.columns, "_salt"], "left_semi"
        )
        return matched_df.drop("_salt")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the set (left anti join)."""
        return df.join(self._side, self.columns, "left_anti")

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Return a superset of the matching rows without shuffling ``df``.

        The leading key must be an integer. If there are too many keys to broadcast, their range is
        divided into at most roughly ``MAX_STRETCHES`` equal-width buckets. The non-empty buckets are
        broadcast instead, and rows in all other buckets are dropped.
        """
        if self.is_small:
            return self.matching(df)
        min_key, max_key = self._bounds
        shift_bits = ((max_key - min_key) // MAX_STRETCHES).bit_length()
        bucket = shiftright(col(self.columns[0]).cast("bigint"), shift_bits)
        key_buckets_df = broadcast(
            self.rows.select(bucket.alias("_stretch")).distinct()
        )
        in_range_df = df.filter(self._in_range)
        return in_range_df.join(key_buckets_df, bucket == col("_stretch"), "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
