"""Join helpers that mitigate key skew and broadcast only tables of known size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.session import get_parallelism
from riskloom.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
HOT_KEYS = 1000
ROWS_PER_SALT = 100_000


def prepare_lookup_table(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialise document keys for a join, broadcasting them if there are at most ``max_rows``."""
    materialized = materialize(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def skew_aware_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``df``, whose key may be skewed, to a materialised lookup with one row per key.

    Lookup rows for the ``HOT_KEYS`` most frequent keys are broadcast. Only the remaining rows are
    shuffled, and none of their keys can account for more than ``1 / HOT_KEYS`` of all rows.
    """
    top_keys = df.groupBy(key).count().orderBy(desc("count"), key).limit(HOT_KEYS)
    hot_keys = broadcast(materialize(top_keys.select(key)))
    hot_lookup = broadcast(lookup.join(hot_keys, key, "left_semi"))
    hot_df, cold_df = (
        df.join(hot_keys, key, how) for how in ("left_semi", "left_anti")
    )
    return hot_df.join(hot_lookup, key, "left").union(cold_df.join(lookup, key, "left"))


class KeySalter:
    """Salts the hot keys of a materialised table for joins where neither side can be broadcast.

    A key is hot if it has over ``ROWS_PER_SALT`` rows and is among the ``HOT_KEYS`` most frequent.
    Only hot-key hashes are collected, and only their rows on the right side are replicated.
    """

    def __init__(self, df: DataFrame, key: str):
        key_counts = (
            df.groupBy(xxhash64(key)).count().filter(col("count") > ROWS_PER_SALT)
        )
        hot_counts = dict(key_counts.orderBy(desc("count")).take(HOT_KEYS))
        required_salts = math.ceil(max(hot_counts.values(), default=1) / ROWS_PER_SALT)
        n_salts = min(required_salts, get_parallelism(df.sparkSession))
        self._key = key
        self._n_salts = when(xxhash64(key).isin(list(hot_counts)), n_salts).otherwise(1)

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner-join on the salted key, assuming ``left`` has the skew measured at construction."""
        salted = left.withColumn("salt", pmod(xxhash64(*left.columns), self._n_salts))
        salts = sequence(lit(0).cast("bigint"), self._n_salts - 1)
        replicated = right.withColumn("salt", explode(salts))
        return salted.join(replicated, [self._key, "salt"]).drop("salt")
