"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are grouped into tiles of equal popcount. Two tiles are compared pairwise with
XOR and a bit count in NumPy, unless their popcounts differ by more than the radius. That filter
alone still leaves a third of all pairs, so fingerprints are also hash-partitioned into lanes by
each of ``radius + 1`` bit fields. Near-duplicates match on at least one field and therefore share
that field's lane. The number of lanes scales with the corpus, and no matching pair is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)

from riskloom.llm.arrays import (
    indices,
    bind_once,
    add_non_inlined_column,
    count_sliding_windows,
)
from riskloom.llm.characters import apply_arrow_udf
from riskloom.llm.documents import (
    document_key,
    split_lowercase_words,
    pack_row,
    unpack_row,
)
from riskloom.llm.graphs import connected_components
from riskloom.llm.joins import skew_aware_left_join, prepare_lookup_table
from riskloom.sources.scratch import materialize

WHITESPACE = "\t\n\v\f\r"

_BUCKET_KEYS = ["field", "lane", "ones"]
_TILE_KEYS = [*_BUCKET_KEYS, "tile"]


@dataclass(frozen=True)
class SimHashSettings:
    """Configuration for SimHash near-duplicate detection.

    Fingerprints match if their Hamming distance is at most ``radius``. ``lane_size`` and
    ``tile_size`` affect performance only.
    """

    shingle_words: int = 3
    radius: int = 2
    lane_size: int = 8192
    tile_size: int = 1024

    @property
    def field_masks(self) -> list[int]:
        """The ``radius + 1`` disjoint bit masks that cover all 64 bits, as signed integers."""
        bounds = [64 * i // (self.radius + 1) for i in range(self.radius + 2)]
        return [
            (2**high - 2**low + 2**63) % 2**64 - 2**63 for low, high in pairwise(bounds)
        ]


def add_simhash(
    docs: DataFrame, shingle_words: int = SimHashSettings.shingle_words
) -> DataFrame:
    """Add ``fingerprint``, the SimHash of the text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle is treated as a
    single shingle. A text that is null or has no words gets fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (get(words, start + offset) for offset in range(shingle_words))
            return xxhash64(concat_ws(" ", *shingle))

        return transform(
            indices(count_sliding_windows(words, shingle_words)), hash_shingle
        )

    shingle_hashes = bind_once(
        split_lowercase_words(col("row.text"), WHITESPACE), hash_shingles
    )
    fingerprint = apply_arrow_udf(_compute_simhash_batch, "bigint", col("hashes"))
    return unpack_row(
        add_non_inlined_column(pack_row(docs), "hashes", shingle_hashes),
        {"fingerprint": fingerprint},
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates, and is
    null only if all ids in the component are null. Null and empty texts are matched by fingerprint
    like any other text.
    """
    return _assign_representatives(docs, settings).selectExpr(
        "key.doc_id AS doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged.

    If that row is duplicated, only one copy is kept. If different texts share the id, the one with
    the lowest hash is kept.
    """
    key_counts_df = (
        _assign_representatives(docs, settings).groupBy("key", "leader").count()
    )
    duplicate_keys_df = prepare_lookup_table(
        key_counts_df.filter("key != leader OR count > 1")
    )
    packed_df = pack_row(docs, key=document_key())
    repeated_representatives_df = packed_df.join(
        duplicate_keys_df.filter("key = leader"), "key", "left_semi"
    )
    deduplicated_df = packed_df.join(duplicate_keys_df, "key", "left_anti").union(
        repeated_representatives_df.dropDuplicates(["key"])
    )
    return unpack_row(deduplicated_df, {})


def find_near_duplicate_pairs(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each fingerprint pair ``(high, low)`` within the Hamming radius exactly once.

    The input fingerprints must be distinct and materialized.
    """
    n_lanes = max(1, math.ceil(fingerprints.count() / settings.lane_size))
    fingerprint = col("fingerprint")
    lanes = [
        pmod(xxhash64(fingerprint.bitwiseAND(mask)), lit(n_lanes))
        for mask in settings.field_masks
    ]
    entries_df = fingerprints.select(
        fingerprint,
        bit_count(fingerprint).alias("ones"),
        posexplode(array(*lanes)).alias("field", "lane"),
    )
    # A bucket holds a lane's fingerprints with the same popcount. Larger buckets get more tiles.
    n_tiles = ceil(count("*") / settings.tile_size).cast("int")
    buckets_df = materialize(
        entries_df.groupBy(_BUCKET_KEYS).agg(n_tiles.alias("n_tiles"))
    )
    tiles_df = materialize(
        entries_df.join(buckets_df, _BUCKET_KEYS)
        .withColumn("tile", pmod(F.hash(fingerprint), "n_tiles"))
        .groupBy(_TILE_KEYS)
        .agg(collect_list(fingerprint).alias("values"))
    )
    popcount_range = sequence("own_ones", col("own_ones") + settings.radius)
    probes_df = (
        tiles_df.toDF("field", "lane", "own_ones", "own_tile", "visitors")
        .withColumn("ones", explode(popcount_range))
        .join(buckets_df, _BUCKET_KEYS)
        .withColumn("tile", explode(indices(col("n_tiles"))))
        .filter("ones > own_ones OR tile >= own_tile")
    )
    tile_pairs_df = probes_df.join(tiles_df.hint("merge"), _TILE_KEYS).selectExpr(
        "field",
        "ones = own_ones AND tile = own_tile AS same_tile",
        "visitors",
        "values",
    )
    compare = partial(_compare_tiles, settings.radius, settings.field_masks)
    return tile_pairs_df.mapInArrow(compare, "high bigint, low bigint")


def _assign_representatives(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative key (``leader``)."""
    texts_df = docs.select(document_key().alias("key"), "text")
    fingerprinted_df = materialize(
        add_simhash(texts_df, settings.shingle_words).drop("text")
    )
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df, settings)
    )
    members_df = components_df.union(
        components_df.select("root", "root").distinct()
    ).toDF("fingerprint", "root")
    min_keys_df = (
        members_df.join(distinct_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("best"))
    )
    representatives_df = distinct_df.join(
        members_df.join(materialize(min_keys_df), "root"), "fingerprint", "left"
    )
    representatives_df = representatives_df.select(
        "fingerprint", coalesce("best", "first")["key"].alias("leader")
    )
    return skew_aware_left_join(
        fingerprinted_df, materialize(representatives_df), "fingerprint"
    )


def _compute_simhash_batch(hashes: pa.ListArray) -> pa.Array:
    """Compute each document's SimHash from its shingle hashes.

    Uses a per-document histogram of each byte's 256 values, which is much cheaper than unpacking
    every bit.
    """
    n_shingles = hashes.value_lengths().to_numpy()
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(np.arange(len(n_shingles)) * 256, n_shingles)
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(n_shingles)).reshape(
            -1, 256
        )
        @ bit_table
        for byte_values in hash_bytes.T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)
    )


def _compare_tiles(
    radius: int, masks: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for field, same_tile, left_tile, right_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count(
                np.bitwise_xor.outer(left, right).view(np.uint64)
            )
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            left = left[left_indices]
            right = right[right_indices]
            should_emit = left > right if same_tile.as_py() else left != right
            # To avoid duplicates, emit a pair only in the lane of its first matching field.
            for earlier_mask in masks[: field.as_py()]:
                should_emit &= (left ^ right) & earlier_mask != 0
            should_emit &= (left ^ right) & masks[field.as_py()] == 0
            if should_emit.any():
                high = np.maximum(left, right)
                low = np.minimum(left, right)
                yield pa.record_batch(
                    {"high": high[should_emit], "low": low[should_emit]}
                )
