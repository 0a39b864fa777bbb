"""Detect and remove benchmark contamination in training documents using only Spark built-ins.

Hashes of the benchmark's word n-grams are broadcast, so documents are scanned without a shuffle.
The scan emits only n-grams with a matching hash, which are then verified against the benchmark's
words to rule out hash collisions.
"""

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from riskloom.llm import arrays
from riskloom.llm.documents import (
    document_key,
    split_lowercase_words,
    pack_row,
    update_char_count,
    unpack_row,
)
from riskloom.llm.joins import KeySalter, prepare_lookup_table
from riskloom.sources.scratch import materialize

SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class OverlapSettings:
    """N-gram overlap thresholds and broadcast limits.

    Text is split on non-alphanumeric ASCII characters, and only A-Z are lowercased. A non-empty
    item with fewer than ``window_words`` words forms a single n-gram. A document is contaminated
    if at least one in ``words_per_hit`` of its words is covered by a matching n-gram.

    A benchmark with more than ``max_broadcast_hashes`` n-grams is matched in multiple passes. If
    its n-gram text exceeds ``max_broadcast_bytes``, matches are verified with a salted join.
    """

    window_words: int = 13
    words_per_hit: int = 20
    max_broadcast_hashes: int = 5_000_000
    max_broadcast_bytes: int = 32 * 2**20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark's ``(item_id, text)`` rows.

    Adds ``n_words``, ``n_hit`` (words covered by any matching n-gram), ``hit_spans`` (word index
    ranges), the sorted matching ``item_ids``, and ``contaminated``. A null text has no words.
    Duplicate items count once; items with a null id still match but are omitted from ``item_ids``.
    """
    packed = pack_row(
        docs, key=document_key(), n_words=size(_tokenize_text()).cast("bigint")
    )
    overlaps = _compute_overlaps(docs, benchmark, settings).drop("n_words")
    results = {
        "n_words": col("n_words"),
        "n_hit": coalesce("n_hit", lit(0)),
        "hit_spans": coalesce("spans", array()),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": coalesce("contaminated", lit(False)),
    }
    return unpack_row(packed.join(overlaps, "key", "left"), results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the uncontaminated documents unchanged, including those with null or empty text."""
    contaminated = (
        _compute_overlaps(docs, benchmark, settings)
        .filter("contaminated")
        .select("key")
    )
    clean = pack_row(docs, key=document_key()).join(
        prepare_lookup_table(contaminated), "key", "left_anti"
    )
    return unpack_row(clean, {})


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all documents."""
    spans = _compute_overlaps(docs, benchmark, settings).select("key", "spans")
    joined = pack_row(docs, key=document_key()).join(spans, "key", "left")
    text = col("row.text")
    separators = re.escape(SEPARATORS)
    prefix = regexp_extract(text, f"^[{separators}]*", 0)
    words = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    remaining_text = concat(
        prefix, array_join(arrays.remove_spans(words, col("spans")), "")
    )
    cleaned_text = when(col("spans").isNull(), text).otherwise(remaining_text)
    return update_char_count(unpack_row(joined, {"text": cleaned_text}))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return one row of overlap statistics per document ``key`` with a matching n-gram."""
    ngrams = materialize(_build_benchmark_ngrams(benchmark, settings.window_words))
    row_bytes = octet_length(concat_ws("", "phrase", "item_id")) + _ROW_OVERHEAD_BYTES
    n_ngrams, n_bytes = ngrams.agg(
        count("*"), coalesce(F.sum(row_bytes), lit(0))
    ).first()
    n_passes = max(1, math.ceil(n_ngrams / settings.max_broadcast_hashes))
    shards = (ngrams.filter(pmod("hash", lit(n_passes)) == n) for n in range(n_passes))
    candidates = reduce(
        DataFrame.union, (materialize(_scan(docs, shard)) for shard in shards)
    )

    phrases = ngrams.select("phrase", "item_id")
    if n_bytes <= settings.max_broadcast_bytes:
        matches = candidates.join(broadcast(phrases), "phrase")
    else:
        matches = KeySalter(candidates, "phrase").join(candidates, phrases)
    return (
        matches.groupBy("key", "n_words")
        .agg(
            arrays.merge_spans(collect_set("span")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", arrays.count_covered_positions(col("spans")))
        .withColumn(
            "contaminated", col("n_hit") * settings.words_per_hit >= col("n_words")
        )
    )


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize_text().alias("words"))
    starts = arrays.indices(arrays.count_sliding_windows(col("words"), width))
    ngrams = items.select("*", explode(starts).alias("start")).select(
        "item_id", F.slice("words", col("start") + 1, width).alias("words")
    )
    return ngrams.select(
        "item_id",
        array_join("words", " ").alias("phrase"),
        size("words").alias("length"),
        xxhash64(col("words")[0]).alias("opening"),
        xxhash64(_hash_words(col("words"))).alias("hash"),
    ).distinct()


def _scan(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return the ``span`` and ``phrase`` of each document n-gram whose hash is in the benchmark.

    At each word, only the lengths of benchmark n-grams starting with that word are checked, so
    short items do not multiply the work.
    """
    lengths = broadcast(ngrams.select("opening", "length").distinct())
    benchmark_hashes = broadcast(ngrams.select("hash").distinct())
    start, length = col("start"), col("length")
    # posexplode_outer stops Spark from tokenising each text again just to filter out empty arrays.
    return (
        docs.select(document_key().alias("key"), _tokenize_text().alias("words"))
        .withColumn("hashes", _hash_words(col("words")))
        .select("*", posexplode_outer("hashes").alias("start", "opening"))
        .join(lengths, "opening")
        .filter(start + length <= size("hashes"))
        .withColumn("hash", xxhash64(F.slice("hashes", start + 1, length)))
        .join(benchmark_hashes, "hash")
        .select(
            "key",
            size("words").alias("n_words"),
            arrays.span(start, start + length).alias("span"),
            array_join(F.slice("words", start + 1, length), " ").alias("phrase"),
        )
    )


def _tokenize_text() -> Column:
    return split_lowercase_words(col("text"), SEPARATORS)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))
