"""Document fingerprinting by winnowing (Schleimer et al., 2003), using only built-in functions.

A rolling hash is computed over the word k-grams of a text. The minimum of each window of
consecutive hashes is selected along with its position, with ties going to the rightmost. Two texts
that share a run of ``gram_words + window - 1`` words are guaranteed to share a selected hash, and
runs shorter than a k-gram never match. Each row is processed on its own, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_union,
    ceil,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from riskloom.llm.arrays import indices, bind_once, count_sliding_windows

# Each Kana or Han character is treated as a word, since those scripts do not use spaces.
_CJK_CHAR_RANGE = r"\u3040-\u9fff"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_CHAR_RANGE}]]+|[{_CJK_CHAR_RANGE}]"

# Appending to an array copies it, so the rolling hash restarts after this many steps.
_ROLLING_BLOCK_SIZE = 16


@dataclass(frozen=True)
class WinnowingSettings:
    """Configuration for winnowing, which selects about ``2 / (window + 1)`` of a text's k-grams."""

    gram_words: int = 5
    window: int = 8


def fingerprint_documents(
    docs: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of a text column: an array of ``(position, hash)`` sorted by word index.

    Words are runs of letters and digits, compared case-insensitively. A text shorter than one
    k-gram is treated as a single k-gram, and one with fewer k-grams than a window as a single
    window. A text that is null or has no words gets an empty fingerprint.
    """
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    word_hashes = transform(words, lambda word: xxhash64(word))
    gram_hashes = bind_once(
        word_hashes, lambda hashes: _compute_rolling_hashes(hashes, settings.gram_words)
    )
    return docs.withColumn(
        output,
        bind_once(gram_hashes, lambda hashes: _winnow_hashes(hashes, settings.window)),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs with hexadecimal hashes."""
    entries = transform(
        fingerprint, lambda x: concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return lower(array_join(entries, ","))


def _compute_rolling_hashes(word_hashes: Column, width: int) -> Column:
    """Compute the cyclic polynomial hash of each k-gram.

    Each step rotates the previous hash, removes the outgoing word and adds the incoming word.
    """
    n_grams = count_sliding_windows(word_hashes, width)

    def append_next_hash(acc: Column, outgoing_index: Column) -> Column:
        partial_hash = _rotate_left(element_at(acc, -1), 1).bitwiseXOR(
            _rotate_left(word_hashes[outgoing_index], width)
        )
        return concat(
            acc, array(partial_hash.bitwiseXOR(word_hashes[outgoing_index + width]))
        )

    def hash_block(block_index: Column) -> Column:
        start = block_index * _ROLLING_BLOCK_SIZE
        initial_hash = aggregate(
            F.slice(word_hashes, start + 1, width),
            lit(0).cast("bigint"),
            lambda acc, word_hash: _rotate_left(acc, 1).bitwiseXOR(word_hash),
        )
        n_steps = least(n_grams - start, lit(_ROLLING_BLOCK_SIZE)) - 1
        outgoing_indices = F.slice(sequence(start, start + n_steps), 1, n_steps)
        return aggregate(outgoing_indices, array(initial_hash), append_next_hash)

    return flatten(
        transform(indices(ceil(n_grams / _ROLLING_BLOCK_SIZE).cast("int")), hash_block)
    )


def _winnow_hashes(hashes: Column, window: int) -> Column:
    def find_rightmost_min(start: Column) -> Column:
        return start + bind_once(
            reverse(F.slice(hashes, start + 1, window)),
            lambda reversed_window: size(reversed_window)
            - array_position(reversed_window, array_min(reversed_window)).cast("int"),
        )

    selected_positions = array_distinct(
        transform(indices(count_sliding_windows(hashes, window)), find_rightmost_min)
    )
    return transform(
        selected_positions,
        lambda pos: struct(pos.alias("position"), hashes[pos].alias("hash")),
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))
