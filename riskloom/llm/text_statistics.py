"""Language-agnostic text statistics for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from riskloom.llm.characters import (
    CodePointBatch,
    lower_code,
    apply_text_udf,
    hash_spans,
)

STATISTIC_NAMES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "echoed_word_share",
    "distinct_word_share",
    "top_word_share",
    "finished_line_share",
    "distinct_line_share",
)

PUNCTUATION = ".,;:!?'\"()-。、，！？"
SHORT_WORD_LENGTH = 3

_LETTER = 1
_UPPER_CASE = 2
_DIGIT = 4
_PUNCTUATION = 8
_SYMBOL = 16
_HASH_BITS = 48


def compute_text_statistics() -> Column:
    """Return a struct of statistics for ``text``, with one field per name in ``STATISTIC_NAMES``.

    All fields are 0 for a null, empty or blank text. Words are split on whitespace. Character
    ratios exclude whitespace, and line ratios exclude blank lines. ``echoed_word_share`` is the
    fraction of words that repeat the previous word, and ``finished_line_share`` is the fraction of
    lines that end in punctuation.
    """
    return apply_text_udf(
        _compute_statistics_batch,
        ", ".join(f"{name} double" for name in STATISTIC_NAMES),
    )


def _compute_statistics_batch(texts: list[str]) -> pa.Array:
    batch, n_texts = CodePointBatch(texts), len(texts)
    char_classes = batch.mapped(_classify_char, np.uint8)
    lower_codes = batch.mapped(lower_code, np.uint64)
    starts, ends = (
        np.flatnonzero(np.diff(char_classes > 0, prepend=False)).reshape(-1, 2).T
    )
    text_indices = batch.owners(starts)
    word_hashes = hash_spans(lower_codes, starts, ends)

    # Each line is represented as the span from its first word to its last.
    newline_positions = np.flatnonzero(batch.codes == ord("\n"))
    line_bounds = np.union1d(np.searchsorted(starts, newline_positions), [0])
    first_words = line_bounds[:-1]
    last_words = line_bounds[1:] - 1
    line_hashes = hash_spans(
        word_hashes ^ (word_hashes >> np.uint64(32)), first_words, last_words + 1
    )

    n_non_whitespace = batch.totals(char_classes > 0)
    n_words = np.bincount(text_indices, minlength=n_texts)
    n_lines = np.bincount(text_indices[first_words], minlength=n_texts)
    n_distinct_words, top_word_count = _compute_hash_frequency_stats(
        word_hashes, text_indices, n_texts
    )
    n_distinct_lines, _ = _compute_hash_frequency_stats(
        line_hashes, text_indices[first_words], n_texts
    )
    repeated_words = 1 + np.flatnonzero(
        (word_hashes[1:] == word_hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    )
    punctuated_line_ends = last_words[
        char_classes[ends[last_words] - 1] == _PUNCTUATION
    ]

    def count_chars(char_class: int) -> np.ndarray:
        return batch.totals(char_classes & char_class > 0)

    def count_words(selected_words: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selected_words], minlength=n_texts)

    has_no_letters = np.bitwise_or.reduceat(char_classes, starts) & _LETTER == 0
    fractions = {
        "n_words": (n_words, 1),
        "mean_word_length": (n_non_whitespace, n_words),
        "words_per_line": (n_words, n_lines),
        "letter_share": (count_chars(_LETTER), n_non_whitespace),
        "upper_case_share": (count_chars(_UPPER_CASE), n_non_whitespace),
        "digit_share": (count_chars(_DIGIT), n_non_whitespace),
        "punctuation_share": (count_chars(_PUNCTUATION), n_non_whitespace),
        "symbol_share": (count_chars(_SYMBOL), n_non_whitespace),
        "short_word_share": (count_words(ends - starts <= SHORT_WORD_LENGTH), n_words),
        "letterless_word_share": (count_words(has_no_letters), n_words),
        "echoed_word_share": (count_words(repeated_words), n_words),
        "distinct_word_share": (n_distinct_words, n_words),
        "top_word_share": (top_word_count, n_words),
        "finished_line_share": (count_words(punctuated_line_ends), n_lines),
        "distinct_line_share": (n_distinct_lines, n_lines),
    }
    values = [
        numerator / np.maximum(denominator, 1)
        for numerator, denominator in map(fractions.get, STATISTIC_NAMES)
    ]
    return pa.StructArray.from_arrays(values, STATISTIC_NAMES)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return _LETTER | _UPPER_CASE * character.isupper()
    if character.isspace():
        return 0
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in PUNCTUATION else _SYMBOL


def _compute_hash_frequency_stats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash per text."""
    composite_keys = text_indices << _HASH_BITS | (
        hashes >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int64)
    distinct_keys, counts = np.unique(composite_keys, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, distinct_keys >> _HASH_BITS, counts)
    return np.bincount(distinct_keys >> _HASH_BITS, minlength=n_texts), max_counts
