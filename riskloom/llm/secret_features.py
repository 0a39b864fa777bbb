"""Tokenisation and hashed features for the secret tagger: token shape, context and file type."""

import string
from collections.abc import Sequence

import numpy as np

from riskloom.llm.characters import (
    HASH_MULTIPLIER,
    CodePointBatch,
    lower_code,
    hash_spans,
)

FEATURE_BITS = 18

# Character classes are bit flags, so a token's class mask is the bitwise OR over its characters.
_LOWER_HEX = 1
_LOWER = 2
_UPPER_HEX = 4
_UPPER = 8
_DIGIT = 16
_FOREIGN = 32
_JOINER = 64
_SYMBOL = 128
_CHAR_CLASSES = {
    _LOWER_HEX: "abcdef",
    _LOWER: string.ascii_lowercase,
    _UPPER_HEX: "ABCDEF",
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _JOINER: "+/_-",
    _SYMBOL: "\n",
}

_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 20, 32, 48)
_TRANSITION_BIN_EDGES = (1, 2, 3, 5, 8, 12)

# Minimum fraction of tokens for a file to be flagged as config, a listing or numeric data.
_ASSIGNMENT_SHARE = 0.08
_LINE_FEED_SHARE = 0.1
_NUMBER_SHARE = 0.3


class TokenBatch:
    """Texts tokenised into alphanumeric runs, other single visible characters, and line feeds.

    ``owners`` holds the index of each token's text, and ``starts`` and ``ends`` its offsets in that
    text. Every text ends with a sentinel token, flagged in ``closing``. ``features`` has one column
    per token.
    """

    def __init__(self, texts: Sequence[str]):
        characters = CodePointBatch(texts)
        char_classes = characters.mapped(_classify_char, np.uint8)
        in_word = (char_classes > 0) & (char_classes < _JOINER)
        is_continuation = in_word & np.roll(in_word, 1)
        starts = np.flatnonzero((char_classes > 0) & ~is_continuation)
        ends = np.flatnonzero((char_classes > 0) & ~np.roll(is_continuation, -1)) + 1

        self.owners = characters.owners(starts)
        self.closing = ends == characters.ends[self.owners]
        self.starts, self.ends = (
            np.stack([starts, ends]) - characters.starts[self.owners]
        )

        case_codes = characters.mapped(
            lambda c: c.isupper() + 2 * c.isdigit(), np.uint8
        )
        is_transition = is_continuation & (case_codes != np.roll(case_codes, 1))
        self.features = self._describe(
            words=hash_spans(characters.mapped(lower_code, np.uint64), starts, ends),
            kinds=np.bitwise_or.reduceat(char_classes, starts),
            switches=np.add.reduceat(is_transition, starts, dtype=np.int32),
            initials=characters.codes[starts],
        )

    def _describe(
        self,
        words: np.ndarray,
        kinds: np.ndarray,
        switches: np.ndarray,
        initials: np.ndarray,
    ) -> np.ndarray:
        lengths = self.ends - self.starts
        is_first_token = np.roll(self.closing, 1)
        is_adjacent = (self.starts == np.roll(self.ends, 1)) & ~is_first_token
        shape = _encode_token_shapes(kinds, lengths, switches)

        # A chunk is a run of words and joiners with no whitespace, such as a key with its prefix.
        joinable = kinds != _SYMBOL
        is_chunk_start = ~(is_adjacent & joinable & np.roll(joinable, 1))
        chunk_starts = np.flatnonzero(is_chunk_start)
        chunk_shape = _encode_token_shapes(
            np.bitwise_or.reduceat(kinds, chunk_starts),
            np.add.reduceat(lengths, chunk_starts),
            np.add.reduceat(switches, chunk_starts),
        )[np.cumsum(is_chunk_start) - 1]

        def token_fraction(mask: np.ndarray) -> np.ndarray:
            return np.bincount(self.owners, mask) / np.bincount(self.owners)

        file_type = (
            (
                token_fraction((initials == ord("=")) | (initials == ord(":")))
                >= _ASSIGNMENT_SHARE
            )
            + 2
            * (
                token_fraction((initials == ord("\n")) & ~self.closing)
                >= _LINE_FEED_SHARE
            )
            + 4 * (token_fraction(kinds & _DIGIT > 0) >= _NUMBER_SHARE)
        ).astype(np.uint64)[self.owners]

        def lag(values: np.ndarray) -> np.ndarray:
            return np.roll(values, 1) * ~is_first_token

        def lead(values: np.ndarray) -> np.ndarray:
            return np.roll(values, -1) * ~self.closing

        words_lag1 = lag(words)
        words_lag2 = lag(words_lag1)
        words_lag3 = lag(words_lag2)
        templates = (
            shape,
            shape >> 8,
            (shape & 255) << 2 | is_adjacent * np.uint64(2) | lead(is_adjacent),
            chunk_shape << 1 | is_chunk_start,
            (chunk_shape >> 8) << 2
            | (chunk_shape & _DIGIT > 0) * np.uint64(2)
            | is_chunk_start,
            lag(shape) << 1 | is_adjacent,
            lead(shape << 1 | is_adjacent),
            words,
            words_lag1 + is_adjacent,
            words_lag2,
            words_lag3,
            lag(words_lag3),
            lead(words + is_adjacent),
            (shape & 255) << 3 | file_type,
        )
        features = np.empty((len(templates), len(words)), np.intp)
        for i, values in enumerate(templates):
            hashed = (values + np.uint64(i << 32)) * np.uint64(HASH_MULTIPLIER)
            features[i] = hashed >> np.uint64(64 - FEATURE_BITS)
        return features


def _classify_char(character: str) -> int:
    for char_class, members in _CHAR_CLASSES.items():
        if character in members:
            return char_class
    if character.isalnum():
        return _FOREIGN
    return 0 if character.isspace() else _SYMBOL


def _encode_token_shapes(
    kinds: np.ndarray, lengths: np.ndarray, switches: np.ndarray
) -> np.ndarray:
    """Bit-pack the class mask (low byte), binned length and binned case/digit transition count."""
    return (
        kinds
        | _bucketize(lengths, _LENGTH_BIN_EDGES) << 8
        | _bucketize(switches, _TRANSITION_BIN_EDGES) << 12
    )


def _bucketize(counts: np.ndarray, bin_edges: Sequence[int]) -> np.ndarray:
    bin_lookup = np.searchsorted(
        bin_edges, np.arange(bin_edges[-1] + 1), side="right"
    ).astype(np.uint64)
    return bin_lookup.take(counts, mode="clip")
