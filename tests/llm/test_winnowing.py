"""Tests for winnowing against a reference implementation and for its match detection guarantee."""

from functools import reduce
from random import Random

import pytest
import regex
from xxhash import xxh64_intdigest

from riskloom.llm.winnowing import (
    WORD_PATTERN,
    WinnowingSettings,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_documents,
    generate_text,
)


def compute_expected_fingerprints(text, settings=WinnowingSettings()):
    """Compute fingerprints by brute force, hashing each k-gram and scanning each window independently."""

    def sliding_windows(items, width):
        return [
            items[start : start + width]
            for start in range(max(len(items) - width + 1, bool(items)))
        ]

    def hash_kgram(word_hashes):
        unsigned = reduce(
            lambda acc, word_hash: (acc << 1 | acc >> 63) % 2**64 ^ word_hash,
            word_hashes,
            0,
        )
        return (unsigned + 2**63) % 2**64 - 2**63

    words = regex.findall(WORD_PATTERN, (text or "").lower(), regex.V1)
    hashes = [xxh64_intdigest(word.encode(), seed=42) for word in words]
    kgrams = list(
        enumerate(map(hash_kgram, sliding_windows(hashes, settings.gram_words)))
    )
    minima = (
        min(window, key=lambda g: (g[1], -g[0]))
        for window in sliding_windows(kgrams, settings.window)
    )
    return sorted(set(minima))


def compute_similarities(spark, pairs):
    left_df = fingerprint_documents(
        make_documents(spark, pairs, "text string, other string")
    )
    pairs_df = fingerprint_documents(left_df, text="other", output="theirs")
    return [
        value
        for (value,) in pairs_df.select(
            jaccard_similarity(pairs_df.fingerprint, pairs_df.theirs)
        ).collect()
    ]


@pytest.mark.parametrize("settings", [WinnowingSettings(), WinnowingSettings(1, 3)])
def test_fingerprints_select_rightmost_minimum_hash_per_window(spark, settings):
    rng = Random(1)
    texts = [
        *(generate_text(rng, n) for n in (*range(1, 40), 30_000)),
        "tie " * 30,
        "tick tock " * 20,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = collect_checking_passthrough(
        fingerprint_documents(make_documents(spark, rows), settings)
    )
    assert [row.fingerprint for row in actual] == [
        compute_expected_fingerprints(text, settings) for _, text in rows
    ]


def test_always_detects_twelve_word_overlap_and_never_four_word_overlap(spark):
    rng = Random(2)

    def make_pair(n_shared):
        shared = generate_text(rng, n_shared)
        syllable_sets = ("b c", "x y")
        return [
            f"{generate_text(rng, 30, syllables)} {shared} {generate_text(rng, 30, syllables)}"
            for syllables in syllable_sets
        ]

    assert min(compute_similarities(spark, [make_pair(12) for _ in range(200)])) > 0
    assert max(compute_similarities(spark, [make_pair(4) for _ in range(200)])) == 0


def test_similarity_ignores_case_and_formatting(spark):
    text = generate_text(Random(3), 100)
    pairs = [(text, text.upper().replace(" ", " - ")), (None, ""), (text, None)]
    assert compute_similarities(spark, pairs) == [1, 1, 0]
    assert compute_similarities(spark, []) == []
