"""Test benchmark decontamination against a brute-force n-gram comparison."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from riskloom.llm import decontamination, joins
from riskloom.llm.decontamination import OverlapSettings, find_contamination
from riskloom.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_documents,
    count_id_text_pairs,
    generate_text,
)

LONG_ITEM = " ".join(f"w{n}" for n in range(20))
BENCHMARK_ITEMS = [
    (1, LONG_ITEM),
    (1, LONG_ITEM),
    (10, f"intro {LONG_ITEM[:45]}"),
    (2, "Short, Ötem!"),
    (3, "zebra"),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
]
ROWS = [
    (1, LONG_ITEM.upper().replace(" ", "_\n")),
    (2, " ".join(LONG_ITEM.split()[:12])),
    (3, "(short Ötem) but not short ötem, short"),
    (4, "zebra" + " word" * 19),
    (5, "zebra" + " word" * 20),
    (6, f"{generate_text(Random(1), 50_000)} {LONG_ITEM} zebra"),
    (7, "a nameless item"),
    (None, "zebra zebra"),
    *[(8, "- zebra crossing")] * 2,
    *EDGE_CASE_ROWS,
]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_expected_overlap(text):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, split_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        for ngram in filter(
            None, (item[i : i + 13] for i in range(max(len(item) - 12, 1)))
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        0 < 20 * len(hit_positions) >= len(words),
    )


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_literal_table(spark, items, "item_id bigint, text string").coalesce(1)


def assert_overlaps(actual_rows):
    assert len(actual_rows) == len(ROWS)
    for row in actual_rows:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == compute_expected_overlap(row.text)


@pytest.mark.parametrize(
    "settings",
    [OverlapSettings(), OverlapSettings(max_broadcast_hashes=7, max_broadcast_bytes=0)],
)
def test_overlap_is_independent_of_broadcast_limits(spark, monkeypatch, settings):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    overlap_df = find_contamination(
        make_documents(spark, ROWS), make_benchmark(spark), settings
    )
    assert_overlaps(collect_checking_passthrough(overlap_df))


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    original_xxhash64 = xxhash64
    key = decontamination.document_key()
    monkeypatch.setattr(decontamination, "document_key", lambda: key)
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: pmod(original_xxhash64(*columns), lit(16))
    )
    assert_overlaps(
        find_contamination(make_documents(spark, ROWS), make_benchmark(spark)).collect()
    )


def test_drops_only_contaminated_documents(spark):
    clean_df = decontamination.drop_contaminated(
        make_documents(spark, ROWS), make_benchmark(spark)
    )
    assert count_id_text_pairs(clean_df) == Counter(
        row for row in ROWS if not compute_expected_overlap(row[1])[3]
    )


def test_removes_benchmark_spans_and_preserves_remaining_text(spark):
    clean_df = decontamination.remove_benchmark_spans(
        make_documents(spark, ROWS), make_benchmark(spark)
    )
    modified_rows = [
        (1, ""),
        (3, "(but not short ötem, short"),
        (7, "a "),
        *[(8, "- crossing")] * 2,
    ]
    assert count_id_text_pairs(clean_df) >= Counter(
        [*modified_rows, ROWS[1], *EDGE_CASE_ROWS]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark)
    ).isEmpty()
    actual_rows = find_contamination(
        make_documents(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
    ).collect()
    assert [row.n_hit for row in actual_rows] == [0] * len(EDGE_CASE_ROWS)
