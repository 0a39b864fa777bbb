"""Test text statistics against a Python reference and the quality classifier on held-out texts."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from riskloom.llm import quality
from riskloom.llm.text_statistics import PUNCTUATION
from riskloom.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_documents,
    generate_text,
)

# Transformations that turn clean text into low-quality examples.
CORRUPTION_FUNCTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join([text.split()[0]] * 80),
)


def compute_expected_statistics(text):
    words = text.lower().split()
    non_space_chars = "".join(text.split())
    lines = [tuple(line.lower().split()) for line in text.split("\n") if line.strip()]

    def mean_by(items, func):
        return sum(map(func, items)) / max(len(items), 1)

    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    return {
        "n_words": len(words),
        "mean_word_length": mean_by(words, len),
        "words_per_line": len(words) * per_line,
        "letter_share": mean_by(non_space_chars, str.isalpha),
        "upper_case_share": mean_by(non_space_chars, str.isupper),
        "digit_share": mean_by(non_space_chars, str.isdigit),
        "punctuation_share": mean_by(non_space_chars, lambda c: c in PUNCTUATION),
        "symbol_share": mean_by(
            non_space_chars, lambda c: not c.isalnum() and c not in PUNCTUATION
        ),
        "short_word_share": mean_by(words, lambda word: len(word) <= 3),
        "letterless_word_share": mean_by(
            words, lambda word: not any(map(str.isalpha, word))
        ),
        "echoed_word_share": sum(a == b for a, b in pairwise(words)) * per_word,
        "distinct_word_share": len(set(words)) * per_word,
        "top_word_share": max(Counter(words).values(), default=0) * per_word,
        "finished_line_share": mean_by(lines, lambda line: line[-1][-1] in PUNCTUATION),
        "distinct_line_share": len(set(lines)) * per_line,
    }


def make_labels(spark, rows):
    return create_literal_table(spark, rows, "doc_id bigint, quality int")


def test_text_statistics_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(Random(1), 60_000)),
        (2, "Go go GO!\n\n go  go go!\n# $5"),
    ]
    stats_rows = collect_checking_passthrough(
        quality.add_text_statistics(make_documents(spark, rows))
    )
    assert len(stats_rows) == len(rows)
    for row in stats_rows:
        assert row.statistics.asDict() == pytest.approx(
            compute_expected_statistics(row.text or "")
        )


def test_sparse_rule_ensemble_classifies_held_out_texts_despite_label_noise(spark):
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(800)]
    rows = [
        (n, text if n % 4 else CORRUPTION_FUNCTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ]
    noisy_labels = [(n, int((n % 4 > 0) != (n % 97 == 0))) for n in range(600)] + [
        (None, 1),
        (601, None),
    ]
    stats_df = quality.add_text_statistics(make_documents(spark, rows + EDGE_CASE_ROWS))
    model = quality.fit_rule_ensemble(stats_df, make_labels(spark, noisy_labels))
    assert 0 < len(model.weights) < 60 and max(map(len, model.weights)) in (2, 3)
    assert quality.RuleEnsemble.from_json(model.to_json()) == model

    scored_rows = collect_checking_passthrough(quality.score_quality(stats_df, model))
    held_out_correct = [
        r.predicted == (r.doc_id % 4 > 0)
        for r in scored_rows
        if r.doc_id in range(600, 800)
    ]
    assert (
        len(scored_rows) == len(rows + EDGE_CASE_ROWS) and sum(held_out_correct) >= 196
    )
    for row in scored_rows:
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (row.statistics[feature] > threshold) == (op == ">")
                for feature, op, threshold in rule
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))
        assert row.predicted == (row.score >= 0.3)


@pytest.mark.parametrize(
    ("rows", "known", "scores"),
    [
        ([], [], []),
        (EDGE_CASE_ROWS, [(9004, 0), (9004, 1)], [0.5]),
        (EDGE_CASE_ROWS, [(9001, 1), (9004, 1)], [0.75]),
        (EDGE_CASE_ROWS, [(9001, 0), (9002, 1)], [0.5]),
    ],
)
def test_scores_fall_back_to_class_prior_without_training_signal(
    spark, rows, known, scores
):
    stats_df = quality.add_text_statistics(make_documents(spark, rows))
    model = quality.fit_rule_ensemble(stats_df, make_labels(spark, known))
    scored_df = quality.score_quality(stats_df, model)
    assert list({row.score for row in scored_df.collect()}) == pytest.approx(scores)
