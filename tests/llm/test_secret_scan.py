"""Test secret detection and redaction. All keys and passwords in this file are fake."""

from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from riskloom.llm import queries, secret_scan
from riskloom.llm.crf import OUTSIDE, ChainCrf
from riskloom.llm.secret_examples import generate_training_examples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_documents,
    count_id_text_pairs,
    generate_text,
)
from tests.llm.snippets import BENIGN_SNIPPETS, SECRET_SNIPPETS

HEX = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(n, generate_text(Random(n), 60)) for n in range(500)]
    return secret_scan.fit_secret_tagger(make_documents(spark, rows + EDGE_CASE_ROWS))


def make_random_chain(seed, length):
    rng = np.random.default_rng(seed)
    model = ChainCrf(
        rng.normal(size=(6, 3)) * 2 + [seed % 3, 0, 0], rng.normal(size=(3, 3))
    )
    return (
        model,
        rng.integers(6, size=(2, length)),
        np.isin(range(length), (1, length - 1)),
    )


def compute_path_scores(model, features, end_mask):
    emissions = model.emissions(features, end_mask)
    paths = product(*([OUTSIDE] if is_end else range(3) for is_end in end_mask))
    return {
        path: sum(
            emissions[range(len(path)), path]
            + model.transitions[(OUTSIDE, *path[:-1]), path]
        )
        for path in paths
    }


def test_crf_decode_returns_highest_scoring_path():
    for seed in range(60):
        chain = make_random_chain(seed, 8)
        scores = compute_path_scores(*chain)
        assert tuple(ChainCrf.decode(*chain)) == max(scores, key=scores.get)


def test_crf_gradient_matches_finite_differences():
    model, features, end_mask = make_random_chain(0, 6)
    tags = (1, 0, 0, 1, 2, 0)

    def compute_loss():
        scores = compute_path_scores(model, features, end_mask)
        return np.logaddexp.reduce(list(scores.values())) - scores[tags]

    gradients = model.gradient(features, end_mask, np.array(tags))
    base_loss = compute_loss()
    for parameters, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(parameters.shape):
            parameters[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            parameters[index] -= 1e-6


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'\U0001f600 TOKEN = "{HEX}"', [("assign", 11, 43), ("hex", 11, 43)]),
        ("apikey:1234567 Api_Key': 12345678", [("assign", 25, 33)]),
        ("token=token: abcdefghij", []),
        ("to\N{KELVIN SIGN}en=abcdefghij password=\tabcdefghij", []),
        ("xAKIAABCDEFGHIJ12 AKIAABCDEFGHIJ1", [("access", 1, 17)]),
        (f"{HEX[1:]} g{HEX}0G", [("hex", 33, 66)]),
    ],
)
def test_regex_patterns_match_expected_spans(tagger, text, expected):
    (secrets,) = secret_scan.find_secrets(tagger, [text])
    assert [secret for secret in secrets if secret.kind != "crf"] == expected


def test_query_reports_full_match_spans(spark, tagger, tmp_path, monkeypatch):
    monkeypatch.setattr(secret_scan, "fit_secret_tagger", lambda _: tagger)
    expected = {
        f'\U0001f600 TOKEN = "{HEX}"': "assign:2:43,hex:11:43",
        "password=1234567 my_api_key:AKIAABCDEFGHIJ12": "assign:20:44,access:28:44",
        None: "",
    }
    make_documents(spark, list(enumerate(expected))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, regex_spans in zip(rows, expected.values(), strict=True):
        counts = [regex_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == sha256(regex_spans.encode()).hexdigest()
        assert (
            ",".join(span for span in row.spans.split(",") if "crf" not in span)
            == regex_spans
        )


def test_tagger_predicts_exact_spans_of_held_out_secrets(tagger):
    excerpts = [generate_text(Random(n), 40) for n in range(1000, 1200)]
    texts, spans_per_text = zip(*generate_training_examples(excerpts, 1500, seed=7))
    expected_spans = {
        (n, *span) for n, spans in enumerate(spans_per_text) for span in spans
    }
    detections = enumerate(secret_scan.find_secrets(tagger, list(texts)))
    predicted_spans = {
        (n, *span)
        for n, secrets in detections
        for kind, *span in secrets
        if kind == "crf"
    }
    assert len(predicted_spans & expected_spans) > 0.95 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_tagger_generalizes_to_unseen_formats(tagger):
    def find_crf_matches(text):
        (secrets,) = secret_scan.find_secrets(tagger, [text])
        return [text[start:end] for kind, start, end in secrets if kind == "crf"]

    leaks = [
        (template.replace("@@", secret, 1), secret)
        for template, secret in SECRET_SNIPPETS
    ]
    false_negatives = [
        text
        for text, secret in leaks
        if not any(secret in span for span in find_crf_matches(text))
    ]
    assert len(false_negatives) <= 0.2 * len(SECRET_SNIPPETS)
    assert len(
        [text for text in BENIGN_SNIPPETS if find_crf_matches(text)]
    ) <= 0.15 * len(BENIGN_SNIPPETS)


def test_tagger_detects_secrets_missed_by_regex_without_false_positives(spark, tagger):
    clean_text = (
        generate_text(Random(-1), 50_000)
        + " Call +1 (555) 555-0199 about order 4000123412341234."
    )
    api_key = "zq_live_9fK2mXv7LpQ4sT8wYb3NcR6d"
    rows = [
        (1, f"{clean_text} {api_key} and my password is Tulip2931 now"),
        (2, clean_text),
        *EDGE_CASE_ROWS,
    ]
    scanned_rows = collect_checking_passthrough(
        secret_scan.scan_secrets(make_documents(spark, rows), tagger)
    )
    detections = [
        (row.doc_id, kind, row.text[start:end])
        for row in scanned_rows
        for kind, start, end in row.secrets
    ]
    assert len(scanned_rows) == len(rows) and detections == [
        (1, "crf", api_key),
        (1, "crf", "Tulip2931"),
    ]


def test_redacts_overlapping_spans_once(spark, tagger):
    rows = [(1, f'{HEX} and token = "{HEX}".'), *EDGE_CASE_ROWS]
    redacted = count_id_text_pairs(
        secret_scan.redact_secrets(make_documents(spark, rows), tagger, "#")
    )
    assert set(redacted) == {(1, '# and token = "#".'), *EDGE_CASE_ROWS}


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    settings = secret_scan.TaggerSettings(n_examples=50)
    assert secret_scan.scan_secrets(
        empty_df, secret_scan.fit_secret_tagger(empty_df, settings)
    ).isEmpty()
