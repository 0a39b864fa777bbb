"""Credential detection using three fixed regex patterns, plus a CRF tagger for what they miss."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    when,
    xxhash64,
)

from riskloom.llm.characters import apply_text_udf
from riskloom.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf, CrfSettings
from riskloom.llm.documents import (
    is_sample_candidate,
    pack_row,
    update_char_count,
    unpack_row,
)
from riskloom.llm.secret_examples import Span, generate_training_examples
from riskloom.llm.secret_features import FEATURE_BITS, TokenBatch


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters."""

    expression: str
    group: int
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", group=0, min_length=16),
    "hex": SecretPattern("[0-9a-f]{32,}", group=0, min_length=32),
}
CRF_SECRET_KIND = "crf"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SecretSpan(NamedTuple):
    """A half-open code point range ``[start, end)`` detected by a pattern or the tagger."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class TaggerSettings:
    """Training uses ``n_examples`` texts built from at most that many ``excerpt_chars``-long excerpts."""

    n_examples: int = 4000
    excerpt_chars: int = 100
    seed: int = 42
    crf: CrfSettings = CrfSettings()


def fit_secret_tagger(
    docs: DataFrame, settings: TaggerSettings = TaggerSettings()
) -> ChainCrf:
    """Train a tagger to distinguish synthetic secrets from corpus text. The corpus may be empty.

    Excerpts are sampled from the documents with the lowest hashes, each at a hash-derived offset.
    """
    sample_hash = xxhash64("doc_id", "text", lit(settings.seed))
    n_offsets = greatest(length("text") - settings.excerpt_chars + 1, lit(1))
    excerpt = substring(
        "text", pmod(sample_hash, n_offsets).cast("int") + 1, settings.excerpt_chars
    )
    sample = (
        docs.filter(
            (col("text") != "")
            & is_sample_candidate(sample_hash, docs.count(), settings.n_examples)
        )
        .select(sample_hash.alias("draw"), make_valid_utf8(excerpt).alias("excerpt"))
        .distinct()
        .orderBy("draw")
        .limit(settings.n_examples)
    )
    excerpts = [row.excerpt for row in sample.collect()]
    examples = list(
        generate_training_examples(excerpts, settings.n_examples, settings.seed)
    )
    return fit_tagger_on_examples(examples, settings.crf)


def fit_tagger_on_examples(
    examples: Sequence[tuple[str, Sequence[Span]]],
    settings: CrfSettings = CrfSettings(),
) -> ChainCrf:
    """Train a tagger on short texts with labelled spans. Regex matches also count as secrets."""
    texts = [text for text, _ in examples]
    tokens = TokenBatch(texts)
    token_offsets = np.searchsorted(tokens.owners, np.arange(len(texts) + 1))
    is_secret = np.zeros(len(tokens.owners), bool)
    for i, matches in enumerate(_match_patterns(texts)):
        token_slice = slice(token_offsets[i], token_offsets[i + 1])
        labelled_spans = examples[i][1]
        unlabelled_spans = [
            (a, b)
            for _, a, b in matches
            if not any(a < d and c < b for c, d in labelled_spans)
        ]
        for start, end in [*labelled_spans, *unlabelled_spans]:
            is_secret[token_slice] |= (tokens.starts[token_slice] < end) & (
                tokens.ends[token_slice] > start
            )
    tags = np.where(is_secret, np.where(np.roll(is_secret, 1), INSIDE, BEGIN), OUTSIDE)
    return ChainCrf.fit(
        tokens.features, 2**FEATURE_BITS, tokens.closing, tags, settings
    )


def scan_secrets(
    docs: DataFrame, tagger: ChainCrf, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` that is empty for a null or empty text.

    Each pattern contributes its leftmost non-overlapping matches, and the tagger adds spans of kind
    ``crf``, so spans of different kinds may overlap. Spans are sorted by start, then by kind in
    ``SECRET_PATTERNS`` order with the tagger last. An assignment's span covers only its value, or
    the full match including the keyword if ``whole_matches`` is set.
    """
    secrets = apply_text_udf(
        lambda texts: pa.array(find_secrets(tagger, texts, whole_matches), _SPANS_TYPE),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame, tagger: ChainCrf, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each merged secret span in ``text`` with ``placeholder``, preserving nulls."""
    packed = pack_row(
        docs,
        redacted=apply_text_udf(partial(_redact_batch, tagger, placeholder), "string"),
    )
    redacted_text = when(col("row.text").isNotNull(), col("redacted"))
    return update_char_count(unpack_row(packed, {"text": redacted_text}))


def find_secrets(
    tagger: ChainCrf, texts: list[str], whole_matches: bool = False
) -> list[list[SecretSpan]]:
    """Return the secret spans for a batch of texts. ``scan_secrets`` runs this on the executors."""
    spans_by_text = _match_patterns(texts, whole_matches)
    tokens = TokenBatch(texts)
    tags = tagger.decode(tokens.features, tokens.closing)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    is_start = (tags != OUTSIDE) & ~is_continuation
    is_end = (tags != OUTSIDE) & ~np.roll(is_continuation, -1)
    for text_index, start, end in zip(
        tokens.owners[is_start], tokens.starts[is_start], tokens.ends[is_end]
    ):
        spans_by_text[text_index].append(
            SecretSpan(CRF_SECRET_KIND, int(start), int(end))
        )
    return [
        sorted(secrets, key=lambda secret: secret.start) for secrets in spans_by_text
    ]


def _match_patterns(
    texts: list[str], whole_matches: bool = False
) -> list[list[SecretSpan]]:
    spans_by_text = [[] for _ in texts]
    text_array = pa.array(texts, pa.large_string())
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        # Prefilter with Arrow's regex engine, which rules out most texts much faster than Python's.
        for i in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[i], re.ASCII)
            valid_matches = (
                match for match in matches if len(match[group]) >= min_length
            )
            spans = (
                match.span(0 if whole_matches else group) for match in valid_matches
            )
            spans_by_text[i] += [SecretSpan(kind, *span) for span in spans]
    return spans_by_text


def _redact_batch(tagger: ChainCrf, placeholder: str, texts: list[str]) -> pa.Array:
    redacted = []
    for text, secrets in zip(texts, find_secrets(tagger, texts)):
        clean_segments, cursor = [], 0
        for _, start, end in secrets:
            if start > cursor or not clean_segments:
                clean_segments.append(text[cursor:start])
            cursor = max(cursor, end)
        redacted.append(placeholder.join([*clean_segments, text[cursor:]]))
    return pa.array(redacted, pa.string())
