"""Test that chunked encoding matches SentencePiece on the full text and round-trips."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from riskloom.errors import InputError
from riskloom.llm.piece_lattice import max_plus_matmul
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.tokenization import encode_and_verify, encode_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_documents,
    generate_text,
)

# In long runs of repeated characters, a chunk's tokens can depend on arbitrarily distant earlier text.
EDGE_CASE_TEXTS = [
    "a" * 301,
    "=" * 200 + "-" * 77,
    "x" + " " * 131 + "y  ",
    "  leading",
    "ab" * 90 + "internationalization" * 9,
    "中文没有空格。" * 20 + "\U0001f9ea" * 9,
    "def f(x):\n\t\treturn x**2  # done\r\n" * 5,
    "".join(Random(1).choices("etaoin  ", k=900)),
]
ROWS = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def load_reference_tokenizer(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.mark.parametrize("chunk_chars", [3, 17, 32_768])
def test_token_ids_match_reference_regardless_of_chunk_size(spark, model, chunk_chars):
    rows = [*ROWS, (100, generate_text(Random(2), 3 * chunk_chars)), (101, "a ▁ mark")]
    encoded_rows = collect_checking_passthrough(
        encode_and_verify(make_documents(spark, rows), model, chunk_chars)
    )
    encode = load_reference_tokenizer(model).encode
    expected = [
        (doc_id, None if text is None else encode(text)) for doc_id, text in rows
    ]
    assert sorted(((r.doc_id, r.token_ids) for r in encoded_rows), key=str) == sorted(
        expected, key=str
    )
    assert all(row.n_tokens == len(row.token_ids or []) for row in encoded_rows)
    assert [row.doc_id for row in encoded_rows if not row.round_trip] == [101]


def test_unigram_model_finds_optimal_segmentation(spark, model):
    # Reuse the vocabulary with random scores, so the best path is the one with the highest total score.
    model_proto = model_format.ModelProto.FromString(model.serialized)
    rng = Random(3)
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for piece in model_proto.pieces:
        piece.score = -rng.randint(64, 1024) / 64 if piece.type == piece.NORMAL else 0
    unigram_model = PieceModel(model_proto.SerializeToString())
    reference = load_reference_tokenizer(unigram_model)
    for row in encode_documents(
        make_documents(spark, enumerate(EDGE_CASE_TEXTS)), unigram_model, 23
    ).collect():
        reference_ids = reference.encode(EDGE_CASE_TEXTS[row.doc_id])
        assert sum(map(reference.get_score, row.token_ids)) == sum(
            map(reference.get_score, reference_ids)
        )
        assert reference.decode(row.token_ids) == EDGE_CASE_TEXTS[row.doc_id]


def test_decode_matches_reference_for_arbitrary_ids(model):
    rng = Random(4)
    token_id_pool = [0, 1, 2, 35, 68, 133, 175, 229, 259, 264, 300, 28705]
    sequences = [rng.choices(token_id_pool, k=rng.randint(1, 6)) for _ in range(2000)]
    decoded = model.decode(
        pa.array([None, [], [264, 32_000, None], *sequences], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        None,
        "",
        *load_reference_tokenizer(model).decode([[264, 0, 0], *sequences]),
    ]


def test_max_plus_matmul_is_associative():
    rng = np.random.default_rng(5)
    a, b, c = (
        rng.choice([-np.inf, -3, 0, 2], shape) for shape in [(2, 5), (5, 3), (3, 4)]
    )
    assert np.array_equal(
        max_plus_matmul(max_plus_matmul(a, b), c),
        max_plus_matmul(a, max_plus_matmul(b, c)),
    )


def test_handles_empty_input(spark, model):
    assert encode_and_verify(make_documents(spark, []), model).isEmpty()


def test_rejects_model_without_byte_fallback():
    with pytest.raises(InputError, match="byte fallback"):
        PieceModel(model_format.ModelProto().SerializeToString())
