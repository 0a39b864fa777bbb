"""SentencePiece encoding and decoding that distributes very large documents across tasks.

A text is split into chunks at fixed offsets, regardless of word boundaries. A transfer matrix is
computed for each chunk, a max-plus scan over a document's matrices determines which piece spans
each boundary, and each chunk then segments its own part of the best path. A text that fits in one
chunk has no boundaries to resolve and is encoded without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from riskloom.llm.characters import apply_arrow_udf
from riskloom.llm.documents import document_key, pack_row, unpack_row
from riskloom.llm.piece_lattice import PieceLattice, find_boundary_states
from riskloom.llm.piece_model import PieceModel
from riskloom.sources.scratch import materialize

CHUNK_CHARS = 32_768

_CHUNK_TYPE = pa.struct(
    {"context": pa.string(), "start": pa.int32(), "stop": pa.int32()}
)
_TRANSFER_MATRIX_TYPE = pa.struct(
    {"scores": pa.list_(pa.float64()), "overhangs": pa.list_(pa.int32())}
)


def encode_documents(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, which is null for null text and empty for empty text.

    The ids match SentencePiece's output for the whole text, regardless of ``chunk_chars``, except
    that ties between equal-scoring paths of a unigram model may be broken differently.
    """
    short_df, long_df = _split_by_length(docs, chunk_chars)
    token_ids = apply_arrow_udf(model.encode, "array<int>", col("text"))
    short_encoded_df = short_df.select("row", "key", token_ids.alias("token_ids"))
    encoded_df = short_encoded_df.union(
        _encode_in_chunks(long_df, PieceLattice(model), chunk_chars)
    )
    return unpack_row(encoded_df, {"token_ids": col("token_ids")})


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null array decodes to null, and an invalid id decodes to the unknown token. If the model does
    not normalise, this restores the original text, except that SentencePiece treats U+2581 as a
    space.
    """
    return encoded_df.withColumn(
        "text", apply_arrow_udf(model.decode, "string", col("token_ids"))
    )


def encode_and_verify(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode and add ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
    short_df, long_df = _split_by_length(docs, chunk_chars)

    # Encode and decode in a single UDF so that each task needs only one Python worker.
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = model.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, model.decode(token_ids)], ["token_ids", "text"]
        )

    round_trip = apply_arrow_udf(
        encode_and_decode, "token_ids array<int>, text string", col("text")
    )
    short_decoded_df = short_df.withColumn("trip", round_trip).select(
        "row", "key", "trip.*"
    )
    long_decoded_df = decode_documents(
        _encode_in_chunks(long_df, PieceLattice(model), chunk_chars), model
    )
    output_cols = {
        "token_ids": col("token_ids"),
        "n_tokens": coalesce(array_size("token_ids"), lit(0)).cast("bigint"),
        "round_trip": xxhash64("text") == col("key.text_hash"),
    }
    return unpack_row(short_decoded_df.union(long_decoded_df), output_cols)


def _split_by_length(docs: DataFrame, chunk_chars: int) -> tuple[DataFrame, DataFrame]:
    """Split documents into single-chunk and multi-chunk DataFrames of ``(row, key, text)``."""
    packed_df = pack_row(docs, key=document_key(), text=make_valid_utf8("text"))
    packed_df = packed_df.withColumn("row", col("row").dropFields("text"))
    is_long = (length("text") > chunk_chars).eqNullSafe(True)
    return packed_df.filter(~is_long), packed_df.filter(is_long)


def _encode_in_chunks(
    packed_df: DataFrame, lattice: PieceLattice, chunk_chars: int
) -> DataFrame:
    chunk_array = apply_arrow_udf(
        partial(_split_into_chunks, lattice, chunk_chars),
        "array<struct<context: string, start: int, stop: int>>",
        col("text"),
    )
    exploded_df = materialize(
        packed_df.select("row", "key", chunk_array.alias("chunks"))
        .select("row", "key", posexplode_outer("chunks").alias("number", "chunk"))
        .withColumn("row", when(col("number") == 0, col("row")))
    )
    chunks_df = exploded_df.drop("row").dropDuplicates(["key", "number"])

    transfer_matrix = apply_arrow_udf(
        partial(_compute_transfer_matrices, lattice),
        "scores array<double>, overhangs array<int>",
        col("chunk"),
    )
    matrices_df = _collect_ordered_chunks(
        chunks_df.select("key", "number", transfer_matrix.alias("part"))
    )
    resolved_overhangs = apply_arrow_udf(
        _resolve_chunk_boundaries, "array<array<int>>", col("parts")
    )
    overhangs_df = matrices_df.select(
        "key", resolved_overhangs.alias("settled")
    ).select("key", posexplode_outer("settled").alias("number", "overhang"))

    span_start = expr("chunk.start + overhang[0]")
    span_end = expr("chunk.stop + overhang[1]")
    span_text = substring("chunk.context", span_start + 1, span_end - span_start)
    chunk_token_ids = apply_arrow_udf(lattice.model.segment, "array<int>", span_text)
    encoded_chunks_df = chunks_df.join(overhangs_df, ["key", "number"]).select(
        "key", "number", chunk_token_ids.alias("part")
    )
    token_ids_df = _collect_ordered_chunks(encoded_chunks_df).select(
        "key", flatten("parts").alias("token_ids")
    )
    return (
        exploded_df.filter("number = 0")
        .join(token_ids_df, "key")
        .select("row", "key", "token_ids")
    )


def _collect_ordered_chunks(chunks: DataFrame) -> DataFrame:
    """Collect each document's ``parts`` in chunk order. No group exceeds a single document."""
    sorted_parts = sort_array(collect_list(struct("number", "part")))
    return chunks.groupBy("key").agg(sorted_parts["part"].alias("parts"))


def _split_into_chunks(lattice: PieceLattice, size: int, texts: pa.Array) -> pa.Array:
    """Normalise and chunk texts, with enough context for any piece that spans a chunk boundary."""

    def build_chunk(text: str, start: int) -> tuple[str, int, int]:
        context_start = max(start - lattice.longest, 0)
        stop = min(start + size, len(text))
        return (
            text[context_start : stop + lattice.longest],
            start - context_start,
            stop - context_start,
        )

    normalized_texts = map(lattice.model.normalize, texts.to_pylist())
    chunks = [
        [build_chunk(text, offset) for offset in range(0, len(text) or 1, size)]
        for text in normalized_texts
    ]
    return pa.array(chunks, pa.list_(_CHUNK_TYPE))


def _compute_transfer_matrices(lattice: PieceLattice, chunks: pa.Array) -> pa.Array:
    """Return each chunk's transfer matrix and how far each end state extends into the next one."""

    def compute_matrix(
        context: str, start: int, stop: int
    ) -> tuple[np.ndarray, list[int]]:
        overhangs = [end - stop for end, _ in lattice.states(context, stop)]
        return lattice.transfer(context, start, stop).ravel(), overhangs

    return pa.array(
        [compute_matrix(**chunk) for chunk in chunks.to_pylist()], _TRANSFER_MATRIX_TYPE
    )


def _resolve_chunk_boundaries(documents: pa.Array) -> pa.Array:
    """Return the best path's overhang at the start and end of each chunk of each document."""
    resolved_overhangs = []
    for parts in documents.to_pylist():
        matrices = [
            np.reshape(part["scores"], (-1, len(part["overhangs"]))) for part in parts
        ]
        end_states = find_boundary_states(matrices)[1:]
        end_overhangs = [
            part["overhangs"][state] for part, state in zip(parts, end_states)
        ]
        resolved_overhangs.append(list(zip([0, *end_overhangs], end_overhangs)))
    return pa.array(resolved_overhangs, pa.list_(pa.list_(pa.int32())))
