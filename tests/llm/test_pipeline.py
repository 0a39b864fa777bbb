"""Test the corpus pipeline on synthetic documents that each target a specific stage."""

from random import Random

import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskloom.llm.piece_model import PieceModel
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import create_literal_table, write_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_documents,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {"en": "th er an ing ly ou st", "fr": "eau que é ment oi le ch"}
FOOTER = "\nthe ouer anth.\nthing erly stou.\nanly thst ering."


def generate_document_text(seed, n_words=150, lang="en"):
    return generate_text(Random(seed), n_words, SYLLABLES[lang])


def write_input_tables(spark, folder, rows):
    benchmark_df = create_literal_table(
        spark, [(1, generate_document_text(500, 30))], "item_id bigint, text string"
    )
    write_table(benchmark_df, folder, "benchmark")
    docs = make_documents(spark, rows, SCHEMA).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    colliding_columns = {"score": lit("own"), "n_lines": lit(-1)}
    return write_table(docs.withColumns(colliding_columns), folder, "documents")


def test_each_stage_removes_targeted_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_rows = [
        (n, generate_document_text(n, lang=lang), lang)
        for n, lang in enumerate(["en", "fr"] * 20)
    ]
    single_line_text = generate_document_text(100, 12_000).replace("\n", " ")
    injected_rows = [
        (101, generate_document_text(101) + FOOTER, "en"),
        (102, generate_document_text(102) + FOOTER, "en"),
        (103, clean_rows[0][1], "en"),
        (104, single_line_text, "en"),
        (105, single_line_text + " ly", "en"),
        (106, f"{generate_document_text(106)} {generate_document_text(500, 30)}", "en"),
        (107, generate_document_text(107, lang="fr"), None),
        *[(108, generate_document_text(108), "en")] * 2,
    ]
    docs = write_input_tables(
        spark,
        str(tmp_path),
        [*clean_rows, *injected_rows, *((*r, None) for r in EDGE_CASE_ROWS)],
    )
    input_dtypes = docs.dtypes
    remaining_ids = {row.doc_id for row in docs.collect()}
    tracked_ids = {row[0] for row in [*clean_rows, *injected_rows, *EDGE_CASE_ROWS[:4]]}
    removed_ids_per_stage = [{9001, 9002, 9003, 9004}, {103}, {105}, {106}]
    for (_, stage), expected_removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_per_stage
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows = collect_checking_passthrough(docs)
        assert docs.dtypes == input_dtypes
        assert all(
            (r.n_chars, r.score, r.n_lines) == (len(r.text), "own", -1) for r in rows
        )
        assert (
            remaining_ids - {row.doc_id for row in rows}
        ) & tracked_ids == expected_removed_ids
        remaining_ids -= expected_removed_ids

    encoded_rows = collect_checking_passthrough(
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    )
    decode = SentencePieceProcessor(model_proto=PieceModel.load().serialized).decode
    decoded_rows = [
        (r.doc_id, decode(r.token_ids), r.lang)
        for r in encoded_rows
        if r.doc_id in tracked_ids
    ]
    modified_rows = [
        (102, generate_document_text(102), "en"),
        (107, injected_rows[6][1], "fr"),
    ]
    assert sorted(decoded_rows) == sorted(
        [
            *clean_rows,
            *modified_rows,
            injected_rows[0],
            injected_rows[3],
            injected_rows[-1],
        ]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_document_text(1), "en"), (2, generate_document_text(1), "en")]],
)
def test_runs_end_to_end_on_empty_and_duplicate_input(spark, tmp_path, rows):
    write_input_tables(spark, str(tmp_path), rows)
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "round_trip")
    assert result_df.collect() == [(doc_id, True) for doc_id, *_ in rows[:1]]
