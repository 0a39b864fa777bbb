"""Test the corpus queries on the sample tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path

import pytest

from riskloom.llm import queries, sql
from riskloom.llm.winnowing import fingerprint_documents
from riskloom.sources.tables import read_table
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.llm.test_line_dedup import compute_expected_line_dedup
from tests.llm.test_simhash import compute_expected_groups

EXPECTED_SCHEMAS = {
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.line_dedup: "doc_id:bigint,text:string,n_lines:bigint,n_removed_lines:bigint",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.hilbert_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,"
        "shard:int,slot:bigint,grown_shard:int"
    ),
    queries.secret_spans: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.sentencepiece_tokens: "doc_id:bigint,token_ids:array<int>,n_tokens:bigint",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
}


@pytest.fixture(scope="module")
def folder(tiny_dir):
    return str(Path(tiny_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def stated(folder):
    return connect_duckdb(folder).sql


@pytest.fixture(scope="module")
def texts(stated):
    return dict(stated("SELECT doc_id, text FROM documents").fetchall())


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(query):
        result_df = query(spark, folder)
        assert result_df.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[query]}"
        )
        return result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(EXPECTED_SCHEMAS, pool.map(run_query, EXPECTED_SCHEMAS)))


def test_queries_return_one_row_per_document(results, texts):
    for query in EXPECTED_SCHEMAS.keys() - {queries.url_verdicts}:
        assert sorted(results[query]["doc_id"].to_pylist()) == sorted(texts)


@pytest.mark.parametrize(
    ("query", "column", "truth", "fold", "n_folds"),
    [
        (
            queries.quality_scores,
            "predicted",
            "SELECT doc_id, quality FROM labels",
            0,
            5,
        ),
        (
            queries.language_predictions,
            "lang_pred",
            "SELECT doc_id, lang FROM documents",
            2,
            4,
        ),
    ],
)
def test_held_out_accuracy(results, stated, query, column, truth, fold, n_folds):
    labels = dict(stated(truth).fetchall())
    result_pdf = results[query].to_pandas()
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % n_folds == fold for n in result_pdf.doc_id
    ]
    eval_pdf = result_pdf[result_pdf.held_out & result_pdf.doc_id.isin(labels)]
    assert (eval_pdf[column] == eval_pdf.doc_id.map(labels)).mean() > 0.97
    assert result_pdf.score.between(0, 1).all()


def test_benchmark_overlap_matches_reference_sql(results, stated):
    expected = stated(sql.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(
        results[queries.benchmark_overlap].drop_columns("hit_spans"), expected
    )


def test_url_rules_match_reference_sql(results, stated):
    expected = stated(sql.URL_RULE_VERDICTS_SQL).to_arrow_table()
    tables = results[queries.url_verdicts].select(expected.column_names), expected
    assert_tables_equal(*(table.drop_columns("verdict") for table in tables))
    assert_tables_equal(*(table.drop_null() for table in tables))


def test_line_dedup_and_simhash_groups_match_brute_force(results, texts):
    deduped_texts = {
        row["doc_id"]: row["text"] for row in results[queries.line_dedup].to_pylist()
    }
    assert deduped_texts == {
        doc_id: text
        for doc_id, (text, *_) in compute_expected_line_dedup(texts.items()).items()
    }
    groups = {
        tuple(row.values()) for row in results[queries.simhash_groups].to_pylist()
    }
    assert groups == {
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in compute_expected_groups(texts.items())
    }


def test_shard_files_contain_every_text(results, texts):
    shards_pdf = results[queries.hilbert_shards].to_pandas()
    encoded_texts = [texts[doc_id].encode() for doc_id in shards_pdf.doc_id]
    assert list(zip(shards_pdf["size"], shards_pdf.text_crc32)) == [
        (len(t) + 1, zlib.crc32(t)) for t in encoded_texts
    ]
    assert dict(shards_pdf.shard.value_counts()) == dict.fromkeys(
        range(8), len(texts) // 8
    )


def test_secret_digest_covers_only_regex_spans(results):
    rows = results[queries.secret_spans].to_pylist()
    assert any(row["n_assign"] for row in rows)
    for row in rows:
        regex_spans = [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("crf")
        ]
        assert len(regex_spans) == row["n_assign"] + row["n_access"] + row["n_hex"]
        assert row["base_sha256"] == sha256(",".join(regex_spans).encode()).hexdigest()


def test_tokenization_round_trips_every_text(results):
    assert all(results[queries.sentencepiece_tokens]["round_trip"].to_pylist())


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, folder, capsys):
    fingerprint_documents(read_table(spark, folder, "documents")).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
