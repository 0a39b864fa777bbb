"""Queries that run each corpus operator on a directory of tables, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from riskloom.llm import quality, secret_scan
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.documents import is_in_fold
from riskloom.llm.language_id import fit_language_model, identify_languages
from riskloom.llm.line_dedup import remove_repeated_lines
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.sharding import DOCUMENT_SIZE_EXPR, ShardLayout, write_shards
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.tokenization import encode_and_verify
from riskloom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from riskloom.sources import files
from riskloom.sources.scratch import materialize, create_scratch_folder
from riskloom.sources.tables import read_table

# The fold held out from each classifier's training data, as (fold index, number of folds).
QUALITY_HOLD_OUT = (0, 5)
LANGUAGE_HOLD_OUT = (2, 4)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_in_fold(*QUALITY_HOLD_OUT)
    docs_with_stats = materialize(
        quality.add_text_statistics(docs).select("doc_id", "statistics")
    )
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    scored = quality.score_quality(
        docs_with_stats, quality.fit_rule_ensemble(docs_with_stats, labels)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from each text and report the removed line spans."""
    return remove_repeated_lines(_read_document_texts(spark, sf_dir))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and family, and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_in_fold(*LANGUAGE_HOLD_OUT)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family_pred"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise the matched items."""
    overlap = find_contamination(
        _read_document_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a URL rule or its host's link graph scores."""
    verdicts = filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to eight shards and return a manifest of the written rows."""
    layout = ShardLayout()
    output_dir = files.join(create_scratch_folder(spark), "shards")
    return write_shards(
        read_table(spark, sf_dir, "documents"), output_dir, layout
    ).select(
        "doc_id",
        expr(DOCUMENT_SIZE_EXPR).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit(layout.balance).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's regex match counts, a digest of those matches, and all secret spans."""
    docs = _read_document_texts(spark, sf_dir)
    tagger = secret_scan.fit_secret_tagger(docs)
    scanned = secret_scan.scan_secrets(docs, tagger, whole_matches=True)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        items = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    pattern_kinds = secret_scan.SECRET_PATTERNS
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def sentencepiece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = encode_and_verify(_read_document_texts(spark, sf_dir), PieceModel.load())
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_document_texts(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _read_document_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
