"""Preprocess raw documents into token IDs for language model training.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Every stage follows the ``riskloom.llm``
conventions for null IDs, duplicate rows, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskloom.llm import language_id
from riskloom.llm.arrays import add_non_inlined_column
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.documents import is_in_fold, pack_row, update_char_count, unpack_row
from riskloom.llm.line_dedup import remove_repeated_lines
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.queries import LANGUAGE_HOLD_OUT
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.tokenization import encode_and_verify
from riskloom.session import build_session
from riskloom.sources.publishing import publication
from riskloom.sources.scratch import LoopState
from riskloom.sources.tables import read_table, write_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a confident language prediction and use it to fill null ``lang`` values.

    Null texts and texts without letters are dropped. The model is trained on the documents' own
    labels, so the result is empty if no document is labelled.
    """
    model = language_id.fit_language_model(docs.filter(~is_in_fold(*LANGUAGE_HOLD_OUT)))
    predictions_df = language_id.identify_languages(
        pack_row(docs, text=col("text")), model
    )
    confident_df = predictions_df.filter(col("score") >= language_id.MIN_SCORE)
    return unpack_row(confident_df, {"lang": coalesce("row.lang", "lang_pred")})


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that become blank as a result."""
    # Text is passed as a separate column, so clear it in the struct to avoid carrying two copies.
    packed_df = pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    deduped_df = remove_repeated_lines(
        packed_df.withColumn("row", col("row").withField("text", lit("")))
    )
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    filtered_df = add_non_inlined_column(deduped_df, "stays", should_keep).filter(
        "stays"
    )
    return update_char_count(unpack_row(filtered_df, {"text": col("text")}))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with ``token_ids`` (null for null text), ``n_tokens`` and ``round_trip``."""
    return encode_and_verify(docs, PieceModel.load())


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    stage_state = LoopState()
    for _, stage in STAGES:
        docs = stage_state.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and publish the result as the ``tokens`` table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args()
    spark = build_session("riskloom corpus pipeline")
    with publication(spark, args.output) as output_dir:
        write_table(run(spark, args.input), output_dir, "tokens")


if __name__ == "__main__":
    main()
