"""Helpers for document keys, word tokenisation and passing input columns through operators."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    length,
    lit,
    split,
    struct,
    translate,
    xxhash64,
)


def document_key() -> Column:
    """Build a document's join key from its id and text hash. Never null, even if the id is."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, nesting the input in a ``row`` struct to avoid name collisions."""
    working_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *working_columns)


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the packed columns and add or overwrite ``results``, whose keys must be lowercase."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in results.items()}
    return df.select(*columns.values())


def update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def is_sample_candidate(sample_hash: Column, n_rows: Column | int, size: int) -> Column:
    """Check whether a 64-bit hash is among roughly the lowest ``2 * size`` of ``n_rows`` hashes.

    Pre-filtering on this before ranking keeps the task that samples ``size`` rows small.
    """
    return (sample_hash / 2.0**64 + 0.5) * n_rows <= 2 * size


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_lowercase_words(text: Column, separators: str) -> Column:
    """Lowercase A-Z and split on spaces and ``separators``. A null text yields an empty array."""
    # One translate plus a split on a fixed character costs a third as much as a regex.
    normalized = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + separators,
        string.ascii_lowercase + " " * len(separators),
    )
    return array_remove(split(normalized, " "), "")
