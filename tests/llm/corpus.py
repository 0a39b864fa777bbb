"""Small synthetic document tables, with edge-case rows that every operator must handle."""

from collections import Counter
from random import Random

from pyspark.sql.functions import lit

from riskloom.sources.tables import create_literal_table

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "12 + 34 = 46"),
    (9005, "K \U0001f600 工房\x00end"),
    (None, "a text without an id"),
    (None, None),
    (9006, "one row\nthat is\nlisted twice"),
    (9006, "one row\nthat is\nlisted twice"),
    (9007, "two texts"),
    (9007, "under one id"),
]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "hash",
    "words",
    "lines",
    "spans",
    "firsts",
    "size",
    "place",
    "run",
    "found",
    "draw",
    "number",
    "ids",
    "leader",
    "features",
    "label",
    "a.b",
)


def make_documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame of at most two partitions, with extra columns to test name collisions."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_literal_table(spark, rows, schema)
        .coalesce(2)
        .select("*", *extra_columns)
    )


def collect_checking_passthrough(df):
    """Collect the rows and assert that the extra columns passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def count_id_text_pairs(df):
    return Counter((row.doc_id, row.text) for row in collect_checking_passthrough(df))


def generate_text(
    rng: Random, n_words: int, syllables="ta ne ri so ku pa le mi do an er st"
) -> str:
    """Generate sentences of random pseudo-words, a few sentences per line."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], weights=[40, 3, 3, 2], k=n_words)
    return (
        "".join(word + separator for word, separator in zip(words, separators)).strip(
            " ,.\n"
        )
        + "."
    )
