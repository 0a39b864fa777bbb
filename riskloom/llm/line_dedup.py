"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only.

Each window of consecutive lines is hashed to 128 bits, and an aggregation finds the first
occurrence of every hash. Only those firsts travel back to their documents: any other window of a
document is a repeat. So a window that a third of the corpus shares is reduced before the shuffle
and is never joined on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.arrays import (
    count_covered_positions,
    indices,
    bind_once,
    merge_spans,
    span,
    remove_spans,
)
from riskloom.llm.documents import document_key, pack_row, update_char_count, unpack_row

WINDOW_LINES = 3
TRIM_CHARS = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Cut every line out of ``text`` that lies in a later occurrence of a window of lines.

    Occurrences are ordered by id (null first, ties by a hash of the text) and then by position, so
    repeats inside one document go too. Lines end at line feeds and are compared without outer
    spaces, tabs and carriage returns. Blank lines do not count towards a window, but go with one
    that encloses them. A text of fewer lines than a window, or a null one, stays as it is.

    Every row is returned, with ``n_lines`` (before; 0 for null), ``n_removed_lines`` and
    ``removed_spans`` of line numbers. ``n_chars``, if present, follows the new text.
    """
    firsts = _find_first_occurrences(docs, window_lines)
    # A hash join spares the texts a sort; its table holds only a few numbers per document.
    joined = pack_row(docs, key=document_key()).join(
        firsts.hint("shuffle_hash"), "key", "left"
    )
    split = joined.select("row", "firsts", _split_lines(col("row.text")).alias("lines"))
    marked = split.withColumn(
        "spans", _find_duplicate_spans(col("lines"), col("firsts"), window_lines)
    )
    kept = array_join(remove_spans(col("lines"), col("spans")), "\n")
    results = {
        "text": when(size("spans") > 0, kept).otherwise(col("row.text")),
        "n_lines": size("lines").cast("bigint"),
        "n_removed_lines": count_covered_positions(col("spans")),
        "removed_spans": col("spans"),
    }
    return update_char_count(unpack_row(marked, results))


def _find_first_occurrences(docs: DataFrame, window_lines: int) -> DataFrame:
    """Per document ``key``, its ``firsts``: the numbers of windows that occur nowhere earlier."""

    def hashes(content: Column) -> Column:
        def of_window(number: Column) -> Column:
            lines = F.slice(content, number + 1, window_lines)
            low = xxhash64(lines)
            high = xxhash64(lit(1), lines)
            return struct(low.alias("low"), high.alias("high"))

        return transform(indices(size(content) - window_lines + 1), of_window)

    content = array_remove(transform(_split_lines(col("text")), _trim_line), "")
    windows = docs.select(document_key().alias("key"), "text").select(
        "key", posexplode(bind_once(content, hashes)).alias("number", "hash")
    )
    return (
        windows.groupBy("hash.low", "hash.high")
        .agg(F.min(struct("key", "number")).alias("first"))
        .groupBy(col("first.key").alias("key"))
        .agg(collect_list("first.number").alias("firsts"))
    )


def _find_duplicate_spans(lines: Column, firsts: Column, window_lines: int) -> Column:
    """The merged spans of lines under the windows that are not among the firsts."""

    def spans(line_numbers: Column) -> Column:
        windows = indices(size(line_numbers) - window_lines + 1)
        return transform(
            array_except(windows, coalesce(firsts, array())),
            lambda number: span(
                line_numbers[number], line_numbers[number + window_lines - 1] + 1
            ),
        )

    numbered = transform(
        lines, lambda line, number: when(_trim_line(line) != "", number)
    )
    return merge_spans(bind_once(array_compact(numbered), spans))


def _split_lines(text: Column) -> Column:
    return coalesce(F.split(text, "\n"), array())


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(TRIM_CHARS))
