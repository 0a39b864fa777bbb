"""Test deduplication of line windows against a sequential reference implementation."""

from random import Random

from pyspark.sql.functions import lit

from riskloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_documents,
    count_id_text_pairs,
)


def compute_expected_line_dedup(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [n for n, line in enumerate(lines) if line.strip(" \t\r")]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[n].strip(" \t\r") for n in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results[doc_id] = (
            deduped_text,
            len(deduped_text),
            len(lines),
            len(removed_indices),
        )
    return results


def test_removes_duplicate_windows_and_keeps_first_occurrence(spark):
    rng = Random(1)
    line_pool = ["", " ", "a", " a\r", "A", "b", "c", "d", "e", "ab", "工"]
    rows = [(n, "\n".join(rng.choices(line_pool, k=n % 15))) for n in range(-50, 150)]
    rows += [(n, f"own {n}\nshared\nby a\nthird") for n in range(200, 300)]
    rows.append((500, "\n".join(f"line {n % 30_000}" for n in range(50_000))))
    docs = make_documents(spark, rng.sample(rows, len(rows))).withColumn(
        "n_chars", lit(-1)
    )
    actual = {
        row.doc_id: (row.text, row.n_chars, row.n_lines, row.n_removed_lines)
        for row in collect_checking_passthrough(remove_repeated_lines(docs))
    }
    assert actual == compute_expected_line_dedup(rows)


def test_merges_overlapping_and_adjacent_windows_into_one_span(spark):
    texts = ["a b c d", "x y z", "new a b c d x y z own a b c"]
    rows = [(n, text.replace(" ", "\n")) for n, text in enumerate(texts)]
    last_doc = (
        remove_repeated_lines(make_documents(spark, rows)).filter("doc_id = 2").first()
    )
    assert (last_doc.text, last_doc.removed_spans) == ("new\nown", [(1, 8), (9, 12)])


def test_preserves_edge_case_rows_and_orders_null_ids_first(spark):
    rows = [*EDGE_CASE_ROWS, (1, "x\ny\nz"), (None, "x\ny\nz")]
    counts = count_id_text_pairs(remove_repeated_lines(make_documents(spark, rows)))
    assert sorted(counts.elements(), key=str) == sorted(
        [*EDGE_CASE_ROWS, (1, ""), rows[-1]], key=str
    )
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()
