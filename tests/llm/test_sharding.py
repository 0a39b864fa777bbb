"""Test Hilbert curve ordering, shard balance and file pruning."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.errors import InputError
from riskloom.llm.sharding import (
    ShardLayout,
    assign_shards,
    hilbert_index,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_documents,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"


def generate_skewed_rows(n_rows):
    rng = Random(1)
    return [
        (
            (n, "copy", "en", "hot")
            if n % 3 == 0
            else (
                n,
                "é" * rng.randint(0, 300),
                rng.choice(["de", "en", None]),
                f"s{n % 7}",
            )
        )
        for n in range(n_rows)
    ]


def validate_and_group_by_shard(rows):
    """Assert that slots are contiguous and in Hilbert order, and return rows grouped by shard."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    return shards


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions))).T
    positions = hilbert_index(bits, cells)
    assert sorted(positions) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, positions.argsort()])).sum(axis=0) == 1).all()


def test_shard_row_counts_differ_by_at_most_one_despite_skew(spark):
    docs = make_documents(spark, generate_skewed_rows(1003), SCHEMA)
    shards = validate_and_group_by_shard(
        collect_checking_passthrough(
            assign_shards(docs, ShardLayout(file_bytes=20_000))
        )
    )
    assert Counter(map(len, shards.values())) == {125: 5, 126: 3}


def test_shard_sizes_are_within_one_document_of_mean(spark):
    docs = make_documents(spark, generate_skewed_rows(1003), SCHEMA)
    shards = validate_and_group_by_shard(
        assign_shards(docs, ShardLayout(n_shards=5, balance="bytes")).collect()
    )
    sizes = np.array(
        [sum(len(row.text.encode()) + 1 for row in shards[n]) for n in range(5)]
    )
    assert np.abs(sizes - sizes.mean()).max() <= 601


def test_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    rows = [(32 * x + y, "", x, 1.5**y) for x, y in product(range(32), repeat=2)]
    docs = make_documents(spark, rows, "doc_id bigint, text string, x int, y double")
    write_shards(
        docs, str(tmp_path / "out"), ShardLayout(n_shards=16, dimensions=("x", "y"))
    )
    shard_pdfs = [
        pq.read_table(path).to_pandas()
        for path in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert len(shard_pdfs) == 16
    assert sum(pdf.x.min() <= 13 <= pdf.x.max() for pdf in shard_pdfs) == 4
    assert sum(pdf.y.min() <= 1.5**20 <= pdf.y.max() for pdf in shard_pdfs) == 4


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_writes_edge_case_and_empty_input_without_data_loss(spark, tmp_path, rows):
    docs = make_documents(spark, [(*row, None, None) for row in rows], SCHEMA)
    shards = validate_and_group_by_shard(
        collect_checking_passthrough(write_shards(docs, str(tmp_path / "out")))
    )
    written_rows = (
        (row.doc_id, row.text) for shard_rows in shards.values() for row in shard_rows
    )
    assert Counter(written_rows) == Counter(rows)


def test_rejects_index_wider_than_bigint():
    with pytest.raises(InputError, match="63"):
        ShardLayout(dimensions="abcd", bits=16)
