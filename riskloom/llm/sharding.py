"""Hilbert curve sharding, so that a filter on any metadata column can skip most files.

The layout is planned from metadata only: each dimension is quantised by rank, the documents are
sorted by the Hilbert index of their grid cell, and the sorted range is split into shards and files.
The texts are then shuffled once, directly to the task that writes their file.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, row_number, struct, xxhash64
from pyspark.sql.types import NumericType

from riskloom.errors import InputError
from riskloom.functions.batches import apply_numpy_udf
from riskloom.llm.arrays import constant_array, count_at_most, add_non_inlined_column
from riskloom.llm.documents import pack_row, unpack_row
from riskloom.operators.running_totals import (
    ROWS_PER_RANGE_PARTITION,
    add_running_totals,
)
from riskloom.session import run_concurrently, get_parallelism
from riskloom.sources.scratch import materialize

# Text size in UTF-8 bytes, plus one byte for the separator.
DOCUMENT_SIZE_EXPR = "bigint(coalesce(octet_length(text), 0)) + 1"

_SORT_KEY_TYPE = "struct<curve: bigint, text_hash: bigint, id_hash: bigint>"


@dataclass(frozen=True)
class ShardLayout:
    """Configuration for splitting documents into shards and files.

    ``dimensions`` are SQL expressions. Numeric ones sort numerically and all others as strings.
    With ``balance="rows"``, shard row counts differ by at most one. With ``"bytes"``, each shard
    is within one document of the mean size. Shards are split into files of about ``file_bytes``;
    only one boundary per file is collected to the driver.
    """

    n_shards: int = 8
    dimensions: Sequence[str] = ("lang", "source", DOCUMENT_SIZE_EXPR)
    bits: int = 8
    balance: str = "rows"
    file_bytes: int = 64 * 2**20

    def __post_init__(self):
        if self.balance not in ("rows", "bytes"):
            raise InputError(
                f"shards are balanced by rows or bytes, not by {self.balance}"
            )
        if (
            self.n_shards < 1
            or not 0 < self.bits * len(self.dimensions) < 64
            or self.bits > 16
        ):
            raise InputError(
                "a layout needs a shard, and 1 to 16 bits a dimension, 63 in all"
            )


def assign_shards(docs: DataFrame, layout: ShardLayout = ShardLayout()) -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 within each shard) and ``curve_index``.

    The result has one partition per file, sorted by slot. A null value maps to the lowest cell of
    its dimension, and a null text has size 1. Documents within a cell are sorted by text hash and
    id hash, so duplicates are adjacent. Duplicate rows get consecutive slots in the same shard,
    even if that unbalances the shards.
    """
    spark = docs.sparkSession
    dimension_cols = {
        f"value_{i}": _cast_to_sortable(docs, expr)
        for i, expr in enumerate(layout.dimensions)
    }
    hash_cols = {"text_hash": xxhash64("text"), "id_hash": xxhash64("doc_id")}
    packed_df = pack_row(
        docs, size=F.expr(DOCUMENT_SIZE_EXPR), **hash_cols, **dimension_cols
    )
    metadata = materialize(packed_df.drop("row"))
    cells = run_concurrently(
        spark,
        *(
            partial(_grid_cell_expr, metadata, name, layout.bits)
            for name in dimension_cols
        ),
    )
    boundaries = _compute_file_boundaries(
        _add_sort_key(metadata, cells, layout.bits), metadata.count(), layout
    )

    slot_offsets = []
    for _, shard_boundaries in groupby(boundaries, lambda boundary: boundary.shard):
        ranks = [boundary.first_rank for boundary in shard_boundaries]
        slot_offsets += [rank - ranks[0] for rank in ranks]
    file_index = (
        count_at_most(
            [boundary.first_place.asDict() for boundary in boundaries],
            _SORT_KEY_TYPE,
            col("place"),
        )
        - 1
    )
    partitioned_df = (
        _add_sort_key(packed_df, cells, layout.bits)
        .select("row", "place", file_index.alias("run"))
        .withColumn(
            "shard",
            constant_array([boundary.shard for boundary in boundaries], "int")[
                col("run")
            ],
        )
        .repartitionById(max(len(boundaries), 1), "run")
    )
    index_in_file = (
        row_number().over(Window.partitionBy("shard", "run").orderBy("place")) - 1
    )
    slot = constant_array(slot_offsets, "bigint")[col("run")] + index_in_file
    output_cols = {
        "shard": col("shard"),
        "slot": slot,
        "curve_index": col("place.curve"),
    }
    return unpack_row(partitioned_df, output_cols)


def write_shards(
    docs: DataFrame, folder: str, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Write Parquet files partitioned by ``shard`` to a new folder and read them back."""
    sharded_df = assign_shards(docs, layout)
    sharded_df.write.partitionBy("shard").parquet(folder, compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def hilbert_index(bits: int, cells: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each column of coordinates below ``2**bits`` (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _cast_to_sortable(docs: DataFrame, expression: str) -> Column:
    is_numeric = isinstance(docs.selectExpr(expression).schema[0].dataType, NumericType)
    return F.expr(expression).cast("double" if is_numeric else "string")


def _grid_cell_expr(metadata: DataFrame, name: str, bits: int) -> Column:
    """Build an expression mapping a value to its grid cell: its mid-rank scaled to ``2**bits``."""
    counts_df = (
        metadata.filter(col(name).isNotNull()).groupBy(name).agg(count("*").alias("n"))
    )
    ranked_df = add_running_totals(
        counts_df.withColumn("whole", lit(0)), "whole", name, ["n"]
    )
    cell = F.expr(f"int((2 * running_n - n) * {2**bits} div (2 * total_n))")
    lower_bounds = sorted(ranked_df.groupBy(cell).agg(F.min(name)).collect())
    bucket_index = count_at_most(
        [bound for _, bound in lower_bounds], dict(metadata.dtypes)[name], col(name)
    )
    return constant_array([0, *(cell_id for cell_id, _ in lower_bounds)], "int")[
        bucket_index
    ]


def _add_sort_key(df: DataFrame, cells: Sequence[Column], bits: int) -> DataFrame:
    """Add the sort key ``place``: a struct of Hilbert index, text hash and id hash."""
    curve_index = apply_numpy_udf(partial(hilbert_index, bits), "bigint", "cells")
    indexed_df = add_non_inlined_column(df, "cells", array(*cells)).withColumn(
        "curve", curve_index
    )
    return indexed_df.withColumn("place", struct("curve", "text_hash", "id_hash"))


def _compute_file_boundaries(
    keyed_df: DataFrame, n_rows: int, layout: ShardLayout
) -> list[Row]:
    """Return the ``first_rank``, ``first_place`` and ``shard`` of each file, sorted by rank."""
    key_sizes_df = keyed_df.groupBy("place").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    rows_per_task = max(1, math.ceil(n_rows / get_parallelism(keyed_df.sparkSession)))
    totals_df = add_running_totals(
        key_sizes_df.withColumn("whole", lit(0)),
        "whole",
        "place",
        ["rows", "bytes"],
        min(rows_per_task, ROWS_PER_RANGE_PARTITION),
    )
    weight_col = layout.balance
    doubled_midpoint = f"CAST(2 * running_{weight_col} - {weight_col} AS DECIMAL(20))"
    assigned_df = totals_df.selectExpr(
        "place",
        "running_rows - rows AS rank",
        f"int({doubled_midpoint} * {layout.n_shards} div (2 * total_{weight_col})) AS shard",
        f"(running_bytes - bytes) div {layout.file_bytes} AS file",
    )
    boundaries_df = assigned_df.groupBy("shard", "file").agg(
        F.min("rank").alias("first_rank"), F.min("place").alias("first_place")
    )
    return sorted(boundaries_df.collect(), key=lambda boundary: boundary.first_rank)
