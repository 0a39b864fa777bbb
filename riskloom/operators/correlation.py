"""Pearson correlation of every pair of columns, using pairwise-complete observations.

One ``corr`` aggregate per pair does not compile for 20,000 pairs, and MLlib's correlation matrix
cannot skip nulls pairwise. Instead, each task uses matrix products to reduce its partition to a
few square moment matrices, which are merged by tree aggregation. The input is scanned once, and
only the matrices are shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.batches import columns_by_rows
from riskloom.functions.expressions import array_of, as_double
from riskloom.sources.scratch import materialize

TASKS_PER_MERGE_TASK = 32

# A variance below this fraction of the sum of squares has lost too much precision to cancellation.
_CANCELLATION_LIMIT = 1e-4
_PAIR_SCHEMA = (
    "column_1 string, column_2 string, position_1 int, position_2 int, "
    "n_pairs bigint, correlation double"
)


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row ``(column_1, column_2, position_1, position_2, n_pairs, correlation)`` per pair.

    Pairs cover the upper triangle in ``columns`` order, including the diagonal. The correlation is
    null if either column is constant on the rows where both are present.
    """
    width = len(columns)
    # One array column is converted to Arrow much faster than hundreds of scalar ones.
    packed_df = df.selectExpr(f"{array_of(map(as_double, columns))} AS cells")
    moments_df = materialize(
        packed_df.mapInArrow(_compute_partition_moments, "moments binary")
    )
    n_partials = moments_df.count()
    fan_in = max(TASKS_PER_MERGE_TASK, 2)
    while n_partials > fan_in:
        n_partials = math.ceil(n_partials / fan_in)
        moments_df = moments_df.repartition(n_partials).mapInArrow(
            partial(_merge_partition_moments, width), moments_df.schema
        )
    return moments_df.repartition(1).mapInArrow(
        partial(_compute_correlations_from_moments, list(columns)), _PAIR_SCHEMA
    )


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _merge_and_serialize_moments(
        _compute_moments(columns_by_rows(batch["cells"])) for batch in batches
    )


def _merge_partition_moments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _merge_and_serialize_moments(_deserialize_moments(width, batches))


def _compute_correlations_from_moments(
    columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = len(columns)
    zero_moments = np.zeros((5, width, width))
    n, _, _, squares, products = reduce(
        _merge_moments, _deserialize_moments(width, batches), zero_moments
    )
    i, j = (index.astype(np.int32) for index in np.triu_indices(width))
    denominators = np.sqrt(squares[i, j]) * np.sqrt(squares[j, i])
    is_defined = (denominators > 0) & np.isfinite(denominators)
    correlations = np.clip(
        products[i, j] / np.where(is_defined, denominators, 1), -1, 1
    )
    yield pa.record_batch(
        {
            "column_1": pa.array(columns).take(i),
            "column_2": pa.array(columns).take(j),
            "position_1": i,
            "position_2": j,
            "n_pairs": n[i, j].astype(np.int64),
            "correlation": pa.array(correlations, mask=~is_defined),
        }
    )


def _merge_and_serialize_moments(
    moments: Iterator[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    first = next(moments, None)
    if first is not None:
        yield pa.record_batch(
            {"moments": [reduce(_merge_moments, moments, first).tobytes()]}
        )


def _deserialize_moments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for serialized in batch["moments"]:
            yield np.frombuffer(serialized.as_py()).reshape(5, width, width)


def _compute_moments(values: np.ndarray) -> np.ndarray:
    """Compute five moment matrices for an ``(n_columns, n_rows)`` array, treating NaN as missing.

    Entry ``[i, j]`` describes column ``i`` on the rows where column ``j`` is also present: the row
    count, a shift close to the values, the mean minus that shift, the sum of squared deviations,
    and the sum of products of both columns' deviations. Shifting the data preserves precision for
    large values and makes the deviations of a constant column exactly 0.
    """
    is_present = ~np.isnan(values)
    weights = is_present.astype(np.float64)
    medians = _approximate_medians(values)[:, None]
    shifted = np.where(is_present, values - medians, 0.0)
    n = weights @ weights.T
    shifts = np.repeat(medians, len(values), axis=1)
    sums = shifted @ weights.T
    squares = shifted**2 @ weights.T
    products = shifted @ shifted.T

    # If a pair's values lie far from a column's median, recompute using its first row as the shift.
    is_imprecise = n * squares - sums**2 < _CANCELLATION_LIMIT * n * squares
    for i, j in zip(*np.nonzero(np.triu(is_imprecise | is_imprecise.T))):
        both_present = is_present[i] & is_present[j]
        x = values[i, both_present]
        y = values[j, both_present]
        shifts[i, j], shifts[j, i] = x[0], y[0]
        x, y = x - x[0], y - y[0]
        sums[i, j], sums[j, i] = x.sum(), y.sum()
        squares[i, j], squares[j, i] = x @ x, y @ y
        products[i, j] = products[j, i] = x @ y

    offsets = sums / np.maximum(n, 1)
    return np.stack(
        [n, shifts, offsets, squares - sums * offsets, products - sums * offsets.T]
    )


def _approximate_medians(values: np.ndarray) -> np.ndarray:
    sorted_sample = np.sort(values[:, :: max(1, values.shape[1] // 512)], axis=1)
    median_indices = np.count_nonzero(~np.isnan(sorted_sample), axis=1) // 2
    return np.nan_to_num(sorted_sample[np.arange(len(sorted_sample)), median_indices])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    n_left, shifts_left, offsets_left, squares_left, products_left = left
    n_right, shifts_right, offsets_right, squares_right, products_right = right
    n = n_left + n_right
    shifts = np.where(n_left > 0, shifts_left, shifts_right)
    delta = (shifts_right - shifts) + (offsets_right - offsets_left)
    weighted_delta = delta * (n_right / np.maximum(n, 1))
    squares = squares_left + squares_right + n_left * weighted_delta * delta
    products = products_left + products_right + n_left * weighted_delta * delta.T
    return np.stack([n, shifts, offsets_left + weighted_delta, squares, products])
