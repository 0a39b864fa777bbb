"""Apply NumPy functions to array columns using vectorized Arrow UDFs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def columns_by_rows(arrays: pa.ListArray | pa.BinaryArray) -> np.ndarray:
    """Convert equal-length arrays to a C-contiguous (n_elements, n_rows) matrix, with NaN for null."""
    if arrays.type in (pa.binary(), pa.large_binary()):
        values = np.frombuffer(b"".join(arrays.to_pylist()), np.uint8)
    else:
        values = arrays.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(arrays), -1).T)


def apply_numpy_udf(
    func: Callable[..., np.ndarray], result_type: str, *input_columns: str | Column
) -> Column:
    """Apply a NumPy function to columns of equal-length double or byte arrays.

    ``func`` receives each input as a matrix built by ``columns_by_rows``. It must return one value
    per row or, for array and binary result types, a matrix with one column per input row.
    """

    def process_batch(*batches: pa.Array) -> pa.Array:
        result = func(*map(columns_by_rows, batches))
        if result.ndim == 1:
            return pa.array(result)
        if result_type == "binary":
            return pa.array(list(map(np.ndarray.tobytes, result.T)), pa.binary())
        offsets = np.arange(result.shape[1] + 1, dtype=np.int32) * result.shape[0]
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    return arrow_udf(process_batch, result_type)(*input_columns)
