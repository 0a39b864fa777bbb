"""Arrow UDF helpers for processing text as size-bounded NumPy arrays of code points."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

# Sized so that intermediate arrays fit in the CPU cache.
SLICE_CHARACTERS, SLICE_TEXTS = 200_000, 256

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class CodePointBatch:
    """A batch of texts stored as one array of code points, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        joined = "".join(text + "\n" for text in texts)
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.lengths = np.array([len(text) for text in texts], np.intp)
        self.ends = np.cumsum(self.lengths + 1)
        self.starts = self.ends - self.lengths - 1
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        return lookup.take(self.codes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-character values for each text."""
        return np.add.reduceat(values, self.starts, dtype=np.int64)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be sorted."""
        counts = np.diff(np.searchsorted(positions, self.ends), prepend=0)
        return np.repeat(np.arange(len(counts)), counts)


def lower_code(character: str) -> int:
    """Return the code point of a character's lowercase form."""
    return ord(character.lower()[0])


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash for each span of uint64 codes."""
    powers = np.full(len(codes), HASH_MULTIPLIER, np.uint64).cumprod()
    inverses = np.full(len(codes), pow(HASH_MULTIPLIER, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers, out=prefix_sums[1:])
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * inverses[starts]
        * np.uint64(HASH_MULTIPLIER)
    )


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to a column of large values.

    Sets the session's Arrow batch limit to 4 MB unless one is already configured. The UDF is marked
    nondeterministic only to stop Spark from re-evaluating it for a filter on its result.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    return arrow_udf(process_batch, result_type).asNondeterministic()(values)


def apply_text_udf(func: Callable[[list[str]], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in small batches.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in _iter_text_batches(texts.to_pylist())]
        )

    return apply_arrow_udf(
        map_batch, result_type, make_valid_utf8(coalesce("text", lit("")))
    )


def _iter_text_batches(texts: list[str]) -> Iterator[list[str]]:
    start, n_chars = 0, 0
    for index, text in enumerate(texts):
        is_full = n_chars + len(text) > SLICE_CHARACTERS or index - start == SLICE_TEXTS
        if is_full and index > start:
            yield texts[start:index]
            start, n_chars = index, 0
        n_chars += len(text)
    yield texts[start:]
