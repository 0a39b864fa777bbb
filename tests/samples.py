"""Helpers for building test input. All edge-case values here are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.tables import create_literal_table

NAN = float("nan")

_EDGE_CASE_STRINGS = [
    None,
    "",
    "XNA",
    "XAP",
    "xna",
    "XNA ",
    "nan",
    "Other",
    "7",
    " Unknown ",
    "é",
    "é",
]
_EDGE_CASE_STRINGS += [
    'say "no", twice',
    "two\nlines",
    "back\\slash's ${end}",
    "a long note " * 40,
]
_EDGE_CASE_VALUES = {
    pa.string(): _EDGE_CASE_STRINGS,
    pa.float64(): [None, NAN, 0.0, -0.0, -3.5],
    pa.int32(): [None, 0, -6, 2],
}
_EDGE_CASE_DAYS = [None, 0, 365, -365, -366, 365243, -365243]

# Tables keyed by their first column: rows that share a key must remain exact duplicates.
_UNIQUE_KEY_TABLES = (
    "application_train",
    "application_intake",
    "bureau",
    "bureau_updates",
)
_UNIQUE_KEY_TABLES += ("previous_application",)


def make_source_df(spark: SparkSession, name: str, *rows: dict | tuple) -> DataFrame:
    """Create a DataFrame with the named source table's schema; omitted columns are null."""
    schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[name]
    )
    return create_literal_table(spark, rows, schema)


@contextmanager
def stop_before_publishing(marker: str) -> Iterator[None]:
    """Inject and expect a failure just before publishing a file whose path contains ``marker``."""
    original_publish = files.publish_text

    def publish_or_fail(spark: SparkSession, path: str, text: str = "") -> None:
        if marker in path:
            raise OSError("stopped for the test")
        original_publish(spark, path, text)

    with patch.object(files, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def write_dirty_copy(source_dir: Path, folder: Path) -> None:
    """Copy the source tables, injecting edge-case values, duplicate rows and one hot applicant key."""
    rng = np.random.default_rng(7)
    hot_key = pq.read_table(source_dir / "application_train.parquet")["sk_id_curr"][
        0
    ].as_py()
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name != "previous_csv_lines":
            table = _inject_dirty_data(name, table, hot_key, rng)
        pq.write_table(table, folder / f"{name}.parquet")


def _inject_dirty_data(
    name: str, table: pa.Table, hot_key: int, rng: np.random.Generator
) -> pa.Table:
    columns = table.to_pydict()
    for field in table.schema:
        choices = (
            _EDGE_CASE_DAYS
            if field.name.startswith("days_")
            else _EDGE_CASE_VALUES.get(field.type)
        )
        injection_rate = 0.02
        if field.name == "sk_id_curr" and not name.startswith("application"):
            choices = [hot_key] * 9 + [None]
            injection_rate = 0.37
        if choices and field.name != "target":
            for row_index in np.flatnonzero(rng.random(len(table)) < injection_rate):
                columns[field.name][row_index] = choices[rng.integers(len(choices))]
    dirty_table = pa.table(columns, table.schema)
    if name in _UNIQUE_KEY_TABLES:
        _, first_indices, inverse_indices = np.unique(
            table.column(0), return_index=True, return_inverse=True
        )
        return dirty_table.take(first_indices[inverse_indices])
    return pa.concat_tables([dirty_table, dirty_table.slice(0, 200)])
