"""Read and write Parquet tables stored as ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import InputError
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.publishing import get_current_version
from riskloom.sources.schemas import SCHEMAS, SOURCE_TABLES

Tables = dict[str, DataFrame]


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return files.join(folder, f"{name}.parquet")


def read_sources(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
) -> Tables:
    """Read source tables with their declared schemas, keyed by table name."""
    folder = get_current_version(spark, folder)
    return {
        name: _read_parquet(spark, get_table_path(folder, name), SCHEMAS[name])
        for name in names
    }


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return read_sources(spark, folder, [name])[name]


def create_empty_source(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty source table, useful for deriving output schemas."""
    return spark.createDataFrame(
        to_arrow_schema(SCHEMAS[name]).empty_table(), SCHEMAS[name]
    )


def checked_sources(
    spark: SparkSession, folder: str, names: Sequence[str] = SOURCE_TABLES
) -> Tables:
    """Like ``read_sources``, but fail fast on missing tables, missing columns or type mismatches.

    Validation reads only the Parquet footers and reports all errors together.
    """
    folder = get_current_version(spark, folder)
    errors_per_table = run_concurrently(
        spark, *(partial(_find_schema_errors, spark, folder, name) for name in names)
    )
    errors = [error for table_errors in errors_per_table for error in table_errors]
    if errors:
        raise InputError(f"unusable input in {folder}: " + "; ".join(errors))
    return read_sources(spark, folder, names)


def read_validated_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table after validating its schema."""
    return checked_sources(spark, folder, [name])[name]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a job's output table, using the schema stored in its files."""
    return spark.read.parquet(get_table_path(get_current_version(spark, folder), name))


def write_table(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new table and return a DataFrame backed by the written files."""
    path = get_table_path(folder, name)
    table.write.parquet(path)
    return _read_parquet(table.sparkSession, path, table.schema)


def write_tables(spark: SparkSession, tables: Tables, folder: str) -> Tables:
    """Write tables concurrently and return DataFrames backed by the written files."""
    writes = (
        partial(write_table, table, folder, name) for name, table in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small table of rules or settings, embedded in the plan to avoid Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _find_schema_errors(spark: SparkSession, folder: str, name: str) -> list[str]:
    if not files.exists(spark, get_table_path(folder, name)):
        return [f"table {name} is missing"]
    actual_types = dict(read_table(spark, folder, name).dtypes)
    errors = []
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {name}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
