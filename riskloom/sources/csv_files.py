"""Read and write CSV tables. ``<name>.csv`` is a file or directory of files, each with a header."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from riskloom.errors import InputError
from riskloom.functions.cleaning import is_day_offset, nan_to_null
from riskloom.functions.expressions import alias_exprs, quoted
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.schemas import SCHEMAS, SOURCE_TABLES
from riskloom.sources.tables import Tables

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with multiline values are not splittable, so cap the size of each exported file.
VALUES_PER_FILE = 1_000_000

_FILE_PATH_COLUMN = "_metadata.file_path"


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write a DataFrame to a new CSV directory, with nulls as empty fields."""
    rows_per_file = VALUES_PER_FILE // len(df.columns)
    writer = df.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(files.join(folder, f"{name}.csv"))


def read_csv_sources(
    spark: SparkSession, folder: str, names: Sequence[str] = SOURCE_TABLES
) -> Tables:
    """Read source tables with their declared schemas, after checking for missing files and columns.

    File and column names are case-insensitive, columns may be in any order, and undeclared ones are
    ignored. NaN, empty fields and non-numeric day offsets become null. Any other malformed record
    fails the read. Large files are split across tasks, unless a parallel scan of their lines
    finds a line break inside a quoted value.
    """
    available_paths = {
        entry.lower(): files.join(folder, entry)
        for entry in files.list_names(spark, folder)
    }
    paths = {
        name: available_paths[f"{name}.csv"]
        for name in names
        if f"{name}.csv" in available_paths
    }
    header_rows = run_concurrently(
        spark, *(partial(_read_header, spark, path) for path in paths.values())
    )
    headers = dict(zip(paths, header_rows))
    errors = [f"file {name}.csv is missing" for name in names if name not in paths] + [
        f"column {name}.{column} is missing"
        for name, header in headers.items()
        for column in SCHEMAS[name].names
        if column not in header
    ]
    if errors:
        raise InputError(f"unusable input in {folder}: " + "; ".join(errors))
    reads = (
        partial(_read_csv_table, spark, paths[name], headers[name], SCHEMAS[name])
        for name in names
    )
    return dict(zip(names, run_concurrently(spark, *reads)))


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return [
        column.lower() for column in spark.read.options(**CSV_OPTIONS).csv(path).columns
    ]


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the files with multiline values, detected by an odd number of quotes on a line."""
    quote_count_expr = """octet_length(value) - octet_length(replace(value, '"'))"""
    unbalanced_df = spark.read.text(path).filter(f"({quote_count_expr}) % 2 = 1")
    return [
        name for (name,) in unbalanced_df.select(_FILE_PATH_COLUMN).distinct().collect()
    ]


def _read_csv_table(
    spark: SparkSession, path: str, header: list[str], declared: StructType
) -> DataFrame:
    # Exports write integers as -210.0 if the column has nulls, so read them as strings, then cast.
    read_types = {
        f.name: f.dataType for f in declared if not isinstance(f.dataType, IntegralType)
    }
    read_schema = StructType(
        [StructField(name, read_types.get(name, StringType())) for name in header]
    )
    multiline_files = _find_multiline_files(spark, path)

    def read_files(multiline: bool) -> DataFrame:
        reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        raw_df = reader.csv(path, read_schema, multiLine=multiline)
        return raw_df.filter(col(_FILE_PATH_COLUMN).isin(multiline_files) == multiline)

    raw_df = (
        read_files(False).union(read_files(True))
        if multiline_files
        else read_files(False)
    )
    return nan_to_null(
        raw_df.selectExpr(*alias_exprs({f.name: _cast_field_sql(f) for f in declared}))
    )


def _cast_field_sql(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"IF({column} = '', NULL, {column})"
    if not isinstance(field.dataType, IntegralType):
        return column
    digits_expr = (
        f"IF(endswith({column}, '.0'), left({column}, length({column}) - 2), {column})"
    )
    cast_expr = f"try_cast({digits_expr} AS {field.dataType.simpleString()})"
    if is_day_offset(field):
        return cast_expr
    error_expr = (
        f"raise_error(concat('{field.name} is not a whole number: ', {column}))"
    )
    return f"coalesce({cast_expr}, IF({column} NOT IN ('', 'NaN'), {error_expr}, NULL))"
