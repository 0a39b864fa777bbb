"""Normalize missing-value markers in the source tables to null."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from riskloom.functions.columns import derive_columns
from riskloom.functions.expressions import is_any_of, quoted

# Sentinel values used by the source systems for missing day offsets and categories.
DAYS_PREFIX = "days_"
MISSING_DAYS_SENTINEL = 365243
MISSING_STRING_PLACEHOLDERS = ("XNA", "XAP")


def clean_table(df: DataFrame, absolute_days: bool = True) -> DataFrame:
    """Replace NaN, placeholder strings and the day sentinel with null; make day offsets absolute.

    String day offsets are cast to double, or null if they cannot be parsed. All other values are
    unchanged: no rows are dropped and no strings are trimmed. Pass ``absolute_days=False`` to
    preserve the sign when offsets will later be subtracted from each other.
    """
    return derive_columns(df, build_cleaning_exprs(df.schema, absolute_days))


def build_cleaning_exprs(
    schema: StructType, absolute_days: bool = True
) -> dict[str, str]:
    """Return the SQL expressions used by ``clean_table``, omitting columns that need no cleaning."""
    exprs = {field.name: _clean_column_expr(field, absolute_days) for field in schema}
    return {name: expr for name, expr in exprs.items() if expr != quoted(name)}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, leaving all other values unchanged."""
    return derive_columns(
        df, {f.name: _nan_to_null_expr(f) for f in df.schema if is_floating(f)}
    )


def is_floating(field: StructField) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_day_offset(field: StructField) -> bool:
    """Return whether the column is a day offset relative to the current application."""
    return field.name.startswith(DAYS_PREFIX)


def _nan_to_null_expr(field: StructField) -> str:
    return f"nanvl({quoted(field.name)}, CAST(NULL AS {field.dataType.simpleString()}))"


def _clean_column_expr(field: StructField, absolute_days: bool) -> str:
    is_string = isinstance(field.dataType, StringType)
    expr = _nan_to_null_expr(field) if is_floating(field) else quoted(field.name)
    if not is_day_offset(field):
        return (
            f"IF({is_any_of(expr, MISSING_STRING_PLACEHOLDERS)}, NULL, {expr})"
            if is_string
            else expr
        )
    if is_string:
        expr = f"nanvl(try_cast({expr} AS DOUBLE), NULL)"
    days_expr = f"IF({expr} = {MISSING_DAYS_SENTINEL}, NULL, {expr})"
    if not absolute_days:
        return days_expr
    if isinstance(field.dataType, IntegerType):
        # abs() overflows on the minimum INT value; return null instead of failing the job.
        return f"try_cast(abs(CAST({days_expr} AS BIGINT)) AS INT)"
    return f"abs({days_expr})"
