"""Select columns by type and build wide projections and aggregations from SQL expressions."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, NumericType, StringType

from riskloom.functions.expressions import array_of, as_double, alias_exprs, quoted


def all_columns(table: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return column names in schema order."""
    return _get_columns_by_type(table, DataType, without)


def numeric_columns(
    table: DataFrame, without: Collection[str] = (), prefix: str | tuple[str, ...] = ""
) -> list[str]:
    """Return numeric column names in schema order."""
    return [
        name
        for name in _get_columns_by_type(table, NumericType, without)
        if name.startswith(prefix)
    ]


def get_string_columns(table: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return string column names in schema order."""
    return _get_columns_by_type(table, StringType, without)


def _get_columns_by_type(
    table: DataFrame, data_type: type, without: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, data_type) and field.name not in without
    ]


def derive_columns(table: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection. Replaced columns keep their position."""
    if expressions.keys().isdisjoint(table.columns):
        return table.selectExpr("*", *alias_exprs(expressions))
    select_exprs = {name: quoted(name) for name in table.columns}
    select_exprs.update(zip(expressions, alias_exprs(expressions)))
    return table.selectExpr(*select_exprs.values())


def aggregate(
    table: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return table.groupBy(*keys).agg(*map(expr, alias_exprs(expressions)))


def pack_columns_into_arrays(
    table: DataFrame, leading: Sequence[str], trailing: Sequence[str] = ()
) -> DataFrame:
    """Pack numeric and string columns into ``numeric_values`` and ``text_values``, in schema order.

    The ``leading`` and ``trailing`` columns pass through unchanged, before and after the arrays.
    """
    passthrough_columns = {*leading, *trailing}
    array_exprs = {
        "numeric_values": array_of(
            map(as_double, numeric_columns(table, passthrough_columns))
        ),
        "text_values": array_of(
            map(quoted, get_string_columns(table, passthrough_columns))
        ),
    }
    return table.selectExpr(*leading, *alias_exprs(array_exprs), *trailing)
