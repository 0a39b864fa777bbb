"""Parse a column of raw CSV lines, flagging malformed rows instead of failing the job.

Spark's ``from_csv`` silently repairs unclosed quotes and accepts numbers such as ``1e5`` or
``NaN``. This parser is strict and still uses only built-in functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.cleaning import is_day_offset, is_floating
from riskloom.functions.expressions import case_when, literal, alias_exprs

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

# Match a field up to the first unquoted comma.
_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"


def parse_csv_lines(
    lines_df: DataFrame, schema: StructType, line_col: str = "raw_line"
) -> DataFrame:
    """Append ``reject_reason`` and the parsed schema columns to ``lines_df``.

    The reason is 'field_count' for a wrong number of fields or an unclosed quote, 'bad_number' for
    an invalid numeric value, and null otherwise. All parsed columns are null in rejected rows.
    Empty fields become null, as do non-numeric day offsets, which branch offices often send.
    """
    quoted_fields_expr = (
        f"regexp_extract_all(concat({line_col}, ','), {literal(_FIELD_PATTERN)}, 1)"
    )
    fields_expr = (
        f"IF(contains({line_col}, '\"'), transform({quoted_fields_expr}, f -> {_unquote_sql('f')}), "
        f"split({line_col}, ',', -1))"
    )
    raw_exprs = {
        field.name: f"get(_fields, {position})" for position, field in enumerate(schema)
    }
    cast_exprs = {
        field.name: _cast_field_sql(field, raw_exprs[field.name]) for field in schema
    }
    typed_df = lines_df.selectExpr("*", f"{fields_expr} AS _fields").selectExpr(
        "*", *alias_exprs(cast_exprs)
    )

    has_unclosed_quote = (
        f"(octet_length({line_col}) - octet_length(replace({line_col}, '\"'))) % 2 = 1"
    )
    numeric_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    strict_columns = [
        field.name for field in numeric_fields if not is_day_offset(field)
    ]
    cast_failures = (
        f"({raw_exprs[name]} != '' AND {name} IS NULL)" for name in strict_columns
    )
    reject_conditions = {
        FIELD_COUNT: f"size(_fields) != {len(schema)} OR {has_unclosed_quote}",
        BAD_NUMBER: " OR ".join(cast_failures),
    }
    validated_df = typed_df.selectExpr(
        "*", f"{case_when(reject_conditions)} AS reject_reason"
    )
    output_exprs = {
        name: f"IF(reject_reason IS NULL, {name}, NULL)" for name in schema.names
    }
    return validated_df.selectExpr(
        *lines_df.columns, "reject_reason", *alias_exprs(output_exprs)
    )


def _unquote_sql(field_expr: str) -> str:
    unquoted_expr = (
        f"replace(substring({field_expr}, 2, length({field_expr}) - 2), '\"\"', '\"')"
    )
    return f"IF({field_expr} LIKE '\"%\"', {unquoted_expr}, {field_expr})"


def _cast_field_sql(field: StructField, raw_expr: str) -> str:
    if isinstance(field.dataType, StringType):
        return f"IF({raw_expr} = '', NULL, {raw_expr})"
    if is_floating(field):
        return f"IF({raw_expr} RLIKE {literal(_DECIMAL_PATTERN)}, try_cast({raw_expr} AS DOUBLE), NULL)"
    cast_expr = f"try_cast(substring_index({raw_expr}, '.', 1) AS {field.dataType.simpleString()})"
    return f"IF({raw_expr} RLIKE {literal(_INTEGER_PATTERN)}, {cast_expr}, NULL)"
