"""Spark SQL expression builders with explicit null handling.

The tables here are hundreds of columns wide. Expressions are therefore composed as SQL strings and
passed to Spark once per projection, which plans several times faster than building them from
``Column`` objects call by call. String arguments are SQL expressions unless documented otherwise.
"""

from collections.abc import Iterable, Mapping

DIVISOR_FLOOR = 1e-6
ZERO_DIVISOR_SUBSTITUTE = 1e-9
TIE_DECIMALS = 9


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | None) -> str:
    """Render a Python value as a SQL literal: a string, double, bigint or NULL."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"({value}L)" if isinstance(value, int) else f"({float(value)!r}D)"


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of output name to expression."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def as_double(name: str) -> str:
    """Cast the named column to double."""
    return f"CAST({quoted(name)} AS DOUBLE)"


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the expressions, preserving nulls."""
    return f"array({', '.join(expressions)})"


def is_any_of(value: str, choices: Iterable[str]) -> str:
    """Check whether the value exactly matches one of the string literals in ``choices``."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def binary_flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def is_below_floor(divisor: str, floor: float = DIVISOR_FLOOR) -> str:
    """Check whether a divisor is too small to divide by, including zero and negative values."""
    return f"{divisor} < {literal(floor)}"


def floored_ratio(numerator: str, divisor: str, floor: float = DIVISOR_FLOOR) -> str:
    """Divide with the divisor clamped to at least ``floor``; null if either operand is null."""
    return f"({numerator}) / IF({is_below_floor(divisor, floor)}, {literal(floor)}, {divisor})"


def guarded_ratio(numerator: str, divisor: str) -> str:
    """Divide, returning null where ``floored_ratio`` would clamp the divisor."""
    return f"({numerator}) / IF({is_below_floor(divisor)}, NULL, {divisor})"


def signed_ratio(
    numerator: str, divisor: str, zero: float | None = ZERO_DIVISOR_SUBSTITUTE
) -> str:
    """Divide, allowing negative divisors and substituting ``zero`` for a divisor of 0."""
    return f"({numerator}) / IF({divisor} = 0, {literal(zero)}, {divisor})"


def ratio_or_default(numerator: str, divisor: str, otherwise: float = 0.0) -> str:
    """Divide, falling back to ``otherwise`` where the ratio is undefined."""
    return f"coalesce(try_divide({numerator}, {divisor}), {literal(otherwise)})"


def clip(value: str, low: float, high: float) -> str:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return (
        f"CASE WHEN {value} < {literal(low)} THEN {literal(low)} "
        f"WHEN {value} > {literal(high)} THEN {literal(high)} ELSE {value} END"
    )


def row_sum(values: Iterable[str]) -> str:
    """Return the row-wise sum of the values, which must be non-null."""
    return "(" + " + ".join(values) + ")"


def row_mean(values: Iterable[str]) -> str:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    values = list(values)
    total = row_sum(f"coalesce({value}, 0D)" for value in values)
    non_null_count = row_sum(binary_flag(f"{value} IS NOT NULL") for value in values)
    return f"try_divide({total}, {non_null_count})"


def row_min(values: Iterable[str]) -> str:
    """Return the row-wise minimum of the non-null values, or null if all are null."""
    return f"least({', '.join(values)}, NULL)"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Return the first label whose condition is true, or the literal ``otherwise`` if none is."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def round_for_comparison(statistic: str, decimals: int = TIE_DECIMALS) -> str:
    """Round a statistic so that floating-point error does not break ties."""
    return f"round({statistic}, {decimals})"


def rank_descending(
    value: str, tiebreaker: str, partition_by: str | None = None
) -> str:
    """Rank from 1 by descending value, nulls last. Intended for tables with one row per column."""
    partition = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"row_number() OVER ({partition} ORDER BY {value} DESC NULLS LAST, {tiebreaker})"
