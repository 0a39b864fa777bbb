"""Tests for null handling in row-level expressions and data cleaning."""

import pytest

from riskloom.functions import expressions as sql
from riskloom.functions.cleaning import clean_table
from riskloom.functions.columns import (
    derive_columns,
    numeric_columns,
    pack_columns_into_arrays,
)
from riskloom.sources.tables import create_literal_table
from tests.samples import NAN

MISSING = "double(NULL)"


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (sql.binary_flag(f"{MISSING} > 0"), 0),
        (sql.floored_ratio("3D", "0D"), 3e6),
        (sql.floored_ratio("3D", "-2D"), 3e6),
        (sql.floored_ratio("3D", MISSING), None),
        (sql.signed_ratio("3D", "0D"), 3e9),
        (sql.signed_ratio("3D", "-2D"), -1.5),
        (sql.signed_ratio("3D", "0D", zero=None), None),
        (sql.ratio_or_default("1", "0"), 0.0),
        (sql.clip("5D", -1.0, 2.5), 2.5),
        (sql.clip(MISSING, -1.0, 2.5), None),
        (sql.row_mean(["1D", MISSING, "4D"]), 2.5),
        (sql.row_mean([MISSING, MISSING]), None),
        (sql.row_min([MISSING, "4D"]), 4.0),
        (sql.case_when({"low": "1 < 2", "high": "1 < 3"}), "low"),
        (sql.is_any_of("'a'", []), False),
        (sql.literal("it's a \\ b"), "it's a \\ b"),
        (sql.literal(-(2**63)), -(2**63)),
    ],
)
def test_expression(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0] == pytest.approx(expected)


def test_cleaning_changes_only_sentinels_placeholders_and_signs(spark):
    rows = [
        (365243, "XNA", NAN, 365243),
        (-365243, "XNA ", -0.5, -6),
        (-(2**31), "xap", 0.0, None),
        (-12, "XAP", None, 0),
    ]
    df = create_literal_table(
        spark, rows, "days_a int, kind string, amount double, months int"
    )
    assert clean_table(df).dtypes == df.dtypes
    assert clean_table(df).collect() == [
        (None, None, None, 365243),
        (365243, "XNA ", -0.5, -6),
        (None, "xap", 0.0, None),
        (12, None, None, 0),
    ]
    assert clean_table(df, absolute_days=False).collect()[3].days_a == -12


def test_string_day_offsets_are_cast_to_numeric(spark):
    df = create_literal_table(
        spark, [("-7",), ("soon",), ("365243",), ("NaN",)], "days_a string"
    )
    assert [row.days_a for row in clean_table(df).collect()] == [7.0, None, None, None]


def test_derived_and_packed_columns_preserve_order(spark):
    df = create_literal_table(
        spark, [(1, "x", 2, None)], "id int, kind string, a int, b double"
    )
    derived_df = derive_columns(df, {"c": "a + 1", "a": "a * 10"})
    assert numeric_columns(derived_df, without=["id"]) == ["a", "b", "c"]
    assert pack_columns_into_arrays(derived_df, ["id"]).first() == (
        1,
        [20.0, None, 3.0],
        ["x"],
    )
