"""Tests for loading CSV files and parsing CSV lines. The malformed records here are synthetic."""

import csv

import pytest

from riskloom.errors import InputError
from riskloom.functions.cleaning import nan_to_null
from riskloom.plans.ingestion import (
    ACCEPTED,
    QUARANTINE,
    parse_branch_lines,
    run_branch_ingestion,
    run_csv_load,
)
from riskloom.profiling.audits import describe_tables
from riskloom.queries.source_quality import ingest_previous_csv
from riskloom.sources.csv_files import read_csv_sources, write_csv
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.tables import (
    checked_sources,
    read_source,
    read_sources,
    read_table,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.samples import make_source_df

SAMPLE_LINE = "1,2,Loan,10.5,100,,Sofas,Approved,-30,XAP,New,12,low,365243"


def read_bureau_balance(spark, folder):
    return read_csv_sources(spark, str(folder), ["bureau_balance"])["bureau_balance"]


def test_all_tables_round_trip_through_csv(spark, rough_dir, tmp_path):
    sources = read_sources(spark, rough_dir)
    for name, df in sources.items():
        write_csv(df, str(tmp_path / "csv"), name)
    run_csv_load(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    loaded = checked_sources(spark, str(tmp_path / "tables"))
    for name, df in sources.items():
        assert_tables_equal(loaded[name], nan_to_null(df).replace("", None))


def test_edge_case_strings_round_trip_unchanged(spark, tmp_path):
    texts = [
        " a ",
        " ",
        "a,b",
        '"',
        '""',
        '"a"',
        'a"',
        "a\\",
        '\\"',
        "#a",
        "null",
        "NaN",
        "status",
    ]
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "a\r",
        "\ta",
        "工房",
        "﻿a",
        "x" * 50_000,
        None,
    ]
    df = make_source_df(
        spark, "bureau_balance", *((n, -n, text) for n, text in enumerate(texts))
    )
    write_csv(df.coalesce(2), str(tmp_path), "bureau_balance")
    assert collect_sorted_rows(
        read_bureau_balance(spark, tmp_path)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_tolerates_case_differences_and_reordered_or_extra_columns(
    spark, tmp_path, line_end
):
    lines = ["MONTHS_BALANCE,NOTE,SK_ID_BUREAU,STATUS", "-3.0,x,7,C", ",,8.0,", ""]
    (tmp_path / "Bureau_Balance.csv").write_bytes(line_end.join(lines).encode())
    loaded_df = read_bureau_balance(spark, tmp_path)
    assert collect_sorted_rows(loaded_df) == [(7, -3, "C"), (8, None, None)]
    assert collect_sorted_rows(describe_tables({"t": loaded_df}))[0] == (
        "t",
        "months_balance",
        2,
        "int",
        2,
        1,
        1,
    )


def test_large_file_is_split_into_partitions_unless_it_has_multiline_values(
    spark, tmp_path
):
    session = spark.newSession()
    folder = tmp_path / "bureau_balance.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    folder.mkdir()
    for file_index, status in enumerate(['"a, ""b"""', '"a\nb"']):
        lines = [
            "sk_id_bureau,months_balance,status",
            *(f"{n},-1,{status}" for n in range(20_000)),
        ]
        (folder / f"{file_index} of 2.csv").write_text("\n".join(lines))
    loaded_df = read_bureau_balance(session, tmp_path).selectExpr(
        "status", "spark_partition_id() AS task"
    )
    partitions_by_status = loaded_df.toPandas().groupby("status").task
    assert dict(partitions_by_status.size()) == {'a, "b"': 20_000, "a\nb": 20_000}
    assert (
        partitions_by_status.nunique()['a, "b"'] > 4
        and partitions_by_status.nunique()["a\nb"] == 1
    )


def test_load_fails_on_invalid_number(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text(
        "sk_id_bureau,months_balance,status\n7,soon,C\n"
    )
    with pytest.raises(Exception, match="months_balance is not a whole number: soon"):
        read_bureau_balance(spark, tmp_path).collect()


def test_missing_files_and_columns_are_reported_before_writing(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text("sk_id_bureau,months_balance\n7,-1\n")
    error_pattern = r"bureau\.csv is missing.*bureau_balance\.status is missing"
    with pytest.raises(InputError, match=error_pattern):
        run_csv_load(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def make_line_with_field(column, text):
    fields = dict(zip(SCHEMAS["previous_application"].names, SAMPLE_LINE.split(",")))
    return ",".join((fields | {column: text}).values())


def parse_lines(spark, lines):
    rows = [
        (line_id, "branch.csv", line_id + 2, line) for line_id, line in enumerate(lines)
    ]
    lines_df = make_source_df(spark, "previous_csv_lines", *rows).repartition(1)
    return parse_branch_lines(lines_df).orderBy("line_id").collect()


def test_accepted_lines_have_expected_field_values(spark):
    cases = [
        ("name_goods_category", '"Screens 40"", flat"', 'Screens 40", flat'),
        ("name_goods_category", " XNA", " XNA"),
        ("name_goods_category", '"XNA"', None),
        ("name_goods_category", '""', None),
        ("amt_credit", '"-0012.50"', -12.5),
        ("cnt_payment", "-210.00", -210),
        ("sk_id_prev", "9007199254740993", 9007199254740993),
        ("days_decision", "-210.0", 210),
        ("days_decision", "-210.5", None),
        ("days_decision", "last May", None),
        ("days_decision", "365243.0", None),
        ("days_decision", "-365243", 365243),
        ("days_termination", "", None),
    ]
    rows = parse_lines(
        spark, [make_line_with_field(column, text) for column, text, _ in cases]
    )
    for row, (column, text, expected) in zip(rows, cases, strict=True):
        assert (row.reject_reason, row[column]) == (None, expected), text


def test_rejected_lines_have_reject_reason_and_null_fields(spark):
    unclosed_quote = make_line_with_field("days_termination", '"1')
    bad_field_counts = [
        SAMPLE_LINE + ",extra",
        SAMPLE_LINE.rpartition(",")[0],
        unclosed_quote,
        " ",
    ]
    invalid_decimals = ("1e5", " 1", "+1", ".5", "5.", "NaN")
    bad_numbers = [
        make_line_with_field("amt_credit", text) for text in invalid_decimals
    ]
    bad_numbers += [
        make_line_with_field("cnt_payment", text)
        for text in ("1.5", "2147483648", "XNA", "1\n")
    ]
    rows = parse_lines(spark, bad_field_counts + bad_numbers)
    assert [row.reject_reason for row in rows] == ["field_count"] * 4 + [
        "bad_number"
    ] * 10
    assert {
        row[name] for row in rows for name in SCHEMAS["previous_application"].names
    } == {None}


def test_sample_line_parsing_matches_stdlib_csv_reader(spark, rough_dir):
    lines = read_source(spark, rough_dir, "previous_csv_lines").collect()
    raw_lines_by_id = {
        row.line_id: row.raw_line for row in lines if row.line_no > 1 and row.raw_line
    }
    parsed_df = ingest_previous_csv(spark, rough_dir)
    source_dtypes = read_source(spark, rough_dir, "previous_application").dtypes
    assert parsed_df.dtypes == [
        ("line_id", "bigint"),
        ("reject_reason", "string"),
        *source_dtypes,
    ]
    results = parsed_df.collect()
    assert sorted(row.line_id for row in results) == sorted(raw_lines_by_id)
    for row in results:
        (fields,) = csv.reader([raw_lines_by_id[row.line_id]])
        assert (row.reject_reason == "field_count") == (len(fields) != 14)
        if row.reject_reason is None:
            assert row.sk_id_prev == int(fields[0])
            assert row.amt_annuity == (float(fields[3]) if fields[3] else None)
            assert row.name_goods_category == (
                None if fields[6] in ("", "XNA") else fields[6]
            )


def test_branch_ingestion_is_idempotent(spark, rough_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        run_branch_ingestion(spark, rough_dir, str(tmp_path))[ACCEPTED]
    )
    run_branch_ingestion(spark, rough_dir, str(tmp_path))
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path), ACCEPTED))
        == first_run_rows
    )
    quarantine_df = read_table(spark, str(tmp_path), QUARANTINE)
    assert {"file_name", "line_no", "raw_line", "reject_reason"} <= set(
        quarantine_df.columns
    )
    assert not quarantine_df.isEmpty()
