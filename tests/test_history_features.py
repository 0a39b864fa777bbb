"""Tests for the history rollups and the joined feature table, using hand-computed cases."""

import pytest

from riskloom.features import history
from riskloom.features.applicant import HISTORY_FLAGS, applicant_features
from riskloom.features.curated import curate_features
from riskloom.functions.cleaning import clean_table
from riskloom.sources.schemas import HISTORY_TABLES
from riskloom.sources.tables import create_empty_source, read_source
from tests.comparing import assert_tables_equal
from tests.samples import NAN, make_source_df


def test_all_null_input_gives_zero_sum_and_null_mean(spark):
    loans_df = make_source_df(
        spark,
        "bureau",
        {
            "sk_id_curr": 1,
            "amt_credit_sum_debt": NAN,
            "days_credit": -365,
            "credit_type": "XNA",
        },
        {"sk_id_curr": 1, "days_credit": 365243, "credit_type": "Farm microloan"},
        {"sk_id_curr": None, "amt_credit_sum_debt": 5.0},
    )
    (row,) = history.bureau_features(loans_df).collect()
    assert (row.bureau_total_debt, row.bureau_avg_debt) == (0, None)
    assert row.bureau_utilization_ratio == 0
    assert (row.bureau_recent_inquiry_count, row.bureau_avg_credit_age) == (1, 365)
    assert (row.bureau_credit_type_count, row.bureau_has_microfinance) == (1, 1)


def test_bureau_balance_features_exclude_statuses_without_matching_applicant(spark):
    monthly_rows = [
        (10, -1, "2"),
        (10, None, "1"),
        (10, -3, "12"),
        (11, -1, "C"),
        (12, -1, "5"),
    ]
    statuses_df = make_source_df(spark, "bureau_balance", *monthly_rows, (99, -1, "5"))
    loans_df = make_source_df(spark, "bureau", (10, 1), (11, 1), (12, None), (13, 1))
    per_loan_df = history.build_bureau_loan_history(statuses_df)
    assert per_loan_df.filter("sk_id_bureau = 11").first().bb_worst_status is None
    per_applicant_df = history.build_bureau_balance_features(per_loan_df, loans_df)
    assert per_applicant_df.collect() == [(1, 3, 2, 1.0, 2, 0, 2 / 3)]


def test_most_common_value_ignores_placeholders_and_breaks_ties_by_code_point(spark):
    reasons = ["XAP", "XAP", "XAP", "b", "b", "Z", "Z", "A"]
    rows = [{"sk_id_curr": 1, "code_reject_reason": reason} for reason in reasons]
    previous_df = make_source_df(spark, "previous_application", *rows)
    row = history.build_previous_application_features(previous_df).first()
    assert (row.prev_most_common_reject_reason, row.prev_most_common_yield_group) == (
        "Z",
        None,
    )


def test_days_late_uses_signed_day_offsets(spark):
    payments_df = make_source_df(
        spark,
        "installments_payments",
        {"sk_id_curr": 1, "days_instalment": -30, "days_entry_payment": -25},
        {"sk_id_curr": 1, "days_instalment": -60, "days_entry_payment": 365243},
    )
    row = history.build_installment_features(payments_df).first()
    assert (row.inst_max_days_late, row.inst_late_rate, row.inst_std_days_late) == (
        5,
        0.5,
        None,
    )


def test_trend_is_null_unless_both_windows_have_data(spark):
    monthly_rows = [(1, -6, 10), (1, -7, 4), (1, None, 100), (2, -1, 3)]
    rows = [
        dict(zip(("sk_id_curr", "months_balance", "sk_dpd"), values))
        for values in monthly_rows
    ]
    features_df = history.build_pos_cash_features(
        make_source_df(spark, "pos_cash_balance", *rows)
    )
    assert dict(features_df.select("sk_id_curr", "pos_dpd_trend").collect()) == {
        1: 6.0,
        2: None,
    }


def test_merged_partial_aggregates_match_full_aggregation(spark, rough_dir):
    cards_df = clean_table(read_source(spark, rough_dir, "credit_card_balance"))
    rollup = history.CREDIT_CARDS_ROLLUP
    merged_df = rollup.merge(
        *map(rollup.partials, cards_df.randomSplit([0.3, 0.7], seed=1))
    )
    expected_df = rollup.apply(cards_df)
    assert_tables_equal(
        rollup.finish(merged_df).select(expected_df.columns), expected_df
    )


def test_merging_stddev_partials_raises(spark):
    partials_df = history.INSTALLMENTS_ROLLUP.partials(
        create_empty_source(spark, "installments_payments")
    )
    with pytest.raises(ValueError, match="stddev_samp"):
        history.INSTALLMENTS_ROLLUP.merge(partials_df, partials_df)


def test_applicant_without_history_is_retained(spark):
    sources = {name: create_empty_source(spark, name) for name in HISTORY_TABLES}
    application = {"sk_id_curr": 1, "target": 0, "amt_credit": 100.0}
    sources["application_train"] = make_source_df(
        spark, "application_train", application
    )
    features_df = applicant_features(sources)
    (row,) = features_df.collect()
    assert (len(features_df.columns), len(curate_features(features_df).columns)) == (
        215,
        150,
    )
    assert [row[flag] for flag in HISTORY_FLAGS] == [0] * 6
    assert (row.bureau_loan_count, row.credit_request_ratio) == (None, None)
    assert (row.systemic_delinquency_score, row.total_credit_sources) == (0, 0)
