"""Aggregate each of the six history tables into one feature row per applicant.

Functions accept raw rows and apply any cleaning they need. Input rows are not deduplicated.
"""

from pyspark.sql import DataFrame

from riskloom.functions.cleaning import clean_table
from riskloom.functions.expressions import floored_ratio, binary_flag, is_any_of
from riskloom.operators.rollup import (
    Rollup,
    any_where,
    combine_measures,
    count,
    count_distinct,
    count_where,
    sample_stddev,
    maximum,
    mean,
    minimum,
    compute_modes,
    only,
    rate,
    sum_or_zero,
    trend,
)
from riskloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID
from riskloom.sources.tables import Tables

# Trend features compare the last six months of snapshots with all earlier months.
IS_RECENT_MONTH = "months_balance >= -6"

_MONTH_COUNT = count("months_balance")
_DPD_MONTH_COUNT = count_where("sk_dpd > 0")

_ACTIVE_LOAN_COUNT = count_where("credit_active = 'Active'")
_TOTAL_DEBT = sum_or_zero("amt_credit_sum_debt")
_TOTAL_CREDIT = sum_or_zero("amt_credit_sum")
_TOTAL_EXTENSIONS = sum_or_zero("cnt_credit_prolong")

BUREAU_ROLLUP = Rollup(
    APPLICANT_ID,
    {
        "bureau_loan_count": count(),
        "bureau_active_count": _ACTIVE_LOAN_COUNT,
        "bureau_closed_count": count_where("credit_active = 'Closed'"),
        "bureau_bad_debt_count": count_where("credit_active = 'Bad debt'"),
        "bureau_max_overdue": maximum("amt_credit_max_overdue"),
        "bureau_total_debt": _TOTAL_DEBT,
        "bureau_avg_debt": mean("amt_credit_sum_debt"),
        "bureau_total_credit": _TOTAL_CREDIT,
        "bureau_avg_credit_age": mean("days_credit"),
        "bureau_total_prolonged": _TOTAL_EXTENSIONS,
        "bureau_has_mortgage": any_where("credit_type = 'Mortgage'"),
        "bureau_has_microfinance": any_where(
            "credit_type LIKE ANY ('%Microloan%', '%microloan%')"
        ),
        "bureau_credit_type_count": count_distinct("credit_type"),
        "bureau_active_ratio": rate(_ACTIVE_LOAN_COUNT, count()),
        "bureau_utilization_ratio": combine_measures(
            floored_ratio, _TOTAL_DEBT, _TOTAL_CREDIT
        ),
        "bureau_any_prolonged": combine_measures(
            lambda extension_count: binary_flag(f"{extension_count} > 0"),
            _TOTAL_EXTENSIONS,
        ),
        "bureau_recent_inquiry_count": count_where("days_credit <= 365"),
    },
)

# Monthly bureau status codes: 0 is current, 1-5 are increasing delinquency levels, and letter
# codes have no numeric level.
PAST_DUE_STATUSES = ("1", "2", "3", "4", "5")
_STATUS_LEVEL = only(
    "length(status) = 1 AND status BETWEEN '0' AND '9'", "try_cast(status AS INT)"
)

BUREAU_LOAN_HISTORY_ROLLUP = Rollup(
    BUREAU_LOAN_ID,
    {
        "bb_months_count": _MONTH_COUNT,
        "bb_dpd_count": count_where(is_any_of("status", PAST_DUE_STATUSES)),
        "bb_worst_status": maximum(_STATUS_LEVEL),
        "bb_good_months": count_where("status = '0'"),
    },
)

BUREAU_BALANCE_ROLLUP = Rollup(
    APPLICANT_ID,
    {
        "bureau_bal_total_months": sum_or_zero("bb_months_count"),
        "bureau_bal_total_dpd": sum_or_zero("bb_dpd_count"),
        "bureau_bal_avg_dpd_per_loan": mean("bb_dpd_count"),
        "bureau_bal_worst_ever_status": maximum("bb_worst_status"),
        "bureau_bal_total_good_months": sum_or_zero("bb_good_months"),
        "bureau_bal_dpd_rate": rate(
            sum_or_zero("bb_dpd_count"), sum_or_zero("bb_months_count")
        ),
    },
)

# Both spellings occur in branch data.
CANCELLED_STATUSES = ("Cancelled", "Canceled")
_IS_APPROVED = "name_contract_status = 'Approved'"

_PREVIOUS_VOLUME_AGGS = {
    "prev_app_count": count(),
    "prev_approved_count": count_where(_IS_APPROVED),
    "prev_refused_count": count_where("name_contract_status = 'Refused'"),
    "prev_canceled_count": count_where(
        is_any_of("name_contract_status", CANCELLED_STATUSES)
    ),
    "prev_most_recent_decision": minimum("days_decision"),
    "prev_avg_decision_days": mean("days_decision"),
    "prev_avg_credit": mean("amt_credit"),
    "prev_max_credit": maximum("amt_credit"),
    "prev_avg_annuity": mean("amt_annuity"),
    "prev_avg_down_payment": mean("amt_down_payment"),
    "prev_is_returning_customer": any_where("name_client_type = 'Returning customer'"),
}
_PREVIOUS_MODE_COLUMNS = {
    "prev_most_common_reject_reason": "code_reject_reason",
    "prev_most_common_yield_group": "name_yield_group",
}
_PREVIOUS_OUTCOME_AGGS = {
    "prev_approval_rate": rate(count_where(_IS_APPROVED), count()),
    "days_since_last_approval": minimum(only(_IS_APPROVED, "days_decision")),
    "days_since_last_application": minimum("days_decision"),
}
PREVIOUS_APPLICATIONS_ROLLUP = Rollup(
    APPLICANT_ID, _PREVIOUS_VOLUME_AGGS | _PREVIOUS_OUTCOME_AGGS
)

_PAYMENT_SHORTFALL = "(amt_instalment - amt_payment)"
_DAYS_LATE = "(CAST(days_entry_payment AS BIGINT) - days_instalment)"
_UNDERPAYMENT_COUNT = count_where(f"{_PAYMENT_SHORTFALL} > 0")
_LATE_PAYMENT_COUNT = count_where(f"{_DAYS_LATE} > 0")

INSTALLMENTS_ROLLUP = Rollup(
    APPLICANT_ID,
    {
        "inst_total_count": count(),
        "inst_avg_payment_diff": mean(_PAYMENT_SHORTFALL),
        "inst_max_payment_diff": maximum(_PAYMENT_SHORTFALL),
        "inst_underpay_count": _UNDERPAYMENT_COUNT,
        "inst_avg_days_late": mean(_DAYS_LATE),
        "inst_max_days_late": combine_measures(
            "try_cast({} AS INT)".format, maximum(_DAYS_LATE)
        ),
        "inst_late_count": _LATE_PAYMENT_COUNT,
        "inst_std_days_late": sample_stddev(_DAYS_LATE),
        "inst_std_payment_diff": sample_stddev(_PAYMENT_SHORTFALL),
        "inst_underpay_rate": rate(_UNDERPAYMENT_COUNT, count()),
        "inst_late_rate": rate(_LATE_PAYMENT_COUNT, count()),
    },
)

POS_CASH_ROLLUP = Rollup(
    APPLICANT_ID,
    {
        "pos_months_count": _MONTH_COUNT,
        "pos_avg_dpd": mean("sk_dpd"),
        "pos_max_dpd": maximum("sk_dpd"),
        "pos_avg_dpd_def": mean("sk_dpd_def"),
        "pos_max_dpd_def": maximum("sk_dpd_def"),
        "pos_dpd_month_count": _DPD_MONTH_COUNT,
        "pos_completed_count": count_where("name_contract_status = 'Completed'"),
        "pos_active_count": count_where("name_contract_status = 'Active'"),
        "pos_demand_count": count_where("name_contract_status = 'Demand'"),
        "pos_dpd_rate": rate(_DPD_MONTH_COUNT, _MONTH_COUNT),
        "pos_dpd_trend": trend("sk_dpd", IS_RECENT_MONTH),
    },
)

_UTILIZATION = floored_ratio("amt_balance", "amt_credit_limit_actual")
_ABOVE_MIN_PAYMENT_COUNT = count_where("amt_payment_current > amt_inst_min_regularity")

CREDIT_CARDS_ROLLUP = Rollup(
    APPLICANT_ID,
    {
        "cc_months_count": _MONTH_COUNT,
        "cc_avg_utilization": mean(_UTILIZATION),
        "cc_max_utilization": maximum(_UTILIZATION),
        "cc_avg_balance": mean("amt_balance"),
        "cc_max_balance": maximum("amt_balance"),
        "cc_avg_atm_drawings": mean("amt_drawings_atm_current"),
        "cc_total_atm_drawings": sum_or_zero("amt_drawings_atm_current"),
        "cc_any_atm_drawings": any_where("amt_drawings_atm_current > 0"),
        "cc_above_minimum_rate": rate(_ABOVE_MIN_PAYMENT_COUNT, count()),
        "cc_avg_dpd": mean("sk_dpd"),
        "cc_max_dpd": maximum("sk_dpd"),
        "cc_dpd_month_count": _DPD_MONTH_COUNT,
        "cc_active_month_count": count_where("amt_balance > 0"),
        "cc_dpd_rate": rate(_DPD_MONTH_COUNT, _MONTH_COUNT),
        "cc_dpd_trend": trend("sk_dpd", IS_RECENT_MONTH),
        "cc_utilization_trend": trend(_UTILIZATION, IS_RECENT_MONTH),
    },
)


def bureau_features(loans_df: DataFrame) -> DataFrame:
    """Aggregate the count, amount, age and status of each applicant's loans at other lenders."""
    return BUREAU_ROLLUP.apply(clean_table(loans_df))


def build_bureau_loan_history(statuses_df: DataFrame) -> DataFrame:
    """Aggregate months reported, months past due and worst status per bureau loan."""
    return BUREAU_LOAN_HISTORY_ROLLUP.apply(statuses_df)


def build_bureau_balance_features(
    loan_history_df: DataFrame, loans_df: DataFrame
) -> DataFrame:
    """Aggregate ``build_bureau_loan_history`` output into external delinquency per applicant.

    Monthly rows are pre-aggregated per loan, so the join key is unique on both sides.
    """
    loan_applicants_df = loans_df.select(BUREAU_LOAN_ID, APPLICANT_ID)
    return BUREAU_BALANCE_ROLLUP.apply(
        loan_history_df.join(loan_applicants_df, BUREAU_LOAN_ID)
    )


def build_previous_application_features(applications_df: DataFrame) -> DataFrame:
    """Aggregate outcomes, recency and amounts of previous applications to this lender."""
    cleaned_df = clean_table(applications_df)
    return (
        PREVIOUS_APPLICATIONS_ROLLUP.apply(cleaned_df)
        .join(
            compute_modes(cleaned_df, APPLICANT_ID, _PREVIOUS_MODE_COLUMNS),
            APPLICANT_ID,
            "left",
        )
        .selectExpr(
            APPLICANT_ID,
            *_PREVIOUS_VOLUME_AGGS,
            *_PREVIOUS_MODE_COLUMNS,
            *_PREVIOUS_OUTCOME_AGGS,
        )
    )


def build_installment_features(payments_df: DataFrame) -> DataFrame:
    """Aggregate installment payment delays, underpayments and their variability per applicant."""
    return INSTALLMENTS_ROLLUP.apply(clean_table(payments_df, absolute_days=False))


def build_pos_cash_features(snapshots_df: DataFrame) -> DataFrame:
    """Aggregate delinquency and its trend on point-of-sale and cash loans per applicant."""
    return POS_CASH_ROLLUP.apply(clean_table(snapshots_df))


def build_credit_card_features(snapshots_df: DataFrame) -> DataFrame:
    """Aggregate card utilization, ATM withdrawals, repayments and delinquency per applicant."""
    return CREDIT_CARDS_ROLLUP.apply(clean_table(snapshots_df))


def build_history_features(sources: Tables) -> Tables:
    """Return per-applicant features for each history table, keyed by table name."""
    loan_history_df = build_bureau_loan_history(sources["bureau_balance"])
    return {
        "bureau": bureau_features(sources["bureau"]),
        "bureau_balance": build_bureau_balance_features(
            loan_history_df, sources["bureau"]
        ),
        "previous_application": build_previous_application_features(
            sources["previous_application"]
        ),
        "installments_payments": build_installment_features(
            sources["installments_payments"]
        ),
        "pos_cash_balance": build_pos_cash_features(sources["pos_cash_balance"]),
        "credit_card_balance": build_credit_card_features(
            sources["credit_card_balance"]
        ),
    }
