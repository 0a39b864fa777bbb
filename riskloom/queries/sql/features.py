"""SQL for cleaned applications, credit history aggregations and the joined feature table."""

from riskloom.queries.sql.fragments import (
    APPLICATIONS,
    pack_columns_sql,
    nullify_placeholders_sql,
)

CLEAN_APPLICATIONS = pack_columns_sql(APPLICATIONS, "sk_id_curr, target")

ENGINEERED_APPLICATION_FEATURES = f"""
SELECT sk_id_curr,
       amt_credit / if(amt_income_total = 0, 1e-9, amt_income_total) AS credit_income_ratio,
       amt_annuity / if(amt_income_total = 0, 1e-9, amt_income_total) AS annuity_income_ratio,
       amt_credit / if(amt_goods_price = 0, 1e-9, amt_goods_price) AS credit_goods_ratio,
       days_birth / 365 AS age_years,
       days_employed / 365 AS employed_years,
       days_employed / if(days_birth = 0, 1e-9, days_birth) AS employment_ratio,
       list_avg([ext_source_1, ext_source_2, ext_source_3]) AS ext_source_mean,
       list_min([ext_source_1, ext_source_2, ext_source_3]) AS ext_source_min
FROM {APPLICATIONS}"""


def bureau_rollup_sql(loans_table: str) -> str:
    """Return a query that aggregates a table of bureau loans into per-applicant features."""
    return f"""
SELECT sk_id_curr,
       count(*) AS bureau_loan_count,
       count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
       count(*) FILTER (credit_active = 'Closed') AS bureau_closed_count,
       count(*) FILTER (credit_active = 'Bad debt') AS bureau_bad_debt_count,
       max(amt_credit_max_overdue) AS bureau_max_overdue,
       coalesce(sum(amt_credit_sum_debt), 0) AS bureau_total_debt,
       avg(amt_credit_sum_debt) AS bureau_avg_debt,
       coalesce(sum(amt_credit_sum), 0) AS bureau_total_credit,
       avg(age) AS bureau_avg_credit_age,
       coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS bureau_total_prolonged,
       (count(*) FILTER (credit_type = 'Mortgage') > 0)::INT AS bureau_has_mortgage,
       (count(*) FILTER (regexp_matches(credit_type, '[Mm]icroloan')) > 0)::INT
           AS bureau_has_microfinance,
       count(DISTINCT credit_type) AS bureau_credit_type_count,
       bureau_active_count / bureau_loan_count AS bureau_active_ratio,
       bureau_total_debt / greatest(bureau_total_credit, 1e-6) AS bureau_utilization_ratio,
       (bureau_total_prolonged > 0)::INT AS bureau_any_prolonged,
       count(*) FILTER (age <= 365) AS bureau_recent_inquiry_count
FROM (SELECT *, abs(nullif(days_credit, 365243)) AS age FROM {nullify_placeholders_sql(loans_table)})
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""


BUREAU_FEATURES = bureau_rollup_sql("bureau")

BUREAU_LOAN_HISTORY = """
SELECT sk_id_bureau,
       count(months_balance) AS bb_months_count,
       count(*) FILTER (regexp_full_match(status, '[1-5]')) AS bb_dpd_count,
       (max(status) FILTER (regexp_full_match(status, '[0-9]')))::INT AS bb_worst_status,
       count(*) FILTER (status = '0') AS bb_good_months
FROM bureau_balance GROUP BY sk_id_bureau"""

BUREAU_BALANCE_FEATURES = """
SELECT sk_id_curr,
       count(months_balance) AS bureau_bal_total_months,
       count(*) FILTER (regexp_full_match(status, '[1-5]')) AS bureau_bal_total_dpd,
       bureau_bal_total_dpd / count(DISTINCT sk_id_bureau) AS bureau_bal_avg_dpd_per_loan,
       (max(status) FILTER (regexp_full_match(status, '[0-9]')))::INT
           AS bureau_bal_worst_ever_status,
       count(*) FILTER (status = '0') AS bureau_bal_total_good_months,
       bureau_bal_total_dpd / greatest(bureau_bal_total_months, 1) AS bureau_bal_dpd_rate
FROM bureau_balance JOIN bureau USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

PREVIOUS_APPLICATION_FEATURES = f"""
WITH earlier AS (SELECT *, abs(nullif(days_decision, 365243)) AS age
                 FROM {nullify_placeholders_sql("previous_application")} WHERE sk_id_curr IS NOT NULL)
SELECT sk_id_curr,
       count(*) AS prev_app_count,
       count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
       count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
       count(*) FILTER (name_contract_status IN ('Cancelled', 'Canceled')) AS prev_canceled_count,
       min(age) AS prev_most_recent_decision,
       avg(age) AS prev_avg_decision_days,
       avg(amt_credit) AS prev_avg_credit,
       max(amt_credit) AS prev_max_credit,
       avg(amt_annuity) AS prev_avg_annuity,
       avg(amt_down_payment) AS prev_avg_down_payment,
       (count(*) FILTER (name_client_type = 'Returning customer') > 0)::INT
           AS prev_is_returning_customer,
       first(code_reject_reason ORDER BY n_reason DESC, code_reject_reason)
           AS prev_most_common_reject_reason,
       first(name_yield_group ORDER BY n_group DESC, name_yield_group)
           AS prev_most_common_yield_group,
       prev_approved_count / prev_app_count AS prev_approval_rate,
       min(age) FILTER (name_contract_status = 'Approved') AS days_since_last_approval,
       min(age) AS days_since_last_application
FROM (SELECT *,
             count(code_reject_reason) OVER (PARTITION BY sk_id_curr, code_reject_reason) n_reason,
             count(name_yield_group) OVER (PARTITION BY sk_id_curr, name_yield_group) n_group
      FROM earlier)
GROUP BY sk_id_curr"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr,
       count(*) AS inst_total_count,
       avg(short) AS inst_avg_payment_diff,
       max(short) AS inst_max_payment_diff,
       count(*) FILTER (short > 0) AS inst_underpay_count,
       avg(late) AS inst_avg_days_late,
       max(late) AS inst_max_days_late,
       count(*) FILTER (late > 0) AS inst_late_count,
       stddev_samp(late) AS inst_std_days_late,
       stddev_samp(short) AS inst_std_payment_diff,
       inst_underpay_count / count(*) AS inst_underpay_rate,
       inst_late_count / count(*) AS inst_late_rate
FROM (SELECT sk_id_curr, amt_instalment - amt_payment AS short,
             nullif(days_entry_payment, 365243) - nullif(days_instalment, 365243) AS late
      FROM {nullify_placeholders_sql("installments_payments")})
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

POS_CASH_FEATURES = """
SELECT sk_id_curr,
       count(months_balance) AS pos_months_count,
       avg(sk_dpd) AS pos_avg_dpd,
       max(sk_dpd) AS pos_max_dpd,
       avg(sk_dpd_def) AS pos_avg_dpd_def,
       max(sk_dpd_def) AS pos_max_dpd_def,
       count(*) FILTER (sk_dpd > 0) AS pos_dpd_month_count,
       count(*) FILTER (name_contract_status = 'Completed') AS pos_completed_count,
       count(*) FILTER (name_contract_status = 'Active') AS pos_active_count,
       count(*) FILTER (name_contract_status = 'Demand') AS pos_demand_count,
       pos_dpd_month_count / greatest(pos_months_count, 1) AS pos_dpd_rate,
       avg(sk_dpd) FILTER (months_balance >= -6) - avg(sk_dpd) FILTER (months_balance < -6)
           AS pos_dpd_trend
FROM pos_cash_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

CREDIT_CARD_FEATURES = f"""
SELECT sk_id_curr,
       count(months_balance) AS cc_months_count,
       avg(used) AS cc_avg_utilization,
       max(used) AS cc_max_utilization,
       avg(amt_balance) AS cc_avg_balance,
       max(amt_balance) AS cc_max_balance,
       avg(amt_drawings_atm_current) AS cc_avg_atm_drawings,
       coalesce(sum(amt_drawings_atm_current), 0) AS cc_total_atm_drawings,
       (count(*) FILTER (amt_drawings_atm_current > 0) > 0)::INT AS cc_any_atm_drawings,
       count(*) FILTER (amt_payment_current > amt_inst_min_regularity) / count(*)
           AS cc_above_minimum_rate,
       avg(sk_dpd) AS cc_avg_dpd,
       max(sk_dpd) AS cc_max_dpd,
       count(*) FILTER (sk_dpd > 0) AS cc_dpd_month_count,
       count(*) FILTER (amt_balance > 0) AS cc_active_month_count,
       cc_dpd_month_count / greatest(cc_months_count, 1) AS cc_dpd_rate,
       avg(sk_dpd) FILTER (months_balance >= -6) - avg(sk_dpd) FILTER (months_balance < -6)
           AS cc_dpd_trend,
       avg(used) FILTER (months_balance >= -6) - avg(used) FILTER (months_balance < -6)
           AS cc_utilization_trend
FROM (SELECT *, CASE WHEN amt_credit_limit_actual IS NOT NULL
                     THEN amt_balance / greatest(amt_credit_limit_actual, 1e-6) END AS used
      FROM {nullify_placeholders_sql("credit_card_balance")})
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""


def join_history_sql(applications_table: str) -> str:
    """Return a subquery that left-joins history features to cleaned applications or intake forms.

    Also adds the history flags and cross-table features.
    """
    return f"""(
SELECT *,
       coalesce(bureau_bal_total_dpd > 0, false)::INT AS bureau_bal_any_dpd,
       coalesce(pos_dpd_month_count > 0, false)::INT AS pos_any_dpd,
       coalesce(cc_dpd_month_count > 0, false)::INT AS cc_any_dpd,
       coalesce(inst_late_count > 0, false)::INT AS inst_any_late,
       bureau_bal_any_dpd + pos_any_dpd + cc_any_dpd + inst_any_late AS systemic_delinquency_score,
       list_avg([pos_dpd_rate, cc_dpd_rate, inst_late_rate]) AS internal_dpd_composite,
       internal_dpd_composite - bureau_bal_dpd_rate AS internal_vs_external_dpd_diff,
       CASE WHEN prev_avg_credit IS NOT NULL THEN amt_credit / greatest(prev_avg_credit, 1e-6) END
           AS credit_request_ratio,
       CASE WHEN prev_avg_annuity IS NOT NULL THEN amt_annuity / greatest(prev_avg_annuity, 1e-6)
           END AS annuity_request_ratio,
       has_bureau_record + has_bureau_balance + has_prev_application + has_installments
           + has_pos_cash + has_credit_card AS total_credit_sources
FROM (SELECT *,
             (b.sk_id_curr IS NOT NULL)::INT AS has_bureau_record,
             (bb.sk_id_curr IS NOT NULL)::INT AS has_bureau_balance,
             (p.sk_id_curr IS NOT NULL)::INT AS has_prev_application,
             (i.sk_id_curr IS NOT NULL)::INT AS has_installments,
             (pos.sk_id_curr IS NOT NULL)::INT AS has_pos_cash,
             (cc.sk_id_curr IS NOT NULL)::INT AS has_credit_card
      FROM {applications_table} form
      LEFT JOIN ({BUREAU_FEATURES}) b USING (sk_id_curr)
      LEFT JOIN ({BUREAU_BALANCE_FEATURES}) bb USING (sk_id_curr)
      LEFT JOIN ({PREVIOUS_APPLICATION_FEATURES}) p USING (sk_id_curr)
      LEFT JOIN ({INSTALLMENT_FEATURES}) i USING (sk_id_curr)
      LEFT JOIN ({POS_CASH_FEATURES}) pos USING (sk_id_curr)
      LEFT JOIN ({CREDIT_CARD_FEATURES}) cc USING (sk_id_curr)))"""


JOINED = join_history_sql(APPLICATIONS)

APPLICANT_FEATURE_TABLE = pack_columns_sql(JOINED, "sk_id_curr, target")

HISTORY_FLAGS = f"""
SELECT sk_id_curr, COLUMNS('^has_'), 6 - total_credit_sources AS no_history_count FROM {JOINED}"""

CROSS_TABLE_FEATURES = f"""
SELECT sk_id_curr, bureau_bal_any_dpd, pos_any_dpd, cc_any_dpd, inst_any_late,
       systemic_delinquency_score, internal_dpd_composite, internal_vs_external_dpd_diff,
       credit_request_ratio, annuity_request_ratio, total_credit_sources
FROM {JOINED}"""

_DROPPED_COLUMNS_PATTERN = "|".join("""
    (commonarea|nonlivingapartments|livingapartments|floorsmin|years_build)_(avg|mode|medi)
    (apartments|livingarea)_(avg|mode|medi)
    (floorsmax|entrances|elevators|basementarea|nonlivingarea)_(mode|medi)
    (years_beginexpluatation|landarea)_(avg|mode) (fondkapremont|totalarea)_mode
    own_car_age amt_credit region_rating_client cnt_fam_members live_region_not_work_region
    (obs|def)_60_cnt_social_circle internal_.* .*_request_ratio days_since_last_application
    has_pos_cash bureau_(loan_count|total_prolonged|utilization_ratio)
    inst_(std_days_late|underpay_count|max_days_late)
    pos_(months_count|avg_dpd|max_dpd|avg_dpd_def)
    cc_(avg_dpd|dpd_rate|avg_utilization|max_utilization|max_balance)
    """.split())

CURATED_FEATURE_TABLE = pack_columns_sql(
    f"(SELECT COLUMNS(lambda name: NOT regexp_full_match(name, '{_DROPPED_COLUMNS_PATTERN}')) FROM {JOINED})",
    "sk_id_curr, target",
)
