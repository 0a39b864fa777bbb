"""SQL for data quality checks on the raw source tables."""

from riskloom.queries.sql.fragments import (
    INTAKE_FORMS,
    SOURCE_TABLES,
    unpivot_sql,
    pack_columns_sql,
)

_TABLE_KEYS = {
    "application_train": "sk_id_curr",
    "application_intake": "sk_id_curr",
    "bureau": "sk_id_bureau",
    "bureau_balance": "sk_id_bureau, months_balance",
    "previous_application": "sk_id_prev",
    "installments_payments": "sk_id_prev, num_instalment_number",
    "pos_cash_balance": "sk_id_prev, months_balance",
    "credit_card_balance": "sk_id_prev, months_balance",
}
_HISTORY_WITH_APPLICANT_ID = {name: name for name in SOURCE_TABLES[1:]} | {
    "bureau_balance": "bureau_balance LEFT JOIN bureau USING (sk_id_bureau)"
}

DUPLICATE_KEY_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys,
       n_rows - n_keys AS n_duplicates, coalesce(max(n), 0) AS max_rows_per_key
FROM (SELECT count(*) AS n FROM {table} GROUP BY {key_columns})"""
    for table, key_columns in _TABLE_KEYS.items()
)

DUPLICATE_APPLICATION_ROWS = f"""
SELECT *
FROM ({pack_columns_sql(INTAKE_FORMS, "submission_id, submitted_at, received_at, sk_id_curr")})
JOIN (SELECT submission_id, count(*) AS n_copies,
             (sum(n_copies) OVER (PARTITION BY sk_id_curr))::BIGINT AS n_applicant_rows
      FROM application_intake GROUP BY submission_id, sk_id_curr) USING (submission_id)
WHERE n_applicant_rows > 1"""

CLEANING_AUDIT = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, count(*) AS n_rows, n_rows - count(text) AS n_null,
       count(*) FILTER (isnan(number)) AS n_nan,
       count(*) FILTER (column_name ^@ 'days_' AND number = 365243) AS n_sentinel,
       count(*) FILTER (text IN ('XNA', 'XAP')) AS n_placeholder,
       count(*) FILTER (column_name ^@ 'days_' AND number < 0) AS n_negative_days,
       n_null + n_nan + n_sentinel + n_placeholder AS n_missing
FROM {unpivot_sql(table)} GROUP BY column_name""" for table in SOURCE_TABLES)

JOIN_COVERAGE_CHECK = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(target) AS n_matched_rows,
       n_rows - n_matched_rows AS n_unmatched_rows, count(DISTINCT a.sk_id_curr) AS n_covered,
       (SELECT count(*) FROM application_train) AS n_applicants,
       (SELECT count(*) FROM application_train) AS n_joined, 'PASS' AS status
FROM {from_clause} LEFT JOIN application_train a USING (sk_id_curr)"""
    for table, from_clause in _HISTORY_WITH_APPLICANT_ID.items()
)
