"""SQL for encoding and imputation. Steps that depend on a pseudo-random split have no SQL query."""

from riskloom.queries.sql.application_profile import TEXT_COLUMNS
from riskloom.queries.sql.features import JOINED
from riskloom.queries.sql.fragments import APPLICATIONS, INTAKE_FORMS, unpivot_sql

_TRAIN_AND_INTAKE = f"""(
SELECT 'train' AS origin, sk_id_curr AS row_id, * EXCLUDE (sk_id_curr, target) FROM {APPLICATIONS}
UNION ALL
SELECT 'intake', * EXCLUDE (submitted_at, received_at, sk_id_curr) FROM {INTAKE_FORMS})"""
_UNPIVOTED = f"(SELECT * FROM {unpivot_sql(_TRAIN_AND_INTAKE, 'origin, row_id')} WHERE column_no > 2)"

ORDINAL_ENCODING = f"""
WITH cell AS MATERIALIZED (
    SELECT origin, row_id, column_name, coalesce(text, 'nan') AS category
    FROM {_UNPIVOTED} WHERE is_text AND column_name != 'organization_type'),
known AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category)::INT - 1 AS code
    FROM (SELECT DISTINCT column_name, category FROM cell WHERE origin = 'train'))
SELECT origin, row_id, {", ".join(
    f"max(code) FILTER (column_name = '{name}') AS {name}"
    for name in TEXT_COLUMNS
    if name != "organization_type"
)}, (count(*) - count(code))::INT AS n_unseen
FROM cell LEFT JOIN known USING (column_name, category) GROUP BY origin, row_id"""

UNSEEN_CATEGORIES = f"""
SELECT column_name, coalesce(text, 'nan') AS category, count(*) AS n_rows
FROM {_UNPIVOTED} WHERE is_text GROUP BY ALL HAVING bool_and(origin = 'intake')"""

TARGET_ENCODING = f"""
SELECT submission_id, form.organization_type, coalesce(n, 0) AS n_train,
       coalesce(p + (q - p) * n * p * (1 - p) / nullif(n * p * (1 - p) + q * (1 - q), 0), p)
           AS encoded
FROM (SELECT *, (SELECT avg(target) FROM application_train) AS p FROM {INTAKE_FORMS}) form
LEFT JOIN (SELECT organization_type, count(*) AS n, avg(target) AS q
           FROM {APPLICATIONS} GROUP BY organization_type) known
  ON form.organization_type IS NOT DISTINCT FROM known.organization_type"""

MEDIAN_IMPUTATION = f"""
SELECT origin, row_id, list(coalesce(number, middle, 0) ORDER BY column_no) AS numeric_values
FROM (SELECT *, median(number) FILTER (origin = 'train') OVER (PARTITION BY column_no) AS middle
      FROM {_UNPIVOTED} WHERE NOT is_text)
GROUP BY origin, row_id"""

_NON_NULLABLE_PATTERN = "^has_|_any_(dpd|late)$|^systemic_|^total_credit_sources$"
_COUNT_OR_RATE_PATTERN = "_(count|rate)$|^bureau_total_prolonged$|^bureau_bal_total_"
_AMOUNT_PATTERN = "_(overdue|debt|credit|annuity|down_payment|payment_diff|balance|(avg|total)_atm.*)$"

ROLE_BASED_IMPUTATION = f"""
WITH joined AS MATERIALIZED {JOINED},
cell AS (SELECT *, median(number) OVER (PARTITION BY column_no) AS middle,
                CASE WHEN regexp_matches(column_name, '{_COUNT_OR_RATE_PATTERN}') THEN 'count'
                     WHEN regexp_matches(column_name, '{_AMOUNT_PATTERN}') THEN 'amount' END AS role
         FROM {unpivot_sql("joined", "sk_id_curr")}
         WHERE column_no > 122 AND NOT is_text
           AND NOT regexp_matches(column_name, '{_NON_NULLABLE_PATTERN}'))
SELECT filled.*,
       coalesce(prev_most_common_reject_reason, 'none') AS prev_most_common_reject_reason,
       coalesce(prev_most_common_yield_group, 'none') AS prev_most_common_yield_group,
       COLUMNS('{_NON_NULLABLE_PATTERN}')
FROM (SELECT sk_id_curr,
             list(coalesce(number, 0) ORDER BY column_no) FILTER (role = 'count')
                 AS count_rate_values,
             list(coalesce(number, middle, 0) ORDER BY column_no) FILTER (role = 'amount')
                 AS amount_values,
             list(coalesce(number, 0) ORDER BY column_no) FILTER (role IS NULL) AS other_values
      FROM cell GROUP BY sk_id_curr) filled
JOIN joined USING (sk_id_curr)"""
