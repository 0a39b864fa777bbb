"""Reference SQL for the profiling queries on the labelled application table."""

from riskloom.queries.sql.features import ENGINEERED_APPLICATION_FEATURES
from riskloom.queries.sql.fragments import (
    APPLICATIONS,
    compare_with_components_sql,
    unpivot_sql,
    correlation_matrix_sql,
    unpivot_numeric_sql,
    redundant_columns_sql,
    pearson_sql,
    rank,
    redundant_pairs_sql,
    class_separation_sql,
    target_correlations_sql,
)

_UNPIVOTED = unpivot_sql(APPLICATIONS, "sk_id_curr, target")
_ENGINEERED = f"""(
SELECT * FROM {APPLICATIONS} JOIN ({ENGINEERED_APPLICATION_FEATURES}) USING (sk_id_curr))"""

TEXT_COLUMNS = """
    name_contract_type code_gender flag_own_car flag_own_realty name_type_suite name_income_type
    name_education_type name_family_status name_housing_type occupation_type
    weekday_appr_process_start organization_type fondkapremont_mode housetype_mode
    wallsmaterial_mode emergencystate_mode
""".split()

NULL_PROFILE = f"""
SELECT column_name, null_count, null_pct,
       CASE WHEN hundredths > 6000 THEN '>60% DROP' WHEN hundredths = 0 THEN '0% clean'
            ELSE '1-60% impute' END AS advice,
       CASE WHEN hundredths = 0 THEN 'none' WHEN hundredths <= 2000 THEN 'to_20'
            WHEN hundredths <= 6000 THEN 'to_60' ELSE 'over_60' END AS null_bucket,
       (count(*) OVER (PARTITION BY null_bucket))::INT AS n_in_bucket
FROM (SELECT column_name, count(*) - count(text) AS null_count,
             100 * null_count / count(*) AS null_pct,
             round_even(10000 * null_count / count(*), 0) AS hundredths
      FROM {_UNPIVOTED} GROUP BY column_name)"""

NUMERIC_EXTREMES = f"""
SELECT column_name, min(number) AS min_value, max(number) AS max_value,
       CASE WHEN contains(column_name, 'amt_') AND min_value < 0 THEN 'neg amount'
            WHEN column_name = 'days_birth' AND (min_value / 365 < 15 OR min_value / 365 > 80)
            THEN 'age' END AS warning
FROM {_UNPIVOTED} WHERE NOT is_text GROUP BY column_name"""

CATEGORY_CARDINALITY = f"""
SELECT column_name, count(DISTINCT text) AS n_unique, n_unique > 20 AS high_cardinality
FROM {_UNPIVOTED} WHERE is_text GROUP BY column_name"""

CATEGORY_VALUE_COUNTS = f"""
SELECT column_name, text AS category, count(*) AS n_rows,
       n_rows / (SELECT count(*) FROM application_train) AS share,
       coalesce(strlen(text) = length(text)
                AND regexp_full_match(lower(trim(text, ' ')), 'unknown|not specified|[0-9]+'),
                false) AS looks_placeholder
FROM {_UNPIVOTED} WHERE is_text GROUP BY column_name, text"""

RARE_CATEGORIES_TO_OTHER = f"""
SELECT sk_id_curr, {", ".join(
    f"if(count({name}) OVER (PARTITION BY {name}) BETWEEN 1 AND 99, 'Other', {name}) AS {name}"
    for name in TEXT_COLUMNS
)}
FROM {APPLICATIONS}"""

CATEGORY_DEFAULT_RATES = f"""
SELECT column_name, text AS category, count(*) AS n_rows, avg(target) AS default_rate,
       CASE WHEN round_even(10000 * sum(target) / n_rows, 0) > 1200 THEN 'HIGH'
            WHEN round_even(10000 * sum(target) / n_rows, 0) < 400 THEN 'LOW' END AS anomaly,
       n_rows < 100 AS rare
FROM {_UNPIVOTED} WHERE is_text GROUP BY column_name, text"""

CATEGORY_SPREAD_TOP5 = f"""
SELECT *, {rank("spread", "column_name")} AS spread_rank
FROM (SELECT column_name, min(default_rate) AS min_rate, max(default_rate) AS max_rate,
             max_rate - min_rate AS spread
      FROM ({CATEGORY_DEFAULT_RATES}) GROUP BY column_name)
QUALIFY spread_rank <= 5"""

TARGET_BALANCE = """
SELECT target, n_rows, coalesce(100 * n_rows / nullif(total, 0), 0) AS pct,
       coalesce(defaulted / nullif(total, 0), 0) AS positive_rate,
       coalesce((total - defaulted) / nullif(defaulted, 0), 1) AS scale_pos_weight
FROM (SELECT target, count(sk_id_curr) AS n_rows, sum(n_rows) OVER () AS total,
             sum(n_rows * target) OVER () AS defaulted
      FROM (VALUES (0), (1)) classes(target) LEFT JOIN application_train USING (target)
      GROUP BY target)"""

CLASS_SEPARATION = class_separation_sql(APPLICATIONS)

SKEWED_FEATURES = f"""
SELECT column_name AS feature, skewness(number) AS skew, min(number) AS min_value,
       max(number) AS max_value, avg(number) AS mean_value, quantile_cont(number, 0.99) AS p99
FROM {unpivot_numeric_sql(APPLICATIONS)} WHERE column_name != 'target'
GROUP BY column_name HAVING min_value < max_value AND abs(skew) > 2"""

EXTERNAL_SCORE_PROFILE = f"""
SELECT column_name AS score_name, 1 - count(number) / count(*) AS null_rate,
       avg(number) FILTER (target = 0) AS mean_target0,
       avg(number) FILTER (target = 1) AS mean_target1,
       {pearson_sql("number", "ext_source_1")} AS corr_with_1,
       {pearson_sql("number", "ext_source_2")} AS corr_with_2,
       {pearson_sql("number", "ext_source_3")} AS corr_with_3
FROM {unpivot_sql(APPLICATIONS, "target, ext_source_1, ext_source_2, ext_source_3")}
WHERE starts_with(column_name, 'ext_source_') GROUP BY column_name"""

FLAG_SIGNAL = f"""
SELECT *, {rank("abs_diff", "flag_name")} AS signal_rank
FROM (SELECT column_name AS flag_name, avg(target) FILTER (number = 0) AS default_rate_0,
             avg(target) FILTER (number = 1) AS default_rate_1,
             abs(default_rate_1 - default_rate_0) AS abs_diff
      FROM {_UNPIVOTED} WHERE starts_with(column_name, 'flag_') GROUP BY column_name)
WHERE abs_diff IS NOT NULL"""

APPLICATION_TARGET_CORRELATION = f"""
SELECT feature, n_pairs, abs_corr, corr_rank FROM {target_correlations_sql(_ENGINEERED)}"""

_FEATURE_COMPONENTS = """
('credit_income_ratio', ['amt_credit', 'amt_income_total']),
('annuity_income_ratio', ['amt_annuity', 'amt_income_total']),
('credit_goods_ratio', ['amt_credit', 'amt_goods_price']),
('age_years', ['days_birth']),
('employed_years', ['days_employed']),
('employment_ratio', ['days_employed', 'days_birth']),
('ext_source_mean', ['ext_source_1', 'ext_source_2', 'ext_source_3']),
('ext_source_min', ['ext_source_1', 'ext_source_2', 'ext_source_3'])"""

ENGINEERED_VS_COMPONENTS = f"""
SELECT *, coalesce(round(abs_corr, 9) > round(best_component_corr, 9), false) AS outperforms
FROM {compare_with_components_sql(_ENGINEERED, _FEATURE_COMPONENTS)}"""

APPLICATION_CORRELATION_MATRIX = correlation_matrix_sql(_ENGINEERED)

APPLICATION_REDUNDANT_PAIRS = redundant_pairs_sql(_ENGINEERED)

NAMED_GROUP_CORRELATIONS = f"""
SELECT group_name, column_1, column_2, correlation,
       coalesce(abs(correlation) > 0.85, false) AS collinear
FROM ({correlation_matrix_sql(APPLICATIONS)})
JOIN (VALUES ('amounts', 'amt_(credit|annuity|goods_price)'), ('documents', 'flag_document_.*'),
             ('external', 'ext_source_.')) family(group_name, pattern)
  ON regexp_full_match(column_1, pattern) AND regexp_full_match(column_2, pattern)"""

APPLICATION_DROP_LIST = f"""
SELECT DISTINCT ON (column_name) column_name, reason, kept_instead
FROM (SELECT 1 AS priority, column_name, 'high_null' AS reason, NULL AS kept_instead
      FROM ({NULL_PROFILE}) WHERE advice = '>60% DROP'
      UNION ALL
      SELECT 2, column_name, 'redundant', kept_instead
      FROM {redundant_columns_sql(APPLICATION_REDUNDANT_PAIRS)}
      UNION ALL
      SELECT 3, 'sk_id_curr', 'identifier', NULL)
ORDER BY priority"""
