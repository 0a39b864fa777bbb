"""SQL for data quality checks, profiling and feature selection on the joined feature table."""

from riskloom.queries.sql.application_profile import APPLICATION_DROP_LIST
from riskloom.queries.sql.features import JOINED
from riskloom.queries.sql.fragments import (
    compare_with_components_sql,
    unpivot_sql,
    correlation_matrix_sql,
    redundant_columns_sql,
    pearson_sql,
    redundant_pairs_sql,
    class_separation_sql,
    target_correlations_sql,
    nullify_placeholders_sql,
)

_UNPIVOTED = unpivot_sql(JOINED, "sk_id_curr, target")
_APPLICATION_COLUMNS = "(SELECT column_name FROM (DESCRIBE application_train))"


def _history_group_sql(name: str) -> str:
    return f"""CASE WHEN {name} ^@ 'bureau_bal' THEN 'bureau_balance'
                    WHEN {name} ^@ 'bureau_' THEN 'bureau'
                    WHEN {name} ^@ 'prev_' THEN 'prev_application'
                    WHEN {name} ^@ 'inst_' THEN 'installments'
                    WHEN {name} ^@ 'pos_' THEN 'pos_cash'
                    WHEN {name} ^@ 'cc_' THEN 'credit_card' END"""


def _source_group_sql(name: str) -> str:
    return f"""coalesce({_history_group_sql(name)},
                        CASE WHEN {name} ^@ 'has_' THEN 'missingness'
                             WHEN {name} IN {_APPLICATION_COLUMNS} THEN 'application_train'
                             ELSE 'cross_table' END)"""


COLUMN_INVENTORY = f"""
SELECT name AS column_name, kind,
       nullif(regexp_extract(name, '^(flag|amt|days|cnt|ext_source)_'), '') AS name_family,
       source_group, (count(*) OVER (PARTITION BY source_group))::INT AS n_in_source,
       pseudo_categorical
FROM (SELECT *, CASE WHEN name ^@ 'has_' THEN 'missingness_flag'
                     WHEN regexp_matches(name, '^days_since_|_request_ratio$')
                     THEN 'prev_application' ELSE {_source_group_sql("name")} END AS source_group
      FROM (SELECT column_name AS name, if(is_text, 'categorical', 'numeric') AS kind,
                   coalesce(bool_and(number IN (0, 1, 2)), false) AS pseudo_categorical
            FROM {_UNPIVOTED} GROUP BY ALL))"""

MISSINGNESS_CONSISTENCY_CHECK = f"""
SELECT flag_name, representative,
       avg((number = 0)::INT) FILTER (column_name = flag_name) AS flag_zero_rate,
       avg((number IS NULL)::INT) FILTER (column_name = representative) AS null_rate,
       abs(flag_zero_rate - null_rate) AS abs_diff,
       CASE WHEN abs_diff <= 0.01 THEN 'PASS' WHEN abs_diff > 0.01 THEN 'FAIL' ELSE 'MISSING' END
           AS status
FROM (VALUES ('has_bureau_record', 'bureau_loan_count'),
             ('has_bureau_balance', 'bureau_bal_total_months'),
             ('has_prev_application', 'prev_app_count'),
             ('has_installments', 'inst_total_count'),
             ('has_pos_cash', 'pos_months_count'),
             ('has_credit_card', 'cc_months_count')) pair(flag_name, representative)
LEFT JOIN {_UNPIVOTED} ON column_name IN (flag_name, representative)
GROUP BY flag_name, representative"""

FEATURE_RANGE_CHECK = f"""
SELECT column_name, low_limit, high_limit, min(number) AS min_value, max(number) AS max_value,
       count(stray) AS n_violations, min(stray) AS min_violation, max(stray) AS max_violation,
       CASE WHEN n_violations > 0 THEN 'FAIL' WHEN count(number) = 0 THEN 'PASS (all null)'
            ELSE 'PASS' END AS status
FROM (SELECT *, CASE WHEN number < low_limit OR number > high_limit THEN number END AS stray
      FROM (SELECT unnest(ruled) AS column_name, low::DOUBLE AS low_limit,
                   high::DOUBLE AS high_limit
            FROM (VALUES (0, 1, ['bureau_active_ratio', 'bureau_bal_dpd_rate', 'inst_late_rate',
                                 'inst_underpay_rate', 'pos_dpd_rate', 'cc_dpd_rate',
                                 'prev_approval_rate']),
                         (0, 1.05, ['bureau_utilization_ratio', 'cc_avg_utilization']),
                         (0, 4, ['systemic_delinquency_score']),
                         (0, 5, ['bureau_bal_worst_ever_status']),
                         (0, NULL, ['pos_max_dpd', 'cc_max_dpd']),
                         (-365, 365, ['inst_max_days_late'])) rule(low, high, ruled))
      LEFT JOIN {_UNPIVOTED} USING (column_name))
GROUP BY column_name, low_limit, high_limit"""

IMPLAUSIBLE_VALUES = f"""
WITH cell AS (SELECT sk_id_curr, column_name, number FROM {_UNPIVOTED}),
ruled AS (
    SELECT sk_id_curr, column_name, 'age' AS rule_name, number / 365 AS observed, 20 AS low,
           70 AS high
    FROM cell WHERE column_name = 'days_birth'
    UNION ALL
    SELECT sk_id_curr, column_name, 'negative_amount', number, 0, NULL
    FROM cell WHERE column_name ^@ 'amt_'
    UNION ALL
    SELECT sk_id_curr, column_name, 'out_of_range', number, low_limit, high_limit
    FROM cell JOIN ({FEATURE_RANGE_CHECK}) USING (column_name))
SELECT * EXCLUDE (low, high), if(observed < low, low, high) AS broken_limit,
       (count(*) OVER (PARTITION BY sk_id_curr))::INT AS n_findings
FROM ruled WHERE observed < low OR observed > high"""

ZERO_DIVISOR_AUDIT = f"""
WITH card AS (
    SELECT sk_id_curr, bool_or(credit < 1e-6) AS card_hit, avg(used) AS mean_used,
           max(used) AS most_used,
           avg(used) FILTER (months_balance >= -6) - avg(used) FILTER (months_balance < -6) AS trend
    FROM (SELECT *, amt_credit_limit_actual AS credit,
                 amt_balance / if(credit >= 1e-6, credit, NULL) AS used
          FROM {nullify_placeholders_sql("credit_card_balance")})
    GROUP BY sk_id_curr),
variant AS (
    SELECT target,
           unnest(['bureau_utilization_ratio', 'credit_request_ratio', 'annuity_request_ratio',
                   'cc_avg_utilization', 'cc_max_utilization', 'cc_utilization_trend']) AS feature,
           unnest([bureau_total_credit < 1e-6, prev_avg_credit < 1e-6, prev_avg_annuity < 1e-6,
                   card_hit, card_hit, card_hit]) AS hit,
           unnest([bureau_utilization_ratio, credit_request_ratio, annuity_request_ratio,
                   cc_avg_utilization, cc_max_utilization, cc_utilization_trend]) AS floored,
           unnest([NULL, NULL, NULL, mean_used, most_used, trend]) AS by_month
    FROM {JOINED} LEFT JOIN card USING (sk_id_curr))
SELECT feature, count(*) FILTER (hit) AS n_affected,
       count(floored) AS n_floored, count(guarded) AS n_guarded,
       min(floored) AS min_floored, min(guarded) AS min_guarded,
       max(floored) AS max_floored, max(guarded) AS max_guarded,
       abs({pearson_sql("floored", "target")}) AS abs_corr_floored,
       abs({pearson_sql("guarded", "target")}) AS abs_corr_guarded
FROM (SELECT *, if(hit, by_month, floored) AS guarded FROM variant) GROUP BY feature"""

HISTORY_FLAG_SIGNAL = f"""
SELECT column_name AS flag_name, avg(target) FILTER (number = 0) AS default_rate_0,
       avg(target) FILTER (number = 1) AS default_rate_1,
       abs(default_rate_1 - default_rate_0) AS abs_diff,
       coalesce(round(abs_diff, 9) > 0.02, false) AS informative,
       avg(1 - number) FILTER (target = 0) AS absent_share_target0,
       avg(1 - number) FILTER (target = 1) AS absent_share_target1
FROM {_UNPIVOTED} WHERE column_name ^@ 'has_' GROUP BY column_name"""

NO_HISTORY_SEGMENTS = f"""
WITH applicant AS MATERIALIZED (SELECT 6 - total_credit_sources AS lacking, target FROM {JOINED})
SELECT lacking AS no_history_count, count(*) AS n_applicants, avg(target) AS default_rate,
       lacking = 6 AS first_time,
       (SELECT {pearson_sql("a.lacking", "a.target")} FROM applicant a) AS target_corr
FROM applicant GROUP BY lacking"""

JOINED_TARGET_RANKING = f"""
SELECT *, CASE WHEN source_group != 'application_train' THEN row_number() OVER (
               PARTITION BY source_group = 'application_train' ORDER BY corr_rank)::INT
          END AS history_rank
FROM (SELECT feature, {_source_group_sql("feature")} AS source_group, abs_corr, corr_rank
      FROM {target_correlations_sql(JOINED)})"""

KEY_FEATURE_RANKS = f"""
SELECT * FROM ({JOINED_TARGET_RANKING})
WHERE feature IN ('inst_late_rate', 'bureau_bal_worst_ever_status', 'systemic_delinquency_score',
                  'internal_vs_external_dpd_diff')"""

HISTORY_SEPARATION_TOP20 = f"""
SELECT feature, mean_target0, mean_target1, norm_diff, place AS separation_rank, history_rank
FROM (SELECT *, row_number() OVER (ORDER BY separation_rank)::INT AS place
      FROM ({class_separation_sql(JOINED)}) JOIN ({JOINED_TARGET_RANKING}) USING (feature)
      WHERE history_rank IS NOT NULL)
WHERE place <= 20"""

_FEATURE_COMPONENTS = """
('systemic_delinquency_score',
 ['bureau_bal_total_dpd', 'pos_dpd_month_count', 'cc_dpd_month_count', 'inst_late_count']),
('internal_vs_external_dpd_diff', ['internal_dpd_composite', 'bureau_bal_dpd_rate']),
('pos_dpd_trend', ['pos_avg_dpd']),
('cc_dpd_trend', ['cc_avg_dpd']),
('cc_utilization_trend', ['cc_avg_utilization']),
('credit_request_ratio', ['amt_credit', 'prev_avg_credit']),
('annuity_request_ratio', ['amt_annuity', 'prev_avg_annuity']),
('inst_std_days_late', ['inst_avg_days_late'])"""

CROSS_FEATURES_VS_COMPONENTS = f"""
SELECT *, if(round(abs_corr, 4) >= round(best_component_corr, 4), 'KEEP', 'DROP candidate')
              AS recommendation
FROM {compare_with_components_sql(JOINED, _FEATURE_COMPONENTS)}"""

JOINED_CORRELATION_MATRIX = correlation_matrix_sql(JOINED)

JOINED_REDUNDANT_PAIRS = f"""
SELECT column_1, column_2, {_source_group_sql("column_1")} AS source_1, {_source_group_sql("column_2")} AS source_2,
       abs_corr, preferred
FROM ({redundant_pairs_sql(JOINED)})"""

WITHIN_SOURCE_REDUNDANCY = f"""
SELECT {_history_group_sql("column_1")} AS source_group, column_1, column_2, abs(correlation) AS abs_corr
FROM ({JOINED_CORRELATION_MATRIX})
WHERE abs_corr > 0.90 AND source_group = {_history_group_sql("column_2")}"""

_DELINQUENCY_FEATURES = """
    bureau_bal_dpd_rate bureau_bal_worst_ever_status inst_late_rate inst_avg_days_late pos_dpd_rate
    pos_max_dpd cc_dpd_rate cc_max_dpd systemic_delinquency_score
""".split()
_SCORES_AND_DELINQUENCY = f"""(
SELECT sk_id_curr, ext_source_1, ext_source_2, ext_source_3,
       list_avg([ext_source_1, ext_source_2, ext_source_3]) AS ext_source_mean,
       {", ".join(_DELINQUENCY_FEATURES)}, target
FROM {JOINED})"""

DELINQUENCY_SIGNAL_OVERLAP = f"""
SELECT if(column_1 ^@ 'ext_', 'external', 'delinquency') AS block, column_1, column_2, correlation,
       coalesce(abs(correlation) > if(block = 'external', 0.70, 0.85), false) AS overlapping
FROM ({correlation_matrix_sql(_SCORES_AND_DELINQUENCY)})
WHERE column_2 != 'target'
  AND (block = 'delinquency' OR regexp_matches(column_2, '^(inst_late|bureau_bal|systemic)'))"""

DELINQUENCY_CORRELATION_GRID = f"""
SELECT column_name AS feature,
       {", ".join(f"{pearson_sql('number', name)} AS {name}" for name in _DELINQUENCY_FEATURES)}
FROM {unpivot_sql(_SCORES_AND_DELINQUENCY, ", ".join(_DELINQUENCY_FEATURES))}
WHERE column_name IN {_DELINQUENCY_FEATURES} GROUP BY column_name"""

REDUNDANCY_CLUSTERS = f"""
WITH RECURSIVE
strength AS MATERIALIZED (SELECT * FROM {target_correlations_sql(JOINED)} WHERE feature != 'target'),
link AS MATERIALIZED (
    SELECT unnest([column_1, column_2]) AS one, unnest([column_2, column_1]) AS other
    FROM ({JOINED_CORRELATION_MATRIX})
    WHERE abs(correlation) > 0.85 AND 'target' NOT IN (column_1, column_2)),
reach(origin, member) AS (
    SELECT feature, feature FROM strength
    UNION
    SELECT origin, other FROM reach JOIN link ON member = one)
SELECT origin AS feature, min(member) AS cluster_name, count(*)::INT AS cluster_size,
       first(member ORDER BY round(abs_corr, 9) DESC NULLS LAST, column_no) AS representative,
       origin = representative AS kept
FROM reach JOIN strength ON member = strength.feature GROUP BY origin"""

JOINED_DROP_LIST = f"""
SELECT DISTINCT ON (column_name) column_name, reason, kept_instead
FROM (SELECT 1 AS priority, feature AS column_name, 'weak_derived' AS reason, NULL AS kept_instead
      FROM ({CROSS_FEATURES_VS_COMPONENTS}) WHERE recommendation != 'KEEP'
      UNION ALL
      SELECT 2, column_name, 'redundant', kept_instead FROM {redundant_columns_sql(redundant_pairs_sql(JOINED))}
      UNION ALL
      SELECT 3, column_name, 'out_of_range', NULL FROM ({FEATURE_RANGE_CHECK})
      WHERE status = 'FAIL')
ORDER BY priority"""

FINAL_FEATURE_SELECTION = f"""
SELECT *, decision IN ('informative_flag', 'unlisted') AS kept
FROM (SELECT name AS column_name,
             CASE WHEN name IN (SELECT flag_name FROM ({HISTORY_FLAG_SIGNAL}) WHERE informative)
                  THEN 'informative_flag'
                  WHEN name IN (SELECT column_name FROM ({APPLICATION_DROP_LIST}))
                  THEN 'application_list'
                  WHEN name IN (SELECT column_name FROM ({JOINED_DROP_LIST})) THEN 'joined_list'
                  WHEN mostly_null THEN 'mostly_null' ELSE 'unlisted' END AS decision
      FROM (SELECT column_name AS name, 5 * count(text) < count(*) AS mostly_null
            FROM {_UNPIVOTED} WHERE column_name != 'target' GROUP BY column_name))"""
