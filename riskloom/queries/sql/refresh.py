"""SQL for the state of the stored tables after all incremental batches are applied.

Refreshed credit card features match a full recomputation, so they need no separate query.
"""

from riskloom.queries.sql.features import bureau_rollup_sql

BUREAU_UPSERT = """
SELECT DISTINCT ON (sk_id_bureau)
       * EXCLUDE (reported_at, received_at)
         REPLACE (if(isnan(amt_credit_max_overdue), NULL, amt_credit_max_overdue)
                      AS amt_credit_max_overdue,
                  if(isnan(amt_credit_sum), NULL, amt_credit_sum) AS amt_credit_sum,
                  if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt) AS amt_credit_sum_debt),
       CASE WHEN update_id IS NULL THEN 'unchanged'
            WHEN sk_id_bureau IN (SELECT sk_id_bureau FROM bureau) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT * FROM bureau UNION ALL BY NAME SELECT * FROM bureau_updates)
ORDER BY reported_at DESC NULLS LAST, update_id DESC"""

BUREAU_FEATURE_REFRESH = f"""
WITH merged AS MATERIALIZED ({BUREAU_UPSERT}),
touched AS (SELECT sk_id_curr FROM merged WHERE update_id IS NOT NULL
            UNION
            SELECT sk_id_curr FROM bureau SEMI JOIN bureau_updates USING (sk_id_bureau))
SELECT *, touched.sk_id_curr IS NOT NULL AS refreshed
FROM ({bureau_rollup_sql("merged")}) LEFT JOIN touched USING (sk_id_curr)"""
