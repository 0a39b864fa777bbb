"""SQL for evaluating the external scores as predictors of default."""

_SCORE_NAMES = (
    "(VALUES ('ext_source_1'), ('ext_source_2'), ('ext_source_3')) names(score_name)"
)
_SCORED = """(
SELECT *, (score < 0.5)::INT AS predicted
FROM (UNPIVOT (SELECT target, COLUMNS('ext_source_') FROM application_train)
      ON COLUMNS('ext_source_') INTO NAME score_name VALUE score)
WHERE NOT isnan(score))"""

SCORE_AUC_OVERVIEW = f"""
SELECT score_name, count(target) AS n_scored, avg(target) AS positive_rate,
       (sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2)
           / nullif(sum(target) * sum(1 - target), 0) AS roc_auc,
       CASE WHEN roc_auc >= 0.80 THEN 'strong' WHEN roc_auc >= 0.77 THEN 'good'
            WHEN roc_auc >= 0.74 THEN 'moderate' WHEN roc_auc < 0.74 THEN 'below' END AS band
FROM {_SCORE_NAMES}
LEFT JOIN (SELECT *, rank() OVER (PARTITION BY score_name ORDER BY score DESC)
                     + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
           FROM {_SCORED}) USING (score_name)
GROUP BY score_name"""

SCORE_ROC_CURVE = f"""
SELECT DISTINCT score_name, score AS threshold,
       (sum(target) OVER so_far)::BIGINT AS true_positives,
       (sum(1 - target) OVER so_far)::BIGINT AS false_positives,
       true_positives / nullif(sum(target) OVER whole, 0) AS tpr,
       false_positives / nullif(sum(1 - target) OVER whole, 0) AS fpr
FROM {_SCORED}
WINDOW so_far AS (PARTITION BY score_name ORDER BY score), whole AS (PARTITION BY score_name)"""

SCORE_CONFUSION_COUNTS = f"""
SELECT score_name, target, predicted, count(score) AS n_rows
FROM (SELECT *, unnest([0, 0, 1, 1]) AS target, unnest([0, 1, 0, 1]) AS predicted FROM {_SCORE_NAMES})
LEFT JOIN {_SCORED} USING (score_name, target, predicted) GROUP BY ALL"""

SCORE_CLASS_METRICS = f"""
WITH counted AS (
    SELECT score_name, level, sum(n_rows) FILTER (target = level)::BIGINT AS support,
           sum(n_rows) FILTER (predicted = level) AS called,
           sum(n_rows) FILTER (target = level AND predicted = level) AS hits
    FROM (SELECT *, unnest([0, 1]) AS level FROM ({SCORE_CONFUSION_COUNTS})) GROUP BY ALL),
per_class AS (
    SELECT score_name, if(level = 0, 'Repays', 'Defaults') AS class_name, support,
           if(hits = 0, 0, hits / called) AS precision_score,
           if(hits = 0, 0, hits / support) AS recall_score,
           if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
    FROM counted)
SELECT * FROM per_class
UNION ALL
SELECT score_name, 'Weighted avg', sum(support)::BIGINT,
       coalesce(sum(COLUMNS('_score$') * support) / nullif(sum(support), 0), 0)
FROM per_class GROUP BY score_name"""
