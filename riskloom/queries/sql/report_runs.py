"""SQL for the summary reports produced by the profiling jobs."""

from riskloom.queries.sql import application_profile as alone
from riskloom.queries.sql import joined_profile as joined
from riskloom.queries.sql.features import JOINED
from riskloom.queries.sql.fragments import unpivot_sql

APPLICATION_PROFILE_RUN = f"""
SELECT column_name, if(n_unique IS NULL, 'numeric', 'categorical') AS kind, null_pct, min_value,
       max_value, n_unique, norm_diff, abs_corr, reason AS drop_reason
FROM ({alone.NULL_PROFILE})
LEFT JOIN ({alone.NUMERIC_EXTREMES}) USING (column_name)
LEFT JOIN ({alone.CATEGORY_CARDINALITY}) USING (column_name)
LEFT JOIN ({alone.APPLICATION_DROP_LIST}) USING (column_name)
LEFT JOIN ({alone.CLASS_SEPARATION}) s ON s.feature = column_name
LEFT JOIN ({alone.APPLICATION_TARGET_CORRELATION}) c ON c.feature = column_name"""

JOINED_PROFILE_RUN = f"""
SELECT column_name, null_pct, source_group, r.abs_corr, corr_rank, ranges.status AS range_status,
       m.status AS consistency_status, informative, recommendation, reason AS drop_reason
FROM (SELECT column_name, 100 * (count(*) - count(text)) / count(*) AS null_pct
      FROM {unpivot_sql(JOINED)} GROUP BY column_name)
LEFT JOIN ({joined.FEATURE_RANGE_CHECK}) ranges USING (column_name)
LEFT JOIN ({joined.JOINED_DROP_LIST}) USING (column_name)
LEFT JOIN ({joined.JOINED_TARGET_RANKING}) r ON r.feature = column_name
LEFT JOIN ({joined.MISSINGNESS_CONSISTENCY_CHECK}) m ON m.flag_name = column_name
LEFT JOIN ({joined.HISTORY_FLAG_SIGNAL}) f ON f.flag_name = column_name
LEFT JOIN ({joined.CROSS_FEATURES_VS_COMPONENTS}) c ON c.feature = column_name"""

EXPLORATION_REPORT_RUN = f"""
SELECT count(*) AS n_applicants, count(*) - count(DISTINCT sk_id_curr) AS n_duplicate_ids,
       (SELECT max(positive_rate) FROM ({alone.TARGET_BALANCE})) AS positive_rate,
       (SELECT max(scale_pos_weight) FROM ({alone.TARGET_BALANCE})) AS scale_pos_weight,
       (SELECT count(*) FROM ({alone.APPLICATION_REDUNDANT_PAIRS})) AS n_application_pairs,
       (SELECT count(*) FROM ({alone.APPLICATION_DROP_LIST})) AS n_application_drops,
       (SELECT count(*) FROM {JOINED}) AS n_joined_rows,
       (SELECT count(*) FROM (DESCRIBE SELECT * FROM {JOINED}))::INT AS n_joined_columns,
       (SELECT count(*) FROM ({joined.FEATURE_RANGE_CHECK}) WHERE status = 'FAIL')
           AS n_range_failures,
       (SELECT count(*) FROM ({joined.HISTORY_FLAG_SIGNAL}) WHERE informative)
           AS n_informative_flags,
       (SELECT count(*) FROM ({joined.JOINED_REDUNDANT_PAIRS})) AS n_joined_pairs,
       (SELECT count(*) FROM ({joined.JOINED_DROP_LIST})) AS n_joined_drops,
       (SELECT feature FROM ({joined.JOINED_TARGET_RANKING}) WHERE history_rank = 1)
           AS top_history_feature
FROM application_train"""


def _section_sql(
    name: str,
    from_clause: str,
    item_expr: str,
    metric_expr: str,
    verdict_expr: str = "NULL",
) -> str:
    applicant_count_expr = "n_applicants" if name == "no_history_segments" else "NULL"
    return f"""
    SELECT DISTINCT '{name}' AS section, ({item_expr})::VARCHAR AS item, {metric_expr}::DOUBLE AS figure,
           {verdict_expr}::VARCHAR AS verdict, {applicant_count_expr}::BIGINT AS n_applicants
    FROM {from_clause}"""


_REDUNDANT_PAIR_FIELDS = ("column_1 || '|' || column_2", "abs_corr", "preferred")
_DROP_LIST_FIELDS = ("column_name", "NULL", "reason")
_HEADLINE = f"SELECT COLUMNS(* EXCLUDE top_history_feature)::DOUBLE FROM ({EXPLORATION_REPORT_RUN})"
_SECTIONS = {
    "exploration_report_run": (
        f"(UNPIVOT ({_HEADLINE}) ON COLUMNS(*))",
        "name",
        "value",
    ),
    "null_profile": (f"({alone.NULL_PROFILE})", "null_bucket", "n_in_bucket"),
    "class_separation": (
        f"({alone.CLASS_SEPARATION}) WHERE separation_rank <= 10",
        "feature",
        "norm_diff",
    ),
    "category_spread_top5": (
        f"({alone.CATEGORY_SPREAD_TOP5})",
        "column_name",
        "spread",
    ),
    "application_redundant_pairs": (
        f"({alone.APPLICATION_REDUNDANT_PAIRS})",
        *_REDUNDANT_PAIR_FIELDS,
    ),
    "joined_redundant_pairs": (
        f"({joined.JOINED_REDUNDANT_PAIRS})",
        *_REDUNDANT_PAIR_FIELDS,
    ),
    "engineered_vs_components": (
        f"({alone.ENGINEERED_VS_COMPONENTS})",
        "feature",
        "abs_corr",
        "outperforms",
    ),
    "application_drop_list": (f"({alone.APPLICATION_DROP_LIST})", *_DROP_LIST_FIELDS),
    "joined_drop_list": (f"({joined.JOINED_DROP_LIST})", *_DROP_LIST_FIELDS),
    "column_inventory": (f"({joined.COLUMN_INVENTORY})", "source_group", "n_in_source"),
    "missingness_consistency_check": (
        f"({joined.MISSINGNESS_CONSISTENCY_CHECK})",
        "flag_name",
        "abs_diff",
        "status",
    ),
    "feature_range_check": (
        f"({joined.FEATURE_RANGE_CHECK})",
        "column_name",
        "n_violations",
        "status",
    ),
    "joined_target_ranking": (
        f"({joined.JOINED_TARGET_RANKING}) WHERE history_rank <= 10",
        "feature",
        "abs_corr",
    ),
    "cross_features_vs_components": (
        f"({joined.CROSS_FEATURES_VS_COMPONENTS})",
        "feature",
        "abs_corr",
        "recommendation",
    ),
    "history_flag_signal": (
        f"({joined.HISTORY_FLAG_SIGNAL}) WHERE informative",
        "flag_name",
        "abs_diff",
    ),
    "no_history_segments": (
        f"({joined.NO_HISTORY_SEGMENTS})",
        "no_history_count",
        "default_rate",
    ),
}
EXPLORATION_DIGEST = " UNION ALL ".join(
    _section_sql(name, *section_args) for name, section_args in _SECTIONS.items()
)
