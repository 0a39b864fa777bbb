"""Shared SQL fragments. Table arguments are table names or parenthesised subqueries."""

SOURCE_TABLES = (
    "application_train",
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
_FORM_DAY_SUFFIXES = "birth employed registration id_publish last_phone_change".split()


def nullify_placeholders_sql(table: str) -> str:
    """Return a subquery that replaces NaN, XNA and XAP values with null."""
    return f"""(
    SELECT CASE WHEN CAST(COLUMNS(*) AS VARCHAR) IN ('XNA', 'XAP') THEN NULL
                WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan'
                THEN NULL ELSE COLUMNS(*) END AS '\\0'
    FROM {table})"""


def clean_forms_sql(table: str) -> str:
    """Return a subquery that cleans applications or intake forms.

    Placeholders and the 365243 day sentinel become null, and day offsets become absolute values.
    """
    day_exprs = ", ".join(
        f"abs(nullif(days_{suffix}, 365243)) AS days_{suffix}"
        for suffix in _FORM_DAY_SUFFIXES
    )
    return f"(SELECT * REPLACE ({day_exprs}) FROM {nullify_placeholders_sql(table)})"


def unpivot_sql(table: str, id_columns: str = "is_cell := true") -> str:
    """Return a subquery that unpivots a table to one row per value.

    The output has ``id_columns``, column_no, column_name, data_type, is_text, text and number.
    """
    return f"""(
    SELECT kept.*, column_no, cell[1] AS column_name, cell[2] AS data_type,
           data_type = 'VARCHAR' AS is_text, cell[3] AS text,
           CASE WHEN NOT is_text THEN TRY_CAST(cell[3] AS DOUBLE) END AS number
    FROM (SELECT kept, unnest(listed) AS cell, generate_subscripts(listed, 1) AS column_no
          FROM (SELECT kept, list_value(*COLUMNS(* EXCLUDE (kept))) AS listed
                FROM (SELECT struct_pack({id_columns}) AS kept,
                             [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\\0'
                      FROM {table}))))"""


def pack_columns_sql(table: str, id_columns: str) -> str:
    """Return a query that selects ``id_columns`` and packs the rest into numeric and text arrays.

    ``id_columns`` must uniquely identify a row.
    """
    quoted_id_columns = ", ".join(f"'{name}'" for name in id_columns.split(", "))
    return f"""
    SELECT {id_columns},
           list(number ORDER BY column_no) FILTER (NOT is_text) AS numeric_values,
           list(text ORDER BY column_no) FILTER (is_text) AS text_values
    FROM {unpivot_sql(table, id_columns)} WHERE column_name NOT IN ({quoted_id_columns}) GROUP BY ALL"""


def pearson_sql(x: str, y: str) -> str:
    """Return an aggregate expression for the Pearson correlation of ``x`` and ``y``.

    Uses only rows where both are non-null. The result is null if either is constant on those rows.
    """
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter}
                    THEN corr({x}, {y}) END"""


def rank(value: str, name: str) -> str:
    """Return a window expression that ranks rows by ``value`` in descending order.

    Values are rounded to nine decimals, nulls sort last and ties are broken by ``name``.
    """
    return f"CAST(row_number() OVER (ORDER BY round({value}, 9) DESC NULLS LAST, {name}) AS INT)"


def unpivot_numeric_sql(table: str) -> str:
    """Return a subquery that unpivots a labelled table's numeric columns, excluding the ID."""
    return f"""(SELECT sk_id_curr, target, column_no, column_name, number
                FROM {unpivot_sql(table, "sk_id_curr, target")}
                WHERE NOT is_text AND column_name != 'sk_id_curr')"""


def target_correlations_sql(table: str) -> str:
    """Return a subquery that ranks numeric columns by absolute correlation with the target."""
    return f"""(
    SELECT *, {rank("abs_corr", "feature")} AS corr_rank
    FROM (SELECT column_name AS feature, column_no, count(number) AS n_pairs,
                 abs({pearson_sql("number", "target")}) AS abs_corr
          FROM {unpivot_numeric_sql(table)} GROUP BY ALL))"""


def correlation_matrix_sql(table: str) -> str:
    """Return a query for the correlation of each pair of distinct numeric columns.

    Each pair appears once, with ``column_1`` preceding ``column_2`` in schema order.
    """
    return f"""
    WITH cell AS MATERIALIZED {unpivot_numeric_sql(table)},
    label AS (SELECT DISTINCT column_no, column_name FROM cell),
    pair AS (SELECT a.column_no AS no_1, b.column_no AS no_2, count(a.number + b.number) AS n_pairs,
                    {pearson_sql("a.number", "b.number")} AS correlation
             FROM cell a JOIN cell b ON a.sk_id_curr = b.sk_id_curr AND a.column_no < b.column_no
             GROUP BY ALL)
    SELECT a.column_name AS column_1, b.column_name AS column_2, n_pairs, correlation
    FROM pair JOIN label a ON a.column_no = no_1 JOIN label b ON b.column_no = no_2"""


def redundant_pairs_sql(table: str) -> str:
    """Return a query for column pairs with an absolute correlation above 0.85.

    ``preferred`` is the column more strongly correlated with the target.
    """
    return f"""
    WITH strength AS MATERIALIZED {target_correlations_sql(table)}
    SELECT column_1, column_2, abs(correlation) AS abs_corr,
           CASE WHEN round(a.abs_corr, 9) >= round(b.abs_corr, 9) THEN column_1 ELSE column_2 END
               AS preferred
    FROM ({correlation_matrix_sql(table)})
    JOIN strength a ON a.feature = column_1 JOIN strength b ON b.feature = column_2
    WHERE abs(correlation) > 0.85"""


def redundant_columns_sql(pairs_query: str) -> str:
    """Return a subquery listing the non-preferred columns of the redundant pairs.

    ``kept_instead`` is the preferred column most strongly correlated with the redundant one.
    """
    return f"""(
    SELECT CASE WHEN preferred = column_1 THEN column_2 ELSE column_1 END AS column_name,
           first(preferred ORDER BY round(abs_corr, 9) DESC, preferred) AS kept_instead
    FROM ({pairs_query}) GROUP BY ALL)"""


def class_separation_sql(table: str) -> str:
    """Return a query that ranks features by the normalised difference between class means."""
    return f"""
    SELECT *, {rank("norm_diff", "feature")} AS separation_rank
    FROM (SELECT column_name AS feature,
                 avg(number) FILTER (target = 0) AS mean_target0,
                 avg(number) FILTER (target = 1) AS mean_target1,
                 abs(mean_target1 - mean_target0) / nullif(abs(avg(number)), 0) AS norm_diff
          FROM {unpivot_numeric_sql(table)} WHERE column_name != 'target' GROUP BY column_name)
    WHERE norm_diff IS NOT NULL"""


def compare_with_components_sql(table: str, component_rows: str) -> str:
    """Return a subquery comparing each feature's target correlation with its best component's.

    ``component_rows`` holds SQL VALUES rows of the form ``(feature, [component, ...])``.
    """
    return f"""(
    WITH strength AS MATERIALIZED {target_correlations_sql(table)}
    SELECT feature, abs_corr,
           (SELECT max(s.abs_corr) FROM strength s WHERE list_contains(parts, s.feature))
               AS best_component_corr
    FROM (VALUES {component_rows}) derived(feature, parts) JOIN strength USING (feature))"""


APPLICATIONS = clean_forms_sql("application_train")
INTAKE_FORMS = clean_forms_sql(
    "(SELECT DISTINCT ON (submission_id) * FROM application_intake)"
)
