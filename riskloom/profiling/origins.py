"""SQL expressions that infer a column's source table from its name."""

from riskloom.functions.expressions import case_when, is_any_of, literal
from riskloom.sources.schemas import APPLICATION_COLUMNS

APPLICATION_GROUP = "application_train"

# The first matching prefix wins, so the longer bureau prefix must come first.
HISTORY_PREFIXES = {
    "bureau_balance": "bureau_bal",
    "bureau": "bureau_",
    "prev_application": "prev_",
    "installments": "inst_",
    "pos_cash": "pos_",
    "credit_card": "cc_",
}
HISTORY_FLAG_PREFIX = "has_"
COLUMN_FAMILY_PREFIXES = ("flag_", "amt_", "days_", "cnt_", "ext_source_")

# The column inventory groups these under their source table; rankings label them cross-table.
_PREVIOUS_APPLICATION_DERIVED_COLUMNS = (
    "days_since_last_application",
    "days_since_last_approval",
    "credit_request_ratio",
    "annuity_request_ratio",
)


def history_group_sql(name: str) -> str:
    """Return SQL for the history table matching the column name's prefix, or null if none does."""
    return case_when(
        {
            group: _starts_with_sql(name, prefix)
            for group, prefix in HISTORY_PREFIXES.items()
        }
    )


def ranking_group_sql(name: str) -> str:
    """Return SQL for a column's source group in rankings and correlated-pair reports."""
    return _source_group_sql(
        name, {"missingness": _starts_with_sql(name, HISTORY_FLAG_PREFIX)}
    )


def inventory_group_sql(name: str) -> str:
    """Return SQL for a column's source group in the column inventory."""
    extra_rules = {
        "missingness_flag": _starts_with_sql(name, HISTORY_FLAG_PREFIX),
        "prev_application": is_any_of(name, _PREVIOUS_APPLICATION_DERIVED_COLUMNS),
    }
    return _source_group_sql(name, extra_rules)


def name_family_sql(name: str) -> str:
    """Return SQL for the family prefix that a column name starts with, or null if none matches."""
    return case_when(
        {prefix: _starts_with_sql(name, prefix) for prefix in COLUMN_FAMILY_PREFIXES}
    )


def _source_group_sql(name: str, extra_rules: dict[str, str]) -> str:
    rules = extra_rules | {APPLICATION_GROUP: is_any_of(name, APPLICATION_COLUMNS)}
    return f"coalesce({history_group_sql(name)}, {case_when(rules, 'cross_table')})"


def _starts_with_sql(name: str, prefix: str) -> str:
    return f"startswith({name}, {literal(prefix)})"
