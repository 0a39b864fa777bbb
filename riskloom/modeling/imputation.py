"""Missing value imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.columns import (
    derive_columns,
    numeric_columns,
    get_string_columns,
)
from riskloom.functions.expressions import array_of, as_double, literal, quoted
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.sources.schemas import APPLICATION_COLUMNS

CATEGORY_FILL_VALUE = "none"

# No history means no events, so counts and rates are filled with 0.
# OTHER_COUNT_COLUMNS lists the counts whose names lack these suffixes.
COUNT_AND_RATE_SUFFIXES = ("_count", "_rate")
OTHER_COUNT_COLUMNS = (
    "bureau_total_prolonged",
    "bureau_bal_total_months",
    "bureau_bal_total_dpd",
    "bureau_bal_total_good_months",
)

# Zero is a meaningful amount, so missing amounts are filled with the median instead.
AMOUNT_COLUMNS = (
    "bureau_max_overdue",
    "bureau_total_debt",
    "bureau_avg_debt",
    "bureau_total_credit",
    "prev_avg_credit",
    "prev_max_credit",
    "prev_avg_annuity",
    "prev_avg_down_payment",
    "inst_avg_payment_diff",
    "inst_max_payment_diff",
    "inst_std_payment_diff",
    "cc_avg_balance",
    "cc_max_balance",
    "cc_avg_atm_drawings",
    "cc_total_atm_drawings",
)


def fit_medians(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, or 0 for a column with no values."""
    medians = compute_exact_quantiles(train_df, columns, [0.5])
    return {
        name: 0.0 if median is None else median for name, (median,) in medians.items()
    }


def imputed_array_expr(fill_values: Mapping[str, float]) -> str:
    """Return SQL that packs the columns into an array of doubles, imputing nulls per column."""
    return array_of(
        f"coalesce({as_double(name)}, {literal(value)})"
        for name, value in fill_values.items()
    )


def has_missing_values_expr(array_col: str) -> str:
    """Return SQL that tests whether an array of doubles is null or contains a null or NaN."""
    return f"array_contains({array_col}, double('NaN')) IS NOT FALSE"


def assert_no_missing_values(df: DataFrame, array_col: str) -> DataFrame:
    """Make any job on the result fail at the first null or NaN in an array column.

    The check is evaluated lazily as part of the column, so it needs no extra pass over the data.
    """
    error_expr = (
        f"raise_error('a missing value remains in {array_col} after imputation')"
    )
    return derive_columns(
        df,
        {
            array_col: f"IF({has_missing_values_expr(array_col)}, {error_expr}, {array_col})"
        },
    )


def group_history_features_by_role(features_df: DataFrame) -> dict[str, list[str]]:
    """Group numeric history features by role ('count_rate', 'amount', 'other'), in column order."""
    columns_by_role = {"count_rate": [], "amount": [], "other": []}
    for name in numeric_columns(features_df, without=APPLICATION_COLUMNS):
        if name.endswith(COUNT_AND_RATE_SUFFIXES) or name in OTHER_COUNT_COLUMNS:
            columns_by_role["count_rate"].append(name)
        else:
            columns_by_role["amount" if name in AMOUNT_COLUMNS else "other"].append(
                name
            )
    return columns_by_role


def impute_by_role(features_df: DataFrame) -> DataFrame:
    """Impute history features: amounts with the median, other numbers with 0, strings with 'none'.

    Missing-value indicators are unchanged, so imputed and observed values stay distinguishable.
    """
    fill_exprs = dict.fromkeys(numeric_columns(features_df, APPLICATION_COLUMNS), "0")
    fill_exprs |= dict.fromkeys(
        get_string_columns(features_df, APPLICATION_COLUMNS),
        literal(CATEGORY_FILL_VALUE),
    )
    medians = fit_medians(
        features_df, group_history_features_by_role(features_df)["amount"]
    )
    fill_exprs |= {name: literal(median) for name, median in medians.items()}
    imputed_exprs = {
        name: f"coalesce({quoted(name)}, {expr})" for name, expr in fill_exprs.items()
    }
    return derive_columns(features_df, imputed_exprs)
