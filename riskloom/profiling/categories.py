"""Profiling of categorical (string) columns, based on the output of ``count_categories``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.columns import aggregate, derive_columns, get_string_columns
from riskloom.functions.expressions import (
    rank_descending,
    case_when,
    literal,
    round_for_comparison,
)
from riskloom.operators.codebook import Codebook, code_of
from riskloom.operators.melt import aggregate_by_position
from riskloom.operators.summaries import count_categories

HIGH_CARDINALITY_THRESHOLD = 20
RARE_CATEGORY_THRESHOLD = 100
OTHER_CATEGORY = "Other"
BASE_DEFAULT_RATE = 0.08

# Matches placeholder values entered only to satisfy a required field.
PLACEHOLDER_PATTERN = r"(?i)\A *(unknown|not specified|[0-9]+) *\z"


def compute_category_cardinality(
    category_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the distinct values in each of the counted ``columns`` and flag high cardinality."""
    distinct_counts = aggregate_by_position(
        category_counts, {"column_name": columns}, {"n_unique": "count(category)"}
    )
    return distinct_counts.selectExpr(
        "column_name",
        "n_unique",
        f"n_unique > {HIGH_CARDINALITY_THRESHOLD} AS high_cardinality",
    )


def compute_category_frequencies(category_counts: DataFrame) -> DataFrame:
    """Return each category's count and relative frequency, and flag likely placeholder values."""
    column_totals = aggregate(category_counts, ["position"], {"n_total": "sum(n_rows)"})
    return category_counts.join(broadcast(column_totals), "position").selectExpr(
        "column_name",
        "category",
        "n_rows",
        "n_rows / n_total AS share",
        f"coalesce(category RLIKE {literal(PLACEHOLDER_PATTERN)}, false) AS looks_placeholder",
    )


def compute_category_default_rates(
    category_counts: DataFrame, base_rate: float = BASE_DEFAULT_RATE
) -> DataFrame:
    """Return default rates, flagging rare categories and those over 50% above or below ``base_rate``."""
    rounded_rate = "bround(target_rate, 4)"
    anomaly_conditions = {
        "HIGH": f"{rounded_rate} > {literal(1.5 * base_rate)}",
        "LOW": f"{rounded_rate} < {literal(0.5 * base_rate)}",
    }
    return category_counts.selectExpr(
        "column_name",
        "category",
        "n_rows",
        "target_rate AS default_rate",
        f"{case_when(anomaly_conditions)} AS anomaly",
        f"n_rows < {RARE_CATEGORY_THRESHOLD} AS rare",
    )


def rank_by_default_rate_spread(
    category_counts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` columns with the widest spread in default rate across their categories."""
    agg_exprs = {
        "min_rate": "min(target_rate)",
        "max_rate": "max(target_rate)",
        "spread": "max(target_rate) - min(target_rate)",
    }
    return (
        aggregate(category_counts, ["column_name"], agg_exprs)
        .selectExpr(
            "*",
            f"{rank_descending(round_for_comparison('spread'), 'column_name')} AS spread_rank",
        )
        .filter(f"spread_rank <= {top_n}")
    )


def group_rare_categories(
    df: DataFrame, row_key: str, min_count: int = RARE_CATEGORY_THRESHOLD
) -> DataFrame:
    """Replace strings seen fewer than ``min_count`` times in their column with 'Other'. Nulls stay null."""
    string_columns = get_string_columns(df)
    frequent_categories = count_categories(df).filter(
        f"category IS NOT NULL AND n_rows >= {min_count}"
    )
    codebook = Codebook(frequent_categories.selectExpr("*", "true AS code"))
    flagged = codebook.look_up(df, [row_key], dict(zip(string_columns, string_columns)))
    replacement_exprs = {
        name: f"IF({name} IS NULL OR {code_of(name)}, {name}, {literal(OTHER_CATEGORY)})"
        for name in string_columns
    }
    return derive_columns(flagged, replacement_exprs).drop(
        *map(code_of, string_columns)
    )
