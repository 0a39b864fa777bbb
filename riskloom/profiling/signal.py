"""Univariate analysis of features against the target (loan default).

``summary_df`` is the output of ``summarize_columns``, computed with the target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.features.applicant import HISTORY_FLAGS, MISSING_SOURCE_COUNT_EXPR
from riskloom.functions.columns import aggregate, numeric_columns
from riskloom.functions.expressions import (
    as_double,
    clip,
    rank_descending,
    is_any_of,
    literal,
    round_for_comparison,
    ratio_or_default,
)
from riskloom.operators.density import compute_density_curves
from riskloom.operators.melt import lookup_by_position
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.operators.summaries import NUMERIC, summarize_columns
from riskloom.sources.schemas import APPLICANT_ID, EXTERNAL_SCORES, TARGET
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import create_literal_table

FLAG_PREFIX = "flag_"
HIGH_SKEW_THRESHOLD = 2
INFORMATIVE_RATE_GAP = 0.02
NUM_DENSITY_FEATURES = 20
DENSITY_MIN_VALUES = 11
TAIL_QUANTILE_LEVELS = (0.01, 0.99)

# Maps each feature to its exact quantiles at TAIL_QUANTILE_LEVELS.
TailQuantiles = Mapping[str, Sequence[float | None]]

_IS_FEATURE = (
    f"kind = '{NUMERIC}' AND NOT {is_any_of('column_name', [APPLICANT_ID, TARGET])}"
)
_IS_SKEWED = f"{_IS_FEATURE} AND abs(skew) > {HIGH_SKEW_THRESHOLD}"
_RATE_GAP = "abs(rate_at_1 - rate_at_0)"
_FLAG_RATE_EXPRS = (
    "column_name AS flag_name",
    "rate_at_0 AS default_rate_0",
    "rate_at_1 AS default_rate_1",
    f"{_RATE_GAP} AS abs_diff",
)


def summarize_numeric_columns(df: DataFrame) -> DataFrame:
    """Summarize only the numeric columns, which is all that the analyses in this module need."""
    return summarize_columns(df, TARGET, numeric_columns(df, without=[APPLICANT_ID]))


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Compute each class's count and share, and the positive-class weight that balances them."""
    count_exprs = {
        "repaid": f"count_if({TARGET} = 0)",
        "defaulted": f"count_if({TARGET} = 1)",
    }
    class_counts_df = aggregate(df, [], count_exprs).selectExpr(
        "*", f"posexplode(array(repaid, defaulted)) AS ({TARGET}, n_rows)"
    )
    return class_counts_df.selectExpr(
        TARGET,
        "n_rows",
        f"{ratio_or_default('100 * n_rows', 'repaid + defaulted')} AS pct",
        f"{ratio_or_default('defaulted', 'repaid + defaulted')} AS positive_rate",
        f"{ratio_or_default('repaid', 'defaulted', otherwise=1.0)} AS scale_pos_weight",
    )


def class_separation(summary_df: DataFrame) -> DataFrame:
    """Rank numeric features by the absolute difference in class means, relative to the overall mean."""
    mean_diffs_df = summary_df.filter(_IS_FEATURE).selectExpr(
        "column_name AS feature",
        "mean_target0",
        "mean_target1",
        "try_divide(abs(mean_target1 - mean_target0), abs(mean_value)) AS norm_diff",
    )
    rank = rank_descending(round_for_comparison("norm_diff"), "feature")
    return mean_diffs_df.filter("norm_diff IS NOT NULL").selectExpr(
        "*", f"{rank} AS separation_rank"
    )


def compute_tail_quantiles(df: DataFrame, summary_df: DataFrame) -> TailQuantiles:
    """Compute the quantiles for ``find_skewed_features`` and ``compute_class_density_curves`` at once."""
    skewed_features = (
        row.column_name
        for row in summary_df.filter(_IS_SKEWED).select("column_name").collect()
    )
    return compute_exact_quantiles(
        df,
        sorted({*skewed_features, *_get_top_separating_features(summary_df)}),
        TAIL_QUANTILE_LEVELS,
    )


def find_skewed_features(
    df: DataFrame, summary_df: DataFrame, tail_quantiles: TailQuantiles | None = None
) -> DataFrame:
    """Return highly skewed features with their min, max, mean and exact 99th percentile."""
    skewed_df = materialize(
        summary_df.filter(_IS_SKEWED).selectExpr(
            "column_name AS feature", "skew", "min_value", "max_value", "mean_value"
        )
    )
    if tail_quantiles is None:
        features = sorted(row.feature for row in skewed_df.collect())
        tail_quantiles = compute_exact_quantiles(
            df, features, TAIL_QUANTILE_LEVELS[-1:]
        )
    rows = [(name, p99) for name, (*_, p99) in tail_quantiles.items()]
    percentiles_df = create_literal_table(
        df.sparkSession, rows, "feature string, p99 double"
    )
    return skewed_df.join(percentiles_df, "feature")


def profile_external_scores(summary_df: DataFrame, corr_df: DataFrame) -> DataFrame:
    """Return each external score's null rate, class means and correlations with the other scores."""
    score_corr_df = corr_df.filter(
        f"{is_any_of('column_1', EXTERNAL_SCORES)} AND {is_any_of('column_2', EXTERNAL_SCORES)}"
    )
    symmetric_df = score_corr_df.selectExpr(
        "correlation",
        "stack(2, column_1, column_2, column_2, column_1) AS (score_name, other)",
    )
    pivot_exprs = {
        f"corr_with_{index}": f"max(IF(other = '{name}', correlation, NULL))"
        for index, name in enumerate(EXTERNAL_SCORES, 1)
    }
    return summary_df.selectExpr(
        "column_name AS score_name",
        "try_divide(n_rows - n_values, n_rows) AS null_rate",
        "mean_target0",
        "mean_target1",
    ).join(
        broadcast(aggregate(symmetric_df, ["score_name"], pivot_exprs)), "score_name"
    )


def compute_flag_signal(summary_df: DataFrame) -> DataFrame:
    """Rank numeric ``flag_*`` columns by the absolute difference in default rate between 0 and 1."""
    flags_df = summary_df.filter(
        f"startswith(column_name, '{FLAG_PREFIX}') AND {_RATE_GAP} IS NOT NULL"
    )
    rank = rank_descending(round_for_comparison(_RATE_GAP), "column_name")
    return flags_df.selectExpr(*_FLAG_RATE_EXPRS, f"{rank} AS signal_rank")


def history_flag_signal(summary_df: DataFrame) -> DataFrame:
    """Report whether absence from a history source predicts default, and the absence rate per class."""
    is_informative = (
        f"{round_for_comparison(_RATE_GAP)} > {literal(INFORMATIVE_RATE_GAP)}"
    )
    return summary_df.filter(is_any_of("column_name", HISTORY_FLAGS)).selectExpr(
        *_FLAG_RATE_EXPRS,
        f"coalesce({is_informative}, false) AS informative",
        "zero_share_target0 AS absent_share_target0",
        "zero_share_target1 AS absent_share_target1",
    )


def no_history_segments(features_df: DataFrame) -> DataFrame:
    """Compute the applicant count and default rate by number of missing history sources."""
    segments_df = aggregate(
        features_df.selectExpr(f"{MISSING_SOURCE_COUNT_EXPR} AS absent", TARGET),
        ["absent"],
        {"n": "count(*)", "rate": f"avg({TARGET})"},
    )
    centered_df = segments_df.selectExpr(
        "*",
        "absent - sum(n * absent) OVER () / sum(n) OVER () AS gap",
        "sum(n * rate) OVER () / sum(n) OVER () AS overall",
    )
    corr_numerator = "sum(n * gap * (rate - overall)) OVER ()"
    corr_denominator = (
        "sqrt(sum(n * gap * gap) OVER () * sum(n) OVER () * overall * (1 - overall))"
    )
    return centered_df.selectExpr(
        "absent AS no_history_count",
        "n AS n_applicants",
        "rate AS default_rate",
        f"absent = {len(HISTORY_FLAGS)} AS first_time",
        f"try_divide({corr_numerator}, {corr_denominator}) AS target_corr",
    )


def compute_class_density_curves(
    df: DataFrame, summary_df: DataFrame, tail_quantiles: TailQuantiles | None = None
) -> DataFrame:
    """Compute per-class density curves for plotting.

    The 'top20' panel contains the top features by class separation, clipped to their 1st and 99th
    percentiles so that outliers do not flatten the plot; binary features are excluded. The
    'external' panel contains the external scores, unclipped.
    """
    features = _get_top_separating_features(summary_df)
    if tail_quantiles is None:
        tail_quantiles = compute_exact_quantiles(df, features, TAIL_QUANTILE_LEVELS)
    clipped_exprs = [clip(as_double(name), *tail_quantiles[name]) for name in features]
    curves_df = compute_density_curves(df, [*clipped_exprs, *EXTERNAL_SCORES], TARGET)
    is_external = f"position >= {len(features)}"
    plottable_df = curves_df.filter(
        f"n_values >= {DENSITY_MIN_VALUES} AND (has_third_value OR {is_external})"
    )
    return plottable_df.selectExpr(
        f"IF({is_external}, 'external', 'top20') AS panel",
        f"{lookup_by_position([*features, *EXTERNAL_SCORES])} AS feature",
        TARGET,
        "point_no",
        "x",
        "density",
    )


def _get_top_separating_features(summary_df: DataFrame) -> list[str]:
    top_features_df = class_separation(summary_df).filter(
        f"separation_rank <= {NUM_DENSITY_FEATURES}"
    )
    return [row.feature for row in top_features_df.select("feature").collect()]
