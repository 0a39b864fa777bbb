"""Binned Gaussian kernel density estimation (KDE) per column and class.

Values are first counted into bins much narrower than the bandwidth, so the cost barely grows with
the row count. Each bin then contributes only to grid points within the truncated kernel's radius.
The approximation error stays within 1% of the exact peak density.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import literal
from riskloom.operators.melt import melt
from riskloom.sources.scratch import materialize

GRID_POINTS = 1000
BINS_PER_BANDWIDTH = 32
KERNEL_RADIUS_IN_BANDWIDTHS = 6


def compute_density_curves(
    df: DataFrame, value_exprs: Sequence[str], target: str
) -> DataFrame:
    """Return KDE curves as rows ``(position, target, n_values, has_third_value, point_no, x, density)``.

    There is one curve per expression in ``value_exprs`` and class in which it is not constant. The
    grid extends past the values by half their range on each side, and the bandwidth follows Scott's
    rule. ``has_third_value`` is true if any value lies strictly between the minimum and maximum.
    """
    curve_keys = ["position", target]
    melted_df = melt(df, value_exprs, [target]).filter("value IS NOT NULL")
    curve_aggs = {
        "n_values": "count(*)",
        "low": "min(value)",
        "high": "max(value)",
        "origin": "min(value) - (max(value) - min(value)) / 2",
        "step": f"2 * (max(value) - min(value)) / {GRID_POINTS - 1}",
        "bandwidth": "stddev_samp(value) * pow(count(*), -0.2D)",
    }
    # Small enough to broadcast: at most one row per expression and class.
    curve_params_df = materialize(
        aggregate(melted_df, curve_keys, curve_aggs).filter(
            "step > 0 AND bandwidth > 0"
        )
    )

    binned_df = melted_df.join(broadcast(curve_params_df), curve_keys).withColumn(
        "bin", expr(f"floor((value - low) / bandwidth * {BINS_PER_BANDWIDTH})")
    )
    bin_aggs = {
        "weight": "count(*)",
        "centre": "avg(value - origin)",
        "is_inner": "bool_or(value > low AND value < high)",
    }
    bin_stats_df = aggregate(
        binned_df, [*curve_keys, "step", "bandwidth", "bin"], bin_aggs
    )

    radius = f"greatest({KERNEL_RADIUS_IN_BANDWIDTHS} * bandwidth, step)"
    first_point = f"int(greatest(ceil((centre - {radius}) / step), 0))"
    last_point = f"int(least(floor((centre + {radius}) / step), {GRID_POINTS - 1}))"
    bin_points_df = bin_stats_df.selectExpr(
        "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
    )
    distance = "((point_no * step - centre) / bandwidth)"
    kernel_aggs = {
        "mass": f"sum(weight * exp(-0.5D * {distance} * {distance}))",
        "is_inner": "bool_or(is_inner)",
    }
    kernel_sums_df = aggregate(bin_points_df, [*curve_keys, "point_no"], kernel_aggs)

    grid_df = curve_params_df.selectExpr(
        "*", f"explode(sequence(0, {GRID_POINTS - 1})) AS point_no"
    )
    return grid_df.join(kernel_sums_df, [*curve_keys, "point_no"], "left").selectExpr(
        *curve_keys,
        "n_values",
        f"bool_or(is_inner) OVER (PARTITION BY position, {target}) AS has_third_value",
        "point_no",
        "origin + point_no * step AS x",
        f"coalesce(mass, 0) / (n_values * bandwidth * {literal(math.sqrt(math.tau))}) AS density",
    )
