"""Ordered cumulative sums that scale to groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from riskloom.functions.columns import aggregate
from riskloom.sources.scratch import materialize

ROWS_PER_RANGE_PARTITION = 1_000_000


def add_running_totals(
    df: DataFrame,
    group_col: str,
    order_col: str,
    value_cols: Sequence[str],
    rows_per_partition: int = ROWS_PER_RANGE_PARTITION,
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` columns.

    ``order_col`` must be unique within a group, and ``group_col`` must not be null. A plain window
    puts a whole group in one task, so it is used only for small inputs. Larger inputs are range
    partitioned evenly, and each partition is offset by the sum of the preceding partitions.
    """
    df = materialize(df)
    n_partitions = math.ceil(df.count() / rows_per_partition)
    if n_partitions <= 1:
        return df.selectExpr(
            "*",
            *(
                f"{_running_sum_sql(name, group_col, order_col)} AS running_{name}"
                for name in value_cols
            ),
            *(_group_total_sql(name, group_col) for name in value_cols),
        )
    # Range boundaries are sampled, so materialize to give both branches the same partition IDs.
    repartitioned_df = df.repartitionByRange(n_partitions, group_col, order_col)
    partitioned_df = materialize(
        repartitioned_df.withColumn("slice", spark_partition_id())
    )
    offsets_df = aggregate(
        partitioned_df,
        [group_col, "slice"],
        {name: f"sum({name})" for name in value_cols},
    )
    offsets_df = offsets_df.selectExpr(
        group_col,
        "slice",
        *(
            f"{_running_sum_sql(name, group_col, 'slice')} - {name} AS before_{name}"
            for name in value_cols
        ),
        *(_group_total_sql(name, group_col) for name in value_cols),
    )
    partition_by = f"{group_col}, slice"
    return partitioned_df.join(offsets_df, [group_col, "slice"]).selectExpr(
        *df.columns,
        *(
            f"before_{name} + {_running_sum_sql(name, partition_by, order_col)} AS running_{name}"
            for name in value_cols
        ),
        *(f"total_{name}" for name in value_cols),
    )


def _running_sum_sql(value_col: str, partition_by: str, order_by: str) -> str:
    return f"sum({value_col}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"


def _group_total_sql(value_col: str, group_col: str) -> str:
    return f"sum({value_col}) OVER (PARTITION BY {group_col}) AS total_{value_col}"
