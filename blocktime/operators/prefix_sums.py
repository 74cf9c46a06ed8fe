"""Distributed running totals that avoid sorting an entire table, or a skewed group, in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.functions.keys import sort_prefix
from blocktime.operators.skew import HOT_KEY_ROWS, hot_key_condition
from blocktime.workspace import materialize


def with_running_total(
    df: DataFrame, order_cols: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `amount`, including the current row. `order_cols` must uniquely identify each row.

    Rows are range-partitioned, and each partition's cumulative sum is offset by the total of the preceding partitions.
    The partitioned data is materialized because range boundaries are sampled and must not change between its two uses.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    preceding_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("range_no")
        .agg(F.sum(amount).alias("range_total"))
        .select(
            "range_no",
            F.coalesce(F.sum("range_total").over(preceding_window), F.lit(0)).alias(
                "range_offset"
            ),
        )
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: there is only one offset per shuffle partition.
    return (
        partitioned.join(F.broadcast(offsets), "range_no")
        .withColumn(
            output_col, F.col("range_offset") + F.sum(amount).over(running_window)
        )
        .drop("range_no", "range_offset")
    )


def with_running_level(
    df: DataFrame,
    group_keys: Sequence[str],
    order_cols: Sequence[str],
    delta: Column,
    output_col: str,
    hot_key_threshold: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Add the cumulative sum of `delta` within each group, starting from an unspecified per-group offset.

    Allowing any offset lets a skewed group be split across tasks, as part of one running total over all groups.
    """
    if hot_key_condition(df, group_keys, hot_key_threshold) is not None:
        return with_running_total(df, [*group_keys, *order_cols], delta, output_col)
    running_window = (
        Window.partitionBy(sort_prefix(group_keys), *group_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(output_col, F.sum(delta).over(running_window))
