"""Ordered window operations on groups that may be too large for a single task.

A window partitioned by key sorts each group in one task. These operators split each group into
ordered blocks, process the blocks in parallel, and combine them using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertide.operators.sizing import prepare_lookup_table
from advertide.workspace import stage_as_parquet


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    position: Column,
    block_size: int,
) -> DataFrame:
    """Add the maximum ``value`` over the group's rows with a lower ``position``, or null if none.

    ``position`` must be an integer that is unique within a group, so a task sorts at most
    ``block_size`` of a group's rows at a time. Passing the position as the value gives the previous
    position. Keys must be non-null. The input is read twice, so stage it first if it is expensive.
    """

    def preceding_max(
        column: Column, partition_keys: Sequence[str], order_by: Column
    ) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(order_by)
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    block_keys = [*keys, "block"]
    bucketed = df.withColumn("block", position - F.pmod(position, F.lit(block_size)))
    summaries = bucketed.groupBy(*block_keys).agg(F.max(value).alias("block_max"))
    prefix_maxima = summaries.select(
        *block_keys,
        preceding_max(F.col("block_max"), keys, F.col("block")).alias("carried")
    )
    running_max = F.greatest(preceding_max(value, block_keys, position), "carried")
    return bucketed.join(prefix_maxima, block_keys).select(
        *df.columns, running_max.alias(name)
    )


def with_row_numbers(
    df: DataFrame, name: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add zero-based row numbers within each group of non-null ``keys``, sorted by ``order_by``.

    The input must already be range-partitioned by ``order_by``, which must be unique. Each
    partition is numbered independently, then offset by the row counts of the preceding partitions.
    """
    sorted_df = stage_as_parquet(
        df.sortWithinPartitions(*keys, *order_by).withColumns(
            {
                "range_no": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    range_keys = [*keys, "range_no"]
    stats = sorted_df.groupBy(range_keys).agg(
        F.count("*").alias("size"), F.min("serial").alias("lowest")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("range_no")
    ) - F.col("size")
    offsets = prepare_lookup_table(
        stats.select(*range_keys, (rows_before - stats.lowest).alias("shift"))
    )
    joined = sorted_df.join(offsets, range_keys)
    return joined.select(*df.columns, (F.col("serial") + F.col("shift")).alias(name))
