"""Assign row numbers at scale, avoiding the single-partition window that `row_number` would require."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from fieldpace.operators.groups import broadcast_if_small, with_group_size_and_min
from fieldpace.storage import checkpoint

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_INDEX_BITS = 33
# Spark zero-pads the task number in output file names to five digits.
NAMED_TASKS = 100_000


def sort_for_write(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Sort the rows so that the output file names follow the same order.

    The partition count is capped at `NAMED_TASKS` regardless of session config, so that file names sort correctly.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        max(int(initial_partitions or 0), int(conf.get("spark.sql.shuffle.partitions")))
        <= NAMED_TASKS
    ):
        return df.orderBy(*order_by)
    return df.repartitionByRange(NAMED_TASKS, *order_by).sortWithinPartitions(*order_by)


def with_global_row_number(
    df: DataFrame, order_by: list[Column | str], name: str = "position"
) -> DataFrame:
    """Sort the rows and number them consecutively from 1. The output partitions follow the sort order.

    Range partitioning splits even a single hot key evenly. Each row number is the index within its partition
    plus the sizes of the preceding partitions. Only those sizes are collected and broadcast.
    """
    ordered = checkpoint(
        sort_for_write(df, order_by).withColumn("_id", monotonically_increasing_id())
    )
    ordered = ordered.withColumn("_partition", shiftright("_id", _INDEX_BITS))
    partition_sizes = dict(sorted(ordered.groupBy("_partition").count().collect()))
    partition_starts = accumulate(partition_sizes.values(), initial=1)
    offsets = {
        partition: start - (partition << _INDEX_BITS)
        for partition, start in zip(partition_sizes, partition_starts)
    }
    offset_table = pa.table(
        {
            "_partition": pa.array(offsets, pa.int64()),
            "_shift": pa.array(offsets.values(), pa.int64()),
        }
    )
    with_offsets = ordered.join(
        broadcast_if_small(df.sparkSession.createDataFrame(offset_table)), "_partition"
    )
    return with_offsets.select((col("_id") + col("_shift")).alias(name), *df.columns)


def with_group_row_number(
    df: DataFrame, keys: list[str], order_by: list[Column | str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, distributing large groups across tasks."""
    numbered = with_group_size_and_min(
        with_global_row_number(df, [*keys, *order_by], name), keys, name
    )
    return numbered.select(
        *df.columns, (col(name) - col("group_least") + 1).alias(name)
    )
