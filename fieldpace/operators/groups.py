"""Join and aggregation helpers that keep partitions balanced under key skew."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, xxhash64

# The number of salt buckets per group.
NUM_SALTS = 1_024
# Measured as compressed file size; the data can be many times larger in memory.
MAX_BROADCAST_BYTES = 8 << 20
# Low-cardinality key columns compress well, so millions of keys can fit within the byte limit.
MAX_BROADCAST_KEYS = 100_000
# Sorting or grouping this many records takes a few hundred megabytes.
ROWS_PER_TASK = 500_000


def is_small(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a materialized or local table is small enough to broadcast, based on plan statistics."""
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_bytes
    )


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized or local table if it is small enough; otherwise return it unchanged."""
    return broadcast(table) if is_small(table, max_bytes) else table


def estimate_num_partitions(table: DataFrame, count: int | None = None) -> int:
    """Estimate one partition per `ROWS_PER_TASK` rows of a materialized table (or known `count`), and at least one per core."""
    count = table.count() if count is None else count
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / ROWS_PER_TASK),
    )


def prepare_hash_join_keys(table: DataFrame, keys: list[str]) -> DataFrame:
    """Prepare a materialized table as the build side of a semi-join or anti-join on `keys`, to avoid sorting the left side.

    Small tables are broadcast. Larger ones are repartitioned for a shuffle hash join so each partition fits in memory.
    """
    count = table.count()
    if count <= MAX_BROADCAST_KEYS:
        return broadcast(table)
    return table.repartition(estimate_num_partitions(table, count), *keys).hint(
        "shuffle_hash"
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: list[str], how="inner"
) -> DataFrame:
    """Inner- or left-join to a materialized lookup table with few rows per key, without sending a hot key to one task.

    A small lookup table is broadcast. Otherwise `df` is salted by a hash of its `salt_by` columns, and
    lookup rows are replicated for each salt that occurs with their key. In that case `df` is read twice.
    """
    if is_small(lookup):
        return df.join(broadcast(lookup), keys, how)
    salted = df.withColumn("_salt", pmod(xxhash64(*salt_by), lit(NUM_SALTS)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def first_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], count: int = 1
) -> DataFrame:
    """Return the first `count` rows of each group, with all their columns.

    Spark plans this as a group limit on both sides of the shuffle, so each task sends at most `count`
    rows per group, regardless of group size.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_num).filter(col("_place") <= count).drop("_place")
    )


def with_group_size_and_min(
    df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Add `group_size` and `group_least`, the minimum of `value_col` in the row's group.

    A window over `keys` would send a hot key to a single task. Instead, each group is salted by
    `value_col` and aggregated in two phases, and the totals are joined back on key and salt.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(value_col), lit(NUM_SALTS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        F.count("*").alias("_size"), F.min(value_col).alias("_least")
    )
    group_window = Window.partitionBy(*keys)
    totals = partial_aggs.select(
        *keys,
        "_salt",
        F.sum("_size").over(group_window).alias("group_size"),
        F.min("_least").over(group_window).alias("group_least"),
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")
