"""Mergeable quantile sketches stored as DataFrames of logarithmic bucket counts (DDSketch; Masson, Rim and Lee, 2019).

Merging sums the counts, so a sketch is independent of input partitioning and order. Values from 1e-9 to 1e9
need at most about 4,000 buckets, regardless of row count.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, log, when

# Ratio of a bucket's upper bound to its lower bound. Quantiles are overestimated by less than this factor.
BUCKET_RATIO = 1.01


def build_sketches(df: DataFrame, keys: list[str], value_column: str) -> DataFrame:
    """Sketch the non-negative `value_column` per group, as rows of `keys`, `bucket` (null for zero) and `count`."""
    bucket = when(
        col(value_column) > 0, ceil(log(value_column) / math.log(BUCKET_RATIO))
    )
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sketches by `keys`. The result is identical to sketching the combined values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def downsample_sketches(sketches: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Downsample each sketch to `size` evenly spaced quantiles, giving it a fixed weight in a merge."""
    group_window = Window.partitionBy(*keys)
    total, cumulative = (
        F.sum("count").over(window)
        for window in (
            group_window,
            group_window.orderBy(col("bucket").asc_nulls_first()),
        )
    )
    end_rank, start_rank = (
        floor((2 * size * rank + total) / (2 * total))
        for rank in (cumulative, cumulative - col("count"))
    )
    return sketches.withColumn("count", end_rank - start_rank).filter(col("count") > 0)


def estimate_quantiles(
    sketches: DataFrame, keys: list[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's total `count` and one quantile column per named probability."""
    group_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(
        group_window.orderBy(col("bucket").asc_nulls_first())
    ) / F.sum("count").over(group_window)
    upper_bound = coalesce(F.pow(lit(BUCKET_RATIO), "bucket"), lit(0.0))
    quantiles = [
        F.min(when(col("reached") >= p, upper_bound)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantiles)
    )
