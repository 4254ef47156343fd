"""Temporal aggregations over rows with validity intervals, computed for all points in time at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_list,
    explode,
    lag,
    lead,
    least,
    struct,
    when,
)

from fieldpace.operators.groups import first_per_group


def track_min_active_value(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Return each change in a key's minimum active `value`, with its time (`at`) and previous value (`before`).

    Either value is null when no interval is active. Intervals cover [`since`, `until`) and are open-ended if `until`
    is null. Intervals with identical bounds are reduced to their minimum before the shuffle, so a key's window
    partition grows with the number of distinct bounds rather than its row count.
    """
    since = col("since")
    until = col("until")
    at = col("at")
    intervals = first_per_group(
        intervals.filter(until.isNull() | (since < until)),
        [*keys, "since", "until"],
        ["value"],
    )
    window = Window.partitionBy(*keys).orderBy("at")
    # Only bounded intervals must be tracked individually; a running minimum covers the open-ended ones.
    endpoints = intervals.withColumn(
        "at", explode(array_compact(array(since, until)))
    ).withColumns(
        {
            "lasting": F.min(when(until.isNull(), col("value"))).over(window),
            "passing": collect_list(when(at < until, struct("value", "until"))).over(
                window
            ),
        }
    )
    min_value = least(
        "lasting",
        array_min(F.filter("passing", lambda interval: at < interval["until"]))[
            "value"
        ],
    )
    timeline = endpoints.select(*keys, "at", min_value.alias("value")).withColumn(
        "before", lag("value").over(window)
    )
    return timeline.filter(~col("value").eqNullSafe(col("before")))


def compute_active_intervals(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Return the intervals [`since`, `until`) in which a key's running sum of `gain`, ordered by `at`, is positive."""
    window = Window.partitionBy(*keys).orderBy("at")
    totals = (
        deltas.groupBy(*keys, "at")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("held", F.sum("gain").over(window))
    )
    is_active = col("held") > 0
    transitions = totals.filter(is_active != (col("held") > col("gain"))).withColumn(
        "until", lead("at").over(window)
    )
    return transitions.filter(is_active).select(
        *keys, col("at").alias("since"), "until"
    )
