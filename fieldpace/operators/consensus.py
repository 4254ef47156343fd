"""Aggregate readings across publishers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    weekofyear,
    when,
)

from fieldpace.operators.groups import broadcast_if_small
from fieldpace.operators.series import filter_state_readings
from fieldpace.schemas import TOPIC_KEY
from fieldpace.storage import stage

# The reciprocal of the quantile sketch's maximum relative rank error.
_QUANTILE_ACCURACY = 500


def topic_consensus(published: DataFrame) -> DataFrame:
    """Compute the exact median and range of each topic's readings across publishers.

    Equal values are counted before the shuffle and the median is derived from the cumulative counts,
    so a topic's values are never collected in memory.
    """
    value = col("progress_pct")
    count = col("count")
    counts = filter_state_readings(published).groupBy(*TOPIC_KEY, value).count()
    topic_window = Window.partitionBy(*TOPIC_KEY).orderBy(value)
    cumulative_counts = counts.withColumns(
        {
            "through": F.sum(count).over(
                topic_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum(count).over(
                topic_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    is_middle = (col("total") / 2).between(col("through") - count, col("through"))
    return cumulative_counts.groupBy(*TOPIC_KEY).agg(
        F.sum(count).alias("publishers"),
        avg(when(is_middle, value)).alias("median_pct"),
        F.min(value).alias("min_pct"),
        F.max(value).alias("max_pct"),
    )


def weekly_bands(published: DataFrame) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentiles of progress per crop, activity, state and ISO week."""
    group_key = ["crop", "activity", "state", "iso_week"]
    quantiles = percentile_approx("progress_pct", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    bands = (
        filter_state_readings(published)
        .withColumn("iso_week", weekofyear("report_date"))
        .groupBy(*group_key)
        .agg(F.count("*").alias("readings"), quantiles.alias("quantiles"))
    )
    names = ("p10", "p50", "p90")
    return bands.select(
        *group_key,
        "readings",
        *(col("quantiles")[index].alias(name) for index, name in enumerate(names))
    )


def publisher_bias(published: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each publisher's bias on shared topics. A positive bias means it reports higher than the others.

    Each reading is modelled as a topic level plus a publisher bias, fitted by alternating means.
    Readings are partitioned once by topic, and a topic has at most one reading per publisher.
    Each iteration shuffles only per-publisher sums. Staging them truncates the lineage and provides
    the size statistics that decide whether to broadcast them.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    value = col("progress_pct")
    shared_readings = (
        stage(_get_shared_topic_readings(published))
        .repartition("topic_id")
        .sortWithinPartitions("topic_id")
        .persist()
    )
    try:
        readings_with_bias = shared_readings.withColumn("bias", lit(0.0))
        for _ in range(iterations):
            biases = stage(
                readings_with_bias.withColumn(
                    "level",
                    avg(value - col("bias")).over(Window.partitionBy("topic_id")),
                )
                .groupBy("publisher_id")
                .agg(
                    F.count("*").alias("readings"),
                    avg(value - col("level")).alias("bias"),
                )
            )
            readings_with_bias = shared_readings.join(
                broadcast_if_small(biases), "publisher_id", "left"
            )
    finally:
        shared_readings.unpersist()
    return biases


def _get_shared_topic_readings(published: DataFrame) -> DataFrame:
    """Return readings for topics with two or more publishers, with a numeric surrogate key for the topic."""
    topic_window = Window.partitionBy(*TOPIC_KEY)
    state_readings = filter_state_readings(published).withColumn(
        "figure_id", monotonically_increasing_id()
    )
    keyed = state_readings.withColumns(
        {
            "topic_id": F.min("figure_id").over(topic_window),
            "publishers": F.count("*").over(topic_window),
        }
    )
    return keyed.filter(col("publishers") > 1).select(
        "publisher_id", "topic_id", "progress_pct"
    )
