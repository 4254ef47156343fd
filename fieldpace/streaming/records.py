"""Incrementally maintained views over a stream of parsed records. All aggregates are independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    size,
    struct,
    unix_date,
)

from fieldpace.functions.dates import utc_date
from fieldpace.functions.measures import GAP_THRESHOLD, difference, is_in_range
from fieldpace.functions.paths import ingest_sort_keys
from fieldpace.operators.series import readings
from fieldpace.schemas import SERIES_KEY, SHEET_ROW_KEY
from fieldpace.streaming.runner import maintain_table


def maintain_latest_progress(records: DataFrame, output_dir: str) -> DataFrame:
    """Maintain the latest reading per publisher, crop, activity and state.

    Late-arriving data for an earlier week never overwrites a newer reading.
    """
    key_cols = ["publisher_id", "crop", "activity", "state"]
    payload = struct("report_date", "crop_season", "progress_pct", "path").alias(
        "shown"
    )
    latest = F.min(
        struct(-unix_date("report_date"), *ingest_sort_keys(), payload)
    ).alias("newest")
    latest_progress = (
        readings(records)
        .groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "newest.shown.*")
    )
    return maintain_table(latest_progress, key_cols, f"{output_dir}/progress_board")


def maintain_pace_alerts(records: DataFrame, output_dir: str) -> DataFrame:
    """Maintain one alert per series that has been at least ten points behind its five-year average.

    The state for each alert stores its distinct report dates, which are bounded to a few dozen per season.
    """
    comparable_readings = readings(records).filter(is_in_range("five_year_avg_pct"))
    gaps = comparable_readings.withColumn(
        "gap", difference(col("progress_pct"), col("five_year_avg_pct"))
    )
    alerts = (
        gaps.filter(col("gap") <= -GAP_THRESHOLD)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            size(collect_set("report_date")).cast("long").alias("weeks_behind"),
            F.min("gap").alias("worst_gap"),
            F.min("loaded_at").alias("raised_at"),
        )
    )
    return maintain_table(alerts, SERIES_KEY, f"{output_dir}/pace_alerts")


def maintain_load_counts(
    records: DataFrame, output_dir: str, late_after_days: int = 14
) -> DataFrame:
    """Maintain counts of loaded, late and null-progress records per publisher and UTC day.

    Replayed records are deduplicated however late they arrive, so every record key stays in state indefinitely.
    """
    key_cols = ["publisher_id", "load_day"]
    load_day = utc_date("loaded_at")
    delay = col("delay")
    loads = records.select(
        *SHEET_ROW_KEY,
        load_day.alias("load_day"),
        datediff(load_day, "report_date").alias("delay"),
        col("progress_pct").isNull().alias("is_empty"),
    )
    counts = (
        loads.dropDuplicates(SHEET_ROW_KEY)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("records"),
            count_if(delay > late_after_days).alias("late_records"),
            count_if("is_empty").alias("empty_records"),
            F.max(delay).alias("max_delay_days"),
        )
    )
    return maintain_table(counts, key_cols, f"{output_dir}/load_counts")
