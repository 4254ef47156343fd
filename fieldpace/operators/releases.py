"""Compute the changes each scheduled run made to the published table, for all runs in a single pass.

A parsed record is valid from the run that ingested its file until the run that replaced that file. The table
after any run therefore holds the first active record per key, so no run has to be replayed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    last,
    lead,
    least,
    lit,
    pmod,
    stack,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from fieldpace.functions.dates import SECONDS_PER_DAY
from fieldpace.functions.paths import get_archive_path, ingest_sort_keys
from fieldpace.operators.inventory import flag_eligible_archives
from fieldpace.operators.timelines import (
    track_min_active_value,
    compute_active_intervals,
)
from fieldpace.schemas import FILE_KEY, LANDING_KEY, LOGICAL_KEY, PUBLISHED_COLUMNS

ACTIONS = ("inserted", "updated", "deleted")
# Identifies one landed version of a workbook, either a standalone file or an archive member.
FILE_VERSION_KEY = [*LANDING_KEY, "is_member"]

_SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# The Unix epoch fell on a Thursday.
_EPOCH_WEEKDAY = 3


@dataclass(frozen=True)
class Schedule:
    """Weekly update schedule. Runs start on `weekdays` (Monday is 0) at `hour` UTC."""

    weekdays: tuple[int, ...] = (0, 3)
    hour: int = 14

    def run_of(self, timestamp: Column | str) -> Column:
        """Return the start time of the latest run at or before the timestamp."""
        seconds = unix_seconds(timestamp)
        offsets = (
            (day - _EPOCH_WEEKDAY) * SECONDS_PER_DAY + self.hour * 3_600
            for day in self.weekdays
        )
        return timestamp_seconds(
            seconds
            - array_min(
                array(
                    *(pmod(seconds - offset, _SECONDS_PER_WEEK) for offset in offsets)
                )
            )
        )


def compute_validity_intervals(
    file_versions: DataFrame, landings: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return each eligible file version (`FILE_VERSION_KEY`) with the runs bounding its validity, `since` and `until`.

    A standalone file is valid until a new version lands at its path. An archive member is eligible if its archive
    is, and is valid until the archive is replaced or a standalone file lands at its path.
    """
    replaced_at = lead("landed_at").over(
        Window.partitionBy(*FILE_KEY).orderBy("landed_at")
    )
    landings = (
        landings.select(*LANDING_KEY).distinct().withColumn("replaced_at", replaced_at)
    )
    standalone = (
        file_versions.filter("NOT is_member")
        .join(landings, LANDING_KEY)
        .select(*FILE_VERSION_KEY, "replaced_at")
    )

    archives = (
        flag_eligible_archives(landings)
        .filter("counts")
        .withColumnRenamed("path", "archive")
    )
    first_standalone_landings = landings.groupBy(*FILE_KEY).agg(
        F.min("landed_at").alias("loose_at")
    )
    members = (
        file_versions.filter("is_member")
        .withColumn("archive", get_archive_path("path"))
        .join(archives, ["publisher_id", "archive", "landed_at"])
        .join(first_standalone_landings, FILE_KEY, "left")
        .select(*FILE_VERSION_KEY, least("replaced_at", "loose_at"))
    )
    interval_bounds = {
        "since": schedule.run_of("landed_at"),
        "until": schedule.run_of("replaced_at"),
    }
    return standalone.union(members).withColumns(interval_bounds).drop("replaced_at")


def compute_changes_by_run(records: DataFrame) -> DataFrame:
    """Return the rows changed by each run (`run_at`), given records with intervals from `compute_validity_intervals`.

    `action` is one of `ACTIONS`. Deleted rows carry their old values, and `previous_file` is the old `source_file`.
    """
    values = struct(
        *(name for name in PUBLISHED_COLUMNS if name not in LOGICAL_KEY)
    ).alias("values")
    intervals = records.select(
        *LOGICAL_KEY,
        "since",
        "until",
        struct(*ingest_sort_keys(), values).alias("value"),
    )
    before = col("before.values")
    after = col("value.values")
    changed = track_min_active_value(intervals, LOGICAL_KEY).filter(
        ~before.eqNullSafe(after)
    )
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    metadata_cols = [
        col("at").alias("run_at"),
        action.alias("action"),
        before["source_file"].alias("previous_file"),
    ]
    flattened = changed.withColumn("row", coalesce(after, before)).select(
        *LOGICAL_KEY, "row.*", *metadata_cols
    )
    return flattened.select(*PUBLISHED_COLUMNS, "run_at", "action", "previous_file")


def summarise_releases(changes: DataFrame) -> DataFrame:
    """Return action counts and post-run table statistics for each publisher and run with changes.

    The statistics are `records`, `min_date`, `max_date` and `source_files`. All of them account for deletions.
    """
    release_key = ["publisher_id", "at"]
    changes, action = changes.withColumnRenamed("run_at", "at"), col("action")
    action_counts = changes.groupBy(*release_key).agg(
        *(count_if(action == name).alias(name) for name in ACTIONS)
    )

    def compute_value_intervals(new_value: Column, old_value: Column) -> DataFrame:
        deltas = (
            struct(
                value.alias("value"),
                when(action != excluded_action, delta).otherwise(0).alias("gain"),
            )
            for value, delta, excluded_action in (
                (new_value, 1, "deleted"),
                (old_value, -1, "inserted"),
            )
        )
        return compute_active_intervals(
            changes.select(*release_key, inline(array(*deltas))),
            ["publisher_id", "value"],
        )

    boundary_events = stack(lit(2), col("since"), lit(1), col("until"), lit(-1)).alias(
        "at", "gain"
    )
    file_deltas = compute_value_intervals(
        col("source_file"), col("previous_file")
    ).select("publisher_id", boundary_events)
    file_deltas = file_deltas.groupBy(*release_key).agg(
        F.sum("gain").alias("new_files")
    )

    # Derive the maximum date from the minimum of the negated day numbers.
    day = unix_date("report_date")
    sign = col("sign")
    signs = {"min_date": 1, "max_date": -1}
    days = (
        compute_value_intervals(day, day)
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn("value", sign * col("value"))
    )
    date = struct(date_from_unix_date(sign * col("value")).alias("date"))
    date_bounds = track_min_active_value(days, ["publisher_id", "sign"]).groupBy(
        *release_key
    )
    date_bounds = date_bounds.agg(
        *(F.max(when(sign == signs[name], date)).alias(name) for name in signs)
    )

    cumulative_window = Window.partitionBy("publisher_id").orderBy("at")
    return (
        action_counts.join(file_deltas, release_key, "left")
        .join(date_bounds, release_key, "left")
        .select(
            "publisher_id",
            col("at").alias("run_at"),
            *ACTIONS,
            F.sum(col("inserted") - col("deleted"))
            .over(cumulative_window)
            .alias("records"),
            *(
                last(name, ignorenulls=True).over(cumulative_window)["date"].alias(name)
                for name in signs
            ),
            F.sum("new_files").over(cumulative_window).alias("source_files"),
        )
    )
