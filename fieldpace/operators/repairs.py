"""Repair time series using existing data in the published table, and identify series that need a new report."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_sub,
    datediff,
    lag,
    lead,
    least,
    lit,
    regexp_extract,
    struct,
    substring,
    when,
    zeroifnull,
)

from fieldpace.functions.measures import null_if_out_of_range
from fieldpace.operators.groups import first_per_group, estimate_num_partitions
from fieldpace.operators.series import MAX_WEEKLY_GAP_DAYS, series_window, with_day_no
from fieldpace.schemas import LOGICAL_KEY, MEASURE_NAMES, PUBLISHED_COLUMNS, SERIES_KEY
from fieldpace.storage import stage

# Identifies a publisher's crop, activity and state across all seasons.
_CROSS_SEASON_KEY = ["publisher_id", "crop", "activity", "state"]
# A season is labelled `2025/26`, or `2025` if it lies within one year.
_STANDARD_SEASON_PATTERN = r"\A[0-9]{4}(/[0-9]{2})?\z"
_TWO_FULL_YEARS_PATTERN = r"\A([0-9]{4}) ?[/-] ?([0-9]{4})\z"


def _partition_across_seasons(published: DataFrame) -> DataFrame:
    """Repartition by the cross-season key and add `day_no`.

    All windows in this module reuse this shuffle. The partition count scales with the table to keep task size bounded.
    """
    return with_day_no(
        published.repartition(estimate_num_partitions(published), *_CROSS_SEASON_KEY)
    )


def with_standard_season(published: DataFrame, tolerance_days: int = 28) -> DataFrame:
    """Add `standard_season`, the normalised season label, and `basis`, which records how it was derived.

    Standard labels are `unchanged`, and labels with two four-digit years are `rewritten`. Others, such as `atual`,
    are inferred from `neighbours`: reports for the same crop, activity and state within `tolerance_days`, provided
    they all agree. Otherwise the basis is `unresolved` and `standard_season` is null.
    """
    label = col("crop_season")
    start_year, end_year = (
        regexp_extract(label, _TWO_FULL_YEARS_PATTERN, group) for group in (1, 2)
    )
    years_apart = end_year.try_cast("int") - start_year.try_cast("int")
    normalised_label = (
        when(label.rlike(_STANDARD_SEASON_PATTERN), label)
        .when(years_apart == 0, start_year)
        .when(years_apart == 1, concat(start_year, lit("/"), substring(end_year, 3, 2)))
    )
    window = (
        Window.partitionBy(*_CROSS_SEASON_KEY)
        .orderBy("day_no")
        .rangeBetween(-tolerance_days, tolerance_days)
    )
    min_label = F.min("spelled").over(window)
    max_label = F.max("spelled").over(window)
    standard_season = col("standard_season")
    basis = (
        when(standard_season == label, "unchanged")
        .when(col("spelled").isNotNull(), "rewritten")
        .when(standard_season.isNotNull(), "neighbours")
        .otherwise("unresolved")
    )
    return (
        _partition_across_seasons(published)
        .withColumn("spelled", normalised_label)
        .withColumn(
            "standard_season",
            coalesce("spelled", when(min_label == max_label, min_label)),
        )
        .select(*published.columns, standard_season, basis.alias("basis"))
    )


def _standardise_seasons(published: DataFrame) -> DataFrame:
    """Standardise season labels and deduplicate by logical key, preferring rows whose label was already standard."""
    labelled = with_standard_season(published).withColumnRenamed(
        "crop_season", "printed_season"
    )
    labelled = labelled.withColumn(
        "crop_season", coalesce("standard_season", "printed_season")
    )
    return first_per_group(
        labelled, LOGICAL_KEY, [col("basis") != "unchanged", "printed_season"]
    )


def find_nonstandard_season_labels(published: DataFrame) -> DataFrame:
    """Return rows split from their series by a nonstandard season label, with the suggested standard label."""
    labelled = with_standard_season(published)
    return labelled.filter(col("basis") != "unchanged").select(
        *LOGICAL_KEY, "standard_season", "basis"
    )


def recover_missing_readings(published: DataFrame) -> DataFrame:
    """Recover missing readings from the next report's previous-week value.

    `reason` is `missing_report` for the last week of a gap, and `unusable_value` for a report whose
    own value is null or out of range. Nothing is added before a series' first report. Season labels are
    standardised first so that a week published under a nonstandard label does not count as missing.
    """
    rows = with_day_no(_standardise_seasons(published)).select(
        *SERIES_KEY,
        col("report_date").alias("printed_on"),
        null_if_out_of_range("prev_week_pct").alias("recovered_pct"),
        lag("report_date").over(series_window()).alias("date_before"),
        lag(null_if_out_of_range("progress_pct"))
        .over(series_window())
        .alias("value_before"),
    )
    gap_days = datediff("printed_on", "date_before")
    follows_gap = gap_days > MAX_WEEKLY_GAP_DAYS
    follows_null = (F.abs(gap_days - 7) <= MAX_WEEKLY_GAP_DAYS - 7) & col(
        "value_before"
    ).isNull()
    recovered = rows.filter(
        col("recovered_pct").isNotNull() & (follows_gap | follows_null)
    ).withColumns(
        {
            "report_date": when(follows_gap, date_sub("printed_on", 7)).otherwise(
                col("date_before")
            ),
            "reason": when(follows_gap, "missing_report").otherwise("unusable_value"),
        }
    )
    return recovered.select(*LOGICAL_KEY, "recovered_pct", "printed_on", "reason")


def dropped_series(
    published: DataFrame, completion_threshold: float = 0.9
) -> DataFrame:
    """Return series that stopped below `completion_threshold` while their publisher continued reporting.

    Season labels are standardised first; otherwise each nonstandard label would look like a series that ended
    immediately. A report counts even if its value is null or out of range.
    """
    max_progress = F.max(null_if_out_of_range("progress_pct")).alias("reached_pct")
    summary = (
        _standardise_seasons(published)
        .groupBy(*SERIES_KEY)
        .agg(F.max("report_date").alias("last_date"), max_progress)
    )
    latest_dates = published.groupBy("publisher_id").agg(
        F.max("report_date").alias("publisher_date")
    )
    inactive_days = datediff("publisher_date", "last_date").alias("silent_days")
    unfinished = summary.filter(col("reached_pct") < completion_threshold).join(
        latest_dates, "publisher_id"
    )
    return unfinished.select(*summary.columns, inactive_days).filter(
        col("silent_days") > MAX_WEEKLY_GAP_DAYS
    )


class RepairResult(NamedTuple):
    """The repaired table and a single-row DataFrame of repair counts."""

    table: DataFrame
    counts: DataFrame


def repair_table(published: DataFrame, tolerance_days: int = 28) -> RepairResult:
    """Return an analysis-ready copy of the table with `old_season` and `recovered` columns, plus repair counts.

    Nonstandard season labels are replaced with the nearest report's standard label, breaking ties by earlier date,
    then lowest label. Rows are deduplicated by logical key, preferring the row that was not relabelled, then the
    lowest original label. Measures outside [0, 1] are set to null. A report's previous-week value backfills the
    report four to ten days earlier, or is inserted as a new row after a longer gap. All steps share one shuffle.
    """
    label = col("crop_season")
    day = col("day_no")
    old_season = col("old_season")
    is_standard = label.rlike(_STANDARD_SEASON_PATTERN)
    window = Window.partitionBy(*_CROSS_SEASON_KEY).orderBy("day_no")

    def find_nearest_label(direction: int) -> Column:
        frame = window.rangeBetween(*sorted((0, direction * tolerance_days)))
        nearest = F.min(
            when(is_standard, struct((direction * day).alias("day"), label))
        ).over(frame)
        distance = coalesce(nearest["day"] - direction * day, lit(tolerance_days + 1))
        return struct(
            distance.alias("away"),
            lit(direction).alias("side"),
            nearest["crop_season"].alias("label"),
        )

    rows = _partition_across_seasons(published)
    rows = rows.withColumn(
        "mended",
        when(
            ~is_standard, least(find_nearest_label(-1), find_nearest_label(1))["label"]
        ),
    )
    rows = rows.withColumns(
        {
            "old_season": when(col("mended").isNotNull(), label),
            "crop_season": coalesce("mended", label),
            "removed": sum(
                (col(name).isNotNull() & null_if_out_of_range(name).isNull()).cast(
                    "int"
                )
                for name in MEASURE_NAMES
            ),
            **{name: null_if_out_of_range(name) for name in MEASURE_NAMES},
        }
    )
    rows = rows.withColumn("rivals", count("*").over(Window.partitionBy(*LOGICAL_KEY)))
    rows = first_per_group(rows, LOGICAL_KEY, [old_season])
    days_to_next = lead(day).over(series_window()) - day
    is_next_week = F.abs(days_to_next - 7) <= MAX_WEEKLY_GAP_DAYS - 7
    backfill_value = when(
        is_next_week & col("progress_pct").isNull(),
        lead("prev_week_pct").over(series_window()),
    )
    follows_gap = (day - lag(day).over(series_window()) > MAX_WEEKLY_GAP_DAYS) & col(
        "prev_week_pct"
    ).isNotNull()
    rows = stage(rows.withColumns({"filling": backfill_value, "adds_row": follows_gap}))

    backfill_columns = {
        "progress_pct": coalesce("progress_pct", "filling"),
        "recovered": col("filling").isNotNull(),
    }
    new_row_columns = dict.fromkeys([*MEASURE_NAMES, "old_season"], lit(None))
    new_row_columns |= {
        name: date_sub(name, 7) for name in ("report_date", "week_start", "week_end")
    }
    new_row_columns |= {"progress_pct": col("prev_week_pct"), "recovered": lit(True)}
    table = rows.withColumns(backfill_columns).unionByName(
        rows.filter("adds_row").withColumns(new_row_columns)
    )
    counts = rows.agg(
        count(old_season).alias("rows_relabelled"),
        zeroifnull(F.sum(col("rivals") - 1)).alias("rows_dropped"),
        count("filling").alias("rows_filled"),
        count_if("adds_row").alias("rows_added"),
        zeroifnull(F.sum("removed")).alias("values_removed"),
    )
    return RepairResult(
        table.select(*PUBLISHED_COLUMNS, "old_season", "recovered"), counts
    )
