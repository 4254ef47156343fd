"""Compute planting and harvest milestone dates per state, and compare them across states and years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    least,
    percentile,
    regr_slope,
    sequence,
    unix_date,
    when,
)

from fieldpace.functions.dates import days_since_year_start, season_year
from fieldpace.functions.measures import difference, is_in_range
from fieldpace.operators.groups import first_per_group
from fieldpace.operators.series import filter_state_readings
from fieldpace.schemas import SERIES_KEY

# Progress thresholds, in percent, that define a season's milestone dates.
MILESTONE_PCTS = (10, 25, 50, 75, 90)

_STATE_SEASON_KEY = ["publisher_id", "crop", "crop_season", "state"]
# Fieldwork periods last a month or two, so each overlaps only a few bins of this size.
_RANGE_JOIN_BIN_DAYS = 64


def compute_milestones(published: DataFrame) -> DataFrame:
    """Return the date of each state series' first reading at or above each milestone."""
    milestone_dates = [
        F.min(when(col("progress_pct") >= pct / 100, col("report_date"))).alias(
            f"date_{pct}"
        )
        for pct in MILESTONE_PCTS
    ]
    seasons = (
        filter_state_readings(published)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("readings"), *milestone_dates)
    )
    return seasons.withColumn("duration_days", datediff("date_90", "date_10"))


def get_finished_seasons(published: DataFrame) -> DataFrame:
    """Return the milestone dates of series that reached every milestone."""
    return compute_milestones(published).filter(col("date_90").isNotNull())


def peak_harvest_weeks(published: DataFrame) -> DataFrame:
    """Return each state's harvest week with the largest reported gain, breaking ties by earliest date."""
    weeks = filter_state_readings(published).filter(
        (col("activity") == "harvest") & is_in_range("prev_week_pct")
    )
    gains = weeks.withColumn(
        "peak_gain", difference(col("progress_pct"), col("prev_week_pct"))
    )
    peaks = first_per_group(
        gains, _STATE_SEASON_KEY, [desc("peak_gain"), "report_date"]
    ).filter(col("peak_gain") > 0)
    return peaks.select(
        *_STATE_SEASON_KEY,
        col("report_date").alias("peak_date"),
        "peak_gain",
        "progress_pct",
    )


def state_lead_lag(published: DataFrame) -> DataFrame:
    """Compute the mean number of days by which `state_a` peaks before `state_b`, per crop and state pair.

    A publisher's season has at most one peak per state, so the self-join's fan-out is bounded by the
    number of states, and its output is partially aggregated within the same task.
    """
    join_keys = ["publisher_id", "crop", "crop_season"]
    peaks = peak_harvest_weeks(published).select(*join_keys, "state", "peak_date")
    lag_days = datediff("date_b", "date_a")
    return (
        peaks.toDF(*join_keys, "state_a", "date_a")
        .join(peaks.toDF(*join_keys, "state_b", "date_b"), join_keys)
        .filter(col("state_a") < col("state_b"))
        .groupBy("crop", "state_a", "state_b")
        .agg(
            count("*").alias("pairs"),
            avg(lag_days).alias("mean_lag_days"),
            count_if(lag_days > 0).alias("a_first"),
            count_if(lag_days < 0).alias("b_first"),
        )
    )


def fieldwork_overlaps(published: DataFrame) -> DataFrame:
    """Find date ranges in which two crops in a state are both between 10 and 90 percent planted or harvested.

    Uses a binned range join: periods are joined on the date bins they cover, and each pair is kept only
    in the bin where its overlap starts, so the cost scales with the number of overlaps.
    """
    start, end = col("date_10"), col("date_90")

    def get_date_bin(day: Column) -> Column:
        return floor(unix_date(day) / _RANGE_JOIN_BIN_DAYS)

    join_keys = ["publisher_id", "state", "span"]
    periods = get_finished_seasons(published).withColumn(
        "span", explode(sequence(get_date_bin(start), get_date_bin(end)))
    )
    periods = periods.select(*join_keys, "crop", "crop_season", "activity", start, end)
    periods_a, periods_b = (
        periods.toDF(
            *join_keys,
            *(
                f"{name}_{side}"
                for name in ("crop", "season", "activity", "start", "end")
            ),
        )
        for side in "ab"
    )
    overlap_start = greatest("start_a", "start_b")
    overlap_end = least("end_a", "end_b")
    overlaps = periods_a.join(periods_b, join_keys).filter(
        (col("crop_a") < col("crop_b"))
        & (overlap_start <= overlap_end)
        & (get_date_bin(overlap_start) == col("span"))
    )
    return overlaps.select(
        "publisher_id",
        "state",
        *(f"{name}_{side}" for side in "ab" for name in ("crop", "season", "activity")),
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        (datediff(overlap_end, overlap_start) + 1).alias("overlap_days"),
    )


def compute_planting_midpoints(published: DataFrame) -> DataFrame:
    """Compute the number of days from the start of the season's year until each planting reached 50 percent."""
    plantings = compute_milestones(
        published.filter((col("activity") == "planting") & (col("progress_pct") >= 0.5))
    )
    with_year = plantings.withColumn("season_year", season_year("crop_season")).filter(
        col("season_year").isNotNull()
    )
    return with_year.select(
        *_STATE_SEASON_KEY,
        "season_year",
        days_since_year_start("date_50", "season_year").alias("half_day"),
    )


def late_plantings(
    published: DataFrame, late_threshold_days: int = 10, min_prior_seasons: int = 2
) -> DataFrame:
    """Compute each planting's delay relative to the median of prior seasons for the same publisher, crop and state."""
    history_window = (
        Window.partitionBy("publisher_id", "crop", "state")
        .orderBy("season_year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_baseline = compute_planting_midpoints(published).withColumns(
        {
            "earlier": count("*").over(history_window),
            "usual_day": percentile("half_day", 0.5).over(history_window),
        }
    )
    delay = col("half_day") - col("usual_day")
    return with_baseline.filter(col("earlier") >= min_prior_seasons).withColumns(
        {"delay_days": delay, "is_late": delay >= late_threshold_days}
    )


def planting_trends(published: DataFrame, min_seasons: int = 3) -> DataFrame:
    """Compute the planting midpoint's linear trend in days per year, by crop and state across all publishers."""
    trends = (
        compute_planting_midpoints(published)
        .groupBy("crop", "state")
        .agg(
            count("*").alias("points"),
            count_distinct("season_year").alias("seasons"),
            avg("half_day").alias("mean_half_day"),
            F.round(regr_slope("half_day", "season_year"), 6).alias("days_per_year"),
        )
    )
    return trends.filter(col("seasons") >= min_seasons)


def new_growing_states(published: DataFrame) -> DataFrame:
    """Return states whose first season of a crop is later than the publisher's first season of that crop."""
    state_years = (
        filter_state_readings(published)
        .filter(col("progress_pct") > 0)
        .groupBy(
            "publisher_id", "crop", "state", season_year("crop_season").alias("year")
        )
        .agg(F.min("report_date").alias("first_date"))
    )
    states = (
        state_years.filter(col("year").isNotNull())
        .repartition("publisher_id", "crop")
        .groupBy("publisher_id", "crop", "state")
        .agg(
            F.min("year").alias("first_year"),
            F.min("first_date").alias("first_date"),
            count("*").alias("seasons"),
        )
    )
    covered_since = (
        F.min("first_year")
        .over(Window.partitionBy("publisher_id", "crop"))
        .alias("covered_since")
    )
    with_coverage = states.select(
        "publisher_id",
        "crop",
        "state",
        covered_since,
        "first_year",
        "first_date",
        "seasons",
    )
    return with_coverage.filter(col("first_year") > col("covered_since"))
