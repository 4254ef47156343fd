"""Time series operators for planting and harvest progress.

A series has at most one published row per day, so window partitions stay small regardless of table size
or publisher skew. A reading is a `progress_pct` value in [0, 1]. Each operator in this module needs a
single shuffle.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    month,
    rank,
    sequence,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from fieldpace.functions.measures import (
    GAP_THRESHOLD,
    difference,
    is_in_range,
    null_if_out_of_range,
)
from fieldpace.schemas import LOGICAL_KEY, REPORT_KEY, SERIES_KEY

# Consecutive reports at most this far apart count as weekly, since a report date may shift by a few days.
MAX_WEEKLY_GAP_DAYS = 10
# Exactly 52 weeks, so a one-year offset falls on the same weekday.
DAYS_PER_YEAR = 52 * 7


def readings(published: DataFrame) -> DataFrame:
    """Return rows with a valid `progress_pct`."""
    return published.filter(is_in_range("progress_pct"))


def filter_state_readings(published: DataFrame) -> DataFrame:
    """Return state-level readings, excluding totals."""
    return readings(published).filter(~col("is_total"))


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by `day_no`, which supports range frames in days."""
    return Window.partitionBy(*SERIES_KEY).orderBy("day_no")


def with_day_no(rows: DataFrame) -> DataFrame:
    """Add the `day_no` column that `series_window` orders by."""
    return rows.withColumn("day_no", unix_date("report_date"))


def weekly_gains(published: DataFrame) -> DataFrame:
    """Compute the gain and weekly rate since the previous reading, and flag readings below the running maximum."""
    progress = col("progress_pct")
    running_max = F.max(progress).over(
        series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    deltas = with_day_no(readings(published)).select(
        *LOGICAL_KEY,
        progress,
        (col("day_no") - lag("day_no").over(series_window())).alias("days"),
        difference(progress, lag(progress).over(series_window())).alias("gain"),
        (progress < running_max).alias("below_peak"),
    )
    weekly_rate = (col("gain") * 7 / col("days")).alias("weekly_rate")
    return deltas.select(
        *LOGICAL_KEY, progress, "days", "gain", weekly_rate, "below_peak"
    )


def prev_week_revisions(published: DataFrame) -> DataFrame:
    """Return rows whose reported previous-week value differs from the value published seven days earlier."""
    prev_week_progress = F.max(null_if_out_of_range("progress_pct")).over(
        series_window().rangeBetween(-7, -7)
    )
    original = col("first_pct")
    revised = col("revised_pct")
    pairs = with_day_no(published).select(
        *LOGICAL_KEY,
        prev_week_progress.alias("first_pct"),
        null_if_out_of_range("prev_week_pct").alias("revised_pct"),
    )
    changed = pairs.filter(original != revised).withColumn(
        "revision", difference(revised, original)
    )
    return changed.filter(col("revision") != 0)


def missing_weeks(published: DataFrame) -> DataFrame:
    """Find gaps between consecutive reports in a series, regardless of whether their measures are valid."""
    intervals = with_day_no(published).select(
        *SERIES_KEY,
        lag("report_date").over(series_window()).alias("last_before"),
        col("report_date").alias("first_after"),
    )
    gap_days = col("gap_days")
    gaps = intervals.withColumn(
        "gap_days", datediff("first_after", "last_before")
    ).filter(gap_days > MAX_WEEKLY_GAP_DAYS)
    return gaps.withColumn("missing_weeks", F.round(gap_days / 7).cast("int") - 1)


def same_week_baseline(
    published: DataFrame, lookback_years: int = 5, tolerance_days: int = 3
) -> DataFrame:
    """Compute each row's mean for the same week in prior years, and use it to impute a missing or invalid average."""
    cross_season_window = Window.partitionBy(
        "publisher_id", "crop", "activity", "state"
    ).orderBy("day_no")
    offsets = [-DAYS_PER_YEAR * years_ago for years_ago in range(1, lookback_years + 1)]
    windows = [
        cross_season_window.rangeBetween(
            offset - tolerance_days, offset + tolerance_days
        )
        for offset in offsets
    ]
    yearly_means = {
        f"year_{years_ago}": avg("reading").over(window)
        for years_ago, window in enumerate(windows, 1)
    }
    rows = (
        with_day_no(published)
        .withColumn("reading", null_if_out_of_range("progress_pct"))
        .withColumns(yearly_means)
    )
    years_used = sum(col(name).isNotNull().cast("int") for name in yearly_means)
    baseline = try_divide(sum(zeroifnull(name) for name in yearly_means), years_used)
    return rows.select(
        *LOGICAL_KEY,
        years_used.alias("years_used"),
        baseline.alias("baseline"),
        coalesce(null_if_out_of_range("five_year_avg_pct"), baseline).alias(
            "average_filled"
        ),
    )


def month_ends(published: DataFrame) -> DataFrame:
    """Return each series' latest reading as of every month end, from its first month through its last."""
    month_idx = year("report_date") * 12 + month("report_date")
    months_to_next = coalesce(lead(month_idx).over(series_window()) - month_idx, lit(1))
    latest_per_month = (
        with_day_no(readings(published))
        .withColumn("months", months_to_next)
        .filter(col("months") > 0)
    )
    month_end = last_day(add_months("report_date", "step"))
    return latest_per_month.withColumn(
        "step", explode(sequence(lit(0), col("months") - 1))
    ).select(
        *SERIES_KEY,
        month_end.alias("month_end"),
        "report_date",
        "progress_pct",
        datediff(month_end, "report_date").alias("age_days"),
    )


def daily_values(published: DataFrame, max_gap_days: int = 28) -> DataFrame:
    """Resample each series to daily values by linear interpolation. Gaps over `max_gap_days` are not filled."""
    progress = col("progress_pct")
    gap_days = col("gap")
    day_offset = col("step")
    segments = with_day_no(readings(published)).withColumns(
        {
            "gap": lead("day_no").over(series_window()) - col("day_no"),
            "rise": lead(progress).over(series_window()) - progress,
        }
    )
    max_offset = when(gap_days <= max_gap_days, gap_days - 1).otherwise(0)
    return segments.withColumn("step", explode(sequence(lit(0), max_offset))).select(
        *SERIES_KEY,
        date_add("report_date", day_offset).alias("day"),
        when(day_offset == 0, progress)
        .otherwise(progress + col("rise") * day_offset / gap_days)
        .alias("progress_pct"),
        (day_offset == 0).alias("observed"),
    )


def pace_against_average(published: DataFrame) -> DataFrame:
    """Compare each state's progress with the five-year average and last year.

    States are ranked within each report by their gap to the average.
    """
    progress = col("progress_pct")
    gap = col("gap")
    rows = filter_state_readings(published).filter(is_in_range("five_year_avg_pct"))
    return rows.withColumn(
        "gap", difference(progress, col("five_year_avg_pct"))
    ).select(
        *LOGICAL_KEY,
        progress,
        gap,
        when(gap <= -GAP_THRESHOLD, "behind")
        .when(gap >= GAP_THRESHOLD, "ahead")
        .otherwise("on_pace")
        .alias("pace"),
        difference(progress, null_if_out_of_range("prev_year_pct")).alias("year_gap"),
        rank().over(Window.partitionBy(*REPORT_KEY).orderBy(gap)).alias("lag_rank"),
    )


def find_stalled_plantings(
    published: DataFrame,
    progress_range: tuple[float, float] = (0.05, 0.9),
    min_gain: float = 0.02,
    min_intervals: int = 2,
) -> DataFrame:
    """Find runs of consecutive weekly intervals in which an in-progress planting gained less than `min_gain`."""
    plantings = with_day_no(
        filter_state_readings(published).filter(col("activity") == "planting")
    )
    intervals = plantings.withColumns(
        {
            "from_date": lag("report_date").over(series_window()),
            "from_pct": lag("progress_pct").over(series_window()),
        }
    )
    is_stalled = (
        (datediff("report_date", "from_date") <= MAX_WEEKLY_GAP_DAYS)
        & col("from_pct").between(*progress_range)
        & (difference(col("progress_pct"), col("from_pct")) < min_gain)
    )
    # Gaps and islands: a new run begins when a stalled interval doesn't start where the previous one ended.
    starts_run = ~col("from_date").eqNullSafe(lag("report_date").over(series_window()))
    stalled = intervals.filter(is_stalled).withColumn("starts_run", starts_run)
    runs = (
        stalled.withColumn("run", count_if("starts_run").over(series_window()))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("from_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            count("*").cast("int").alias("steps"),
            min_by("from_pct", "day_no").alias("start_pct"),
            max_by("progress_pct", "day_no").alias("end_pct"),
        )
    )
    return runs.filter(col("steps") >= min_intervals).drop("activity", "run")
