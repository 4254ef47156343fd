"""Time series queries over weekly planting and harvest progress."""

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators import curves, repairs, series
from fieldpace.plans.reports import write_and_log_report
from fieldpace.sources.formats import save
from fieldpace.sources.tables import read_table
from fieldpace.storage import resolve_output_dir


def _read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_progress")


def weekly_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of progress between consecutive reports and flag decreases."""
    return series.weekly_gains(_read_published(spark, data_dir))


def prev_week_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unannounced revisions, where a report's previous-week value differs from the one originally published."""
    return series.prev_week_revisions(_read_published(spark, data_dir))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in weekly series that need backfilling."""
    return series.missing_weeks(_read_published(spark, data_dir))


def five_year_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the same week of prior years for rows without a reported five-year average."""
    return series.same_week_baseline(_read_published(spark, data_dir))


def month_end_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest known progress as of every month end."""
    return series.month_ends(_read_published(spark, data_dir))


def daily_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample weekly readings to daily values for joining with price or weather data."""
    return series.daily_values(_read_published(spark, data_dir))


def monotone_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each series monotonically non-decreasing with minimal changes to the readings."""
    return curves.enforce_monotonicity(_read_published(spark, data_dir))


def pace_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify progress ten percentage points behind or ahead of the five-year average."""
    return series.pace_against_average(_read_published(spark, data_dir))


def stalled_planting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which planting was under way but made little progress."""
    return series.find_stalled_plantings(_read_published(spark, data_dir))


def fit_progress_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve to each series and return its midpoint and growth rate."""
    return curves.fit_logistic_curves(_read_published(spark, data_dir))


def season_label_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows split from their series by a nonstandard season label and return the corrected label."""
    return repairs.find_nonstandard_season_labels(_read_published(spark, data_dir))


def recovered_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing and invalid readings from the next report's previous-week value."""
    return repairs.recover_missing_readings(_read_published(spark, data_dir))


def dropped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete series missing from later reports, e.g. because a label is no longer recognised."""
    return repairs.dropped_series(_read_published(spark, data_dir))


def repair_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a copy of the table with split series merged, invalid values removed and gaps filled."""
    repaired, repair_counts = repairs.repair_table(_read_published(spark, data_dir))
    output_dir = resolve_output_dir(spark, output_dir)
    write_and_log_report(repair_counts, output_dir, "repairs")
    return save(repaired, output_dir, "repaired_progress")
