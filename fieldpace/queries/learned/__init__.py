"""Queries that train models on the published table and report evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldpace.models import forecasts, shapes, suspects
from fieldpace.plans.reports import write_and_log_report
from fieldpace.sources.tables import read_table
from fieldpace.storage import resolve_output_dir

# Train/test split: forecasts train on reports before this date and predict on or after it.
CUTOFF = date(2026, 1, 1)


def _read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_progress")


def forecast_next_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each series' progress a week ahead."""
    predictions, metrics = forecasts.forecast_next_week(
        _read_published(spark, data_dir), cutoff
    )
    write_and_log_report(
        metrics, resolve_output_dir(spark, output_dir), "next_week_scores"
    )
    return predictions


def forecast_finish_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast the days remaining until 90 percent once a planting or harvest is half complete."""
    predictions, metrics = forecasts.forecast_finish_date(
        _read_published(spark, data_dir), cutoff
    )
    write_and_log_report(
        metrics, resolve_output_dir(spark, output_dir), "finish_date_scores"
    )
    return predictions


def predict_falling_behind(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Estimate the probability that planting will be ten percentage points behind last year in two weeks."""
    predictions, metrics = forecasts.predict_falling_behind(
        _read_published(spark, data_dir), cutoff
    )
    write_and_log_report(
        metrics, resolve_output_dir(spark, output_dir), "falling_behind_scores"
    )
    return predictions


def cluster_season_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group completed planting and harvest series into five clusters by curve shape."""
    series, clusters = shapes.cluster_shapes(_read_published(spark, data_dir))
    write_and_log_report(
        clusters, resolve_output_dir(spark, output_dir), "season_shapes"
    )
    return series


def suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank in-range anomalies that are likely data entry or parsing errors."""
    return suspects.suspect_values(_read_published(spark, data_dir))
