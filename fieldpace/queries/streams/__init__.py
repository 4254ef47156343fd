"""Streaming queries that update tables incrementally. Rerun a query with the same `output_dir` to resume it."""

from pyspark.sql import DataFrame, SparkSession

from fieldpace.sources.tables import stream_table
from fieldpace.storage import resolve_output_dir
from fieldpace.streaming import fetching, records


def stream_latest_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest progress per publisher, crop, activity and state."""
    return records.maintain_latest_progress(
        stream_table(spark, data_dir, "parsed_records"),
        resolve_output_dir(spark, output_dir),
    )


def stream_pace_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per series that falls ten percentage points behind its five-year average."""
    return records.maintain_pace_alerts(
        stream_table(spark, data_dir, "parsed_records"),
        resolve_output_dir(spark, output_dir),
    )


def stream_load_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of loaded, late and empty records per publisher."""
    return records.maintain_load_counts(
        stream_table(spark, data_dir, "parsed_records"),
        resolve_output_dir(spark, output_dir),
    )


def stream_new_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a registry of every report URL seen on a listing page."""
    return fetching.maintain_link_registry(
        stream_table(spark, data_dir, "listing_pages"),
        resolve_output_dir(spark, output_dir),
    )


def stream_download_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group completed downloads into sessions to monitor scheduled and forced refreshes."""
    return fetching.maintain_download_sessions(
        stream_table(spark, data_dir, "downloads"),
        resolve_output_dir(spark, output_dir),
    )


def stream_fetch_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the latency from listing to download for each report."""
    pages, downloads = (
        stream_table(spark, data_dir, name) for name in ("listing_pages", "downloads")
    )
    return fetching.maintain_fetch_delays(
        pages, downloads, resolve_output_dir(spark, output_dir)
    )
