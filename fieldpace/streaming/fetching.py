"""Incrementally maintained views over the streams of listing pages and completed downloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    struct,
    unix_micros,
)

from fieldpace.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, time_bucket
from fieldpace.operators.links import (
    PAGE_KEY,
    DISCOVERY_ORDER,
    Site,
    extract_report_links,
)
from fieldpace.streaming.runner import maintain_table, run_available_now


def maintain_link_registry(
    pages: DataFrame, output_dir: str, site: Site = Site()
) -> DataFrame:
    """Track each publisher's report URLs with their first title and first-seen and last-seen timestamps."""
    key_cols = ["publisher_id", "url"]
    registry = (
        extract_report_links(pages, site)
        .groupBy(*key_cols)
        .agg(
            F.min(struct(*DISCOVERY_ORDER, "title")).alias("first"),
            F.max("fetched_at").alias("last_seen"),
        )
        .select(
            *key_cols,
            "first.title",
            col("first.fetched_at").alias("first_seen"),
            "last_seen",
        )
    )
    return maintain_table(registry, key_cols, f"{output_dir}/link_register")


def maintain_download_sessions(
    downloads: DataFrame, output_dir: str, gap_seconds: int = 30 * 60
) -> DataFrame:
    """Sessionize downloads per publisher. An inactivity gap longer than `gap_seconds` ends a session.

    The stream aggregates into time buckets of `gap_seconds`, since a bucket can't contain two sessions.
    Adjacent buckets are merged into sessions on read. This lets a late download merge two sessions,
    and spreads a high-volume publisher across buckets, with at most one row per bucket.
    """
    key_cols = ["publisher_id", "slot"]
    events = downloads.select(
        "download_id",
        "publisher_id",
        "downloaded_at",
        col("path").endswith(".zip").alias("is_archive"),
    )
    totals = (
        events.dropDuplicates(["download_id"])
        .groupBy(
            "publisher_id", time_bucket("downloaded_at", gap_seconds).alias("slot")
        )
        .agg(
            F.min("downloaded_at").alias("started_at"),
            F.max("downloaded_at").alias("ended_at"),
            count("*").alias("downloads"),
            count_if("is_archive").alias("archives"),
        )
    )
    buckets = maintain_table(totals, key_cols, f"{output_dir}/download_slots")

    publisher_window = Window.partitionBy("publisher_id").orderBy("slot")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(publisher_window)
    )
    return (
        buckets.withColumn("starts_run", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("run", count_if("starts_run").over(publisher_window))
        .groupBy("publisher_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("downloads").alias("downloads"),
            F.sum("archives").alias("archives"),
        )
        .drop("run")
    )


def maintain_fetch_delays(
    pages: DataFrame,
    downloads: DataFrame,
    output_dir: str,
    within_seconds: int = SECONDS_PER_DAY,
    site: Site = Site(),
) -> DataFrame:
    """Join each report link on a fetched page to its downloads in the following `within_seconds`.

    The download's time bucket is part of the join key, and each link is exploded into the two buckets it can
    match. This limits join fan-out for URLs that are listed and downloaded frequently.
    """
    fetch_bucket = time_bucket("fetched_at", within_seconds)
    bucketed_links = (
        extract_report_links(pages, site)
        .select(*PAGE_KEY, "publisher_id", "url", "fetched_at")
        .dropDuplicates([*PAGE_KEY, "url"])
        .withColumn("slot", explode(array(fetch_bucket, fetch_bucket + 1)))
    )
    bucketed_downloads = (
        downloads.drop("path")
        .dropDuplicates(["download_id"])
        .withColumn("slot", time_bucket("downloaded_at", within_seconds))
    )
    delay = (
        unix_micros("downloaded_at") - unix_micros("fetched_at")
    ) / MICROS_PER_SECOND
    matches = (
        bucketed_links.join(bucketed_downloads, ["publisher_id", "url", "slot"])
        .filter(delay.between(0, within_seconds))
        .select(
            *PAGE_KEY,
            "download_id",
            "publisher_id",
            "url",
            "fetched_at",
            "downloaded_at",
            delay.alias("delay_seconds"),
        )
    )
    spark = pages.sparkSession
    job_dir = f"{output_dir}/fetch_delays"
    run_available_now(
        spark,
        matches.writeStream.format("parquet").option("path", f"{job_dir}/table"),
        job_dir,
    )
    return spark.read.schema(matches.schema).parquet(f"{job_dir}/table")
