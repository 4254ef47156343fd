"""Queries that extract report links from stored listing pages and plan downloads."""

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators import listings
from fieldpace.operators.links import (
    LINK_KEY,
    PAGE_KEY,
    Site,
    extract_page_links,
    extract_report_links,
)
from fieldpace.plans import fetching
from fieldpace.schemas import FILE_KEY
from fieldpace.sources.tables import read_table, ensure_min_partitions
from fieldpace.storage import resolve_output_dir
from fieldpace.vocabulary import Vocabulary


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "listing_pages"), PAGE_KEY)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link with its title and position on the page."""
    return (
        extract_page_links(_read_pages(spark, data_dir))
        .select(*LINK_KEY, "href", "title")
        .distinct()
    )


def resolve_download_urls(
    spark: SparkSession, data_dir: str, site: Site = Site()
) -> DataFrame:
    """Resolve the download URL and year of each report link."""
    return (
        extract_report_links(_read_pages(spark, data_dir), site)
        .select(*LINK_KEY, "href", "url", "year")
        .distinct()
    )


def safe_filenames(
    spark: SparkSession, data_dir: str, site: Site = Site()
) -> DataFrame:
    """Derive a sanitised file name for each report link."""
    return (
        extract_report_links(_read_pages(spark, data_dir), site)
        .select(*LINK_KEY, "url", "title", "file_name")
        .distinct()
    )


def distinct_links(
    spark: SparkSession, data_dir: str, site: Site = Site()
) -> DataFrame:
    """Deduplicate report URLs per crawl, keeping the first occurrence and an occurrence count."""
    return listings.deduplicate_report_links(_read_pages(spark, data_dir), site)


def listing_cutoff(
    spark: SparkSession, data_dir: str, site: Site = Site()
) -> DataFrame:
    """Return each crawl's cutoff, stop reason and number of reports missed as a result."""
    return listings.find_crawl_cutoffs(_read_pages(spark, data_dir), site)


def listing_changes(
    spark: SparkSession, data_dir: str, site: Site = Site()
) -> DataFrame:
    """Find reports added, removed or retitled between each publisher's consecutive crawls."""
    return listings.listing_changes(_read_pages(spark, data_dir), site)


def discover_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: Site = Site(),
) -> DataFrame:
    """Write and return the manifest of report downloads, with title, year and file name."""
    return fetching.write_manifest(
        _read_pages(spark, data_dir), resolve_output_dir(spark, output_dir), site
    )


def pending_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    site: Site = Site(),
) -> DataFrame:
    """Plan the weekly downloads: which reports have landed, need fetching or have a path collision."""
    files = read_table(spark, data_dir, "raw_files")
    return fetching.write_fetch_list(
        _read_pages(spark, data_dir),
        files,
        resolve_output_dir(spark, output_dir),
        force,
        site,
    )


def trace_reports(spark: SparkSession, data_dir: str, site: Site = Site()) -> DataFrame:
    """Trace each listed report's lineage from link to published table, identifying any stage that dropped it."""
    downloads = read_table(spark, data_dir, "downloads")
    files = ensure_min_partitions(read_table(spark, data_dir, "raw_files"), FILE_KEY)
    return fetching.trace_reports(
        _read_pages(spark, data_dir),
        downloads,
        files,
        Vocabulary.read(spark, data_dir),
        site,
    )
