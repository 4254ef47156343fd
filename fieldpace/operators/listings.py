"""Replay stored crawls to determine the reports each found, where it stopped, and what changed since the previous one.

A crawl reads pages sequentially from 0 until one is missing, has failed or adds no new report.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    lit,
    struct,
    when,
)

from fieldpace.operators.groups import first_per_group
from fieldpace.operators.links import LINK_KEY, PAGE_KEY, Site, extract_report_links
from fieldpace.operators.ranking import with_global_row_number

MANIFEST_COLUMNS = [
    "listing_id",
    "url",
    "publisher_id",
    "page_no",
    "link_pos",
    "title",
    "year",
    "file_name",
]


def _is_within_page_limit(site: Site) -> Column:
    return col("page_no").between(0, site.page_limit - 1)


def deduplicate_report_links(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return the first occurrence of each report URL per listing, with its occurrence count as `sightings`."""
    return (
        extract_report_links(pages, site)
        .select(*LINK_KEY, "url", "title")
        .distinct()
        .groupBy("listing_id", "url")
        .agg(
            F.min(struct("page_no", "link_pos", "title")).alias("first"),
            count("*").alias("sightings"),
        )
        .select("listing_id", "url", "first.*", "sightings")
    )


def find_reachable_reports(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return the first occurrence of each report URL on the pages that its crawl reaches.

    Missing and failed pages add no new links, so a page is reachable if and only if every earlier
    page contains a new URL. Each window partition covers at most `page_limit` pages.
    """
    links = extract_report_links(pages.filter(_is_within_page_limit(site)), site)
    first_occurrences = first_per_group(
        links, ["listing_id", "url"], ["page_no", "link_pos"]
    )
    prior_pages_with_new_links = (
        dense_rank().over(Window.partitionBy("listing_id").orderBy("page_no")) - 1
    )
    reachable = first_occurrences.withColumn(
        "is_reached", prior_pages_with_new_links == col("page_no")
    ).filter("is_reached")
    return reachable.select(*MANIFEST_COLUMNS, "fetched_at")


def find_crawl_cutoffs(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return where and why each listing's crawl stops, with counts of the report URLs found and missed."""
    # Pages outside the limit share one bucket, so any listing aggregates to at most `page_limit` + 1 rows.
    page_bucket = when(_is_within_page_limit(site), col("page_no")).otherwise(
        site.page_limit
    )
    first_pages = (
        extract_report_links(pages, site)
        .groupBy("listing_id", "url")
        .agg(F.min(page_bucket).alias("page_no"))
    )
    page_statuses = pages.select(
        "listing_id", page_bucket.alias("page_no"), col("html").isNull().alias("failed")
    )
    per_page = (
        page_statuses.unionByName(first_pages, allowMissingColumns=True)
        .groupBy(*PAGE_KEY)
        .agg(bool_or("failed").alias("failed"), count("url").alias("new_links"))
    )
    page_no = col("page_no")
    new_links = col("new_links")
    prior_pages_window = (
        Window.partitionBy("listing_id")
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_page = per_page.withColumn(
        "is_reached", count_if(new_links > 0).over(prior_pages_window) == page_no
    )
    is_kept = col("is_reached") & (new_links > 0) & (page_no < site.page_limit)
    page_stop_reason = when(
        col("is_reached") & ~is_kept,
        when(col("failed"), "failed").otherwise("no_new_links"),
    )
    pages_kept = count_if(is_kept).cast("int")
    stop_reason = coalesce(
        when(pages_kept == site.page_limit, "limit"),
        F.max(page_stop_reason),
        lit("missing"),
    )
    return per_page.groupBy("listing_id").agg(
        pages_kept.alias("pages_kept"),
        stop_reason.alias("stop_reason"),
        F.sum(when(is_kept, new_links).otherwise(0)).alias("links_found"),
        F.sum(when(is_kept, 0).otherwise(new_links)).alias("links_missed"),
    )


def summarise_crawls(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count the stored pages, failed pages and manifest reports of each listing."""
    page_statuses = pages.groupBy(*PAGE_KEY).agg(
        bool_or(col("html").isNull()).alias("failed")
    )
    page_counts = page_statuses.groupBy("listing_id").agg(
        count("*").alias("pages"), count_if("failed").alias("failed_pages")
    )
    link_counts = manifest.groupBy("listing_id").agg(count("*").alias("links_found"))
    return page_counts.join(link_counts, "listing_id", "left").fillna(
        0, ["links_found"]
    )


def pair_consecutive_listings(pages: DataFrame) -> DataFrame:
    """Pair each listing with its publisher's previous one as `previous_id`, omitting each publisher's first listing."""
    listings = pages.groupBy("listing_id").agg(
        F.min("publisher_id").alias("publisher_id"),
        F.min("fetched_at").alias("fetched_at"),
    )
    numbered = with_global_row_number(
        listings, ["publisher_id", "fetched_at", "listing_id"]
    )
    previous = numbered.select(
        "publisher_id",
        (col("position") + 1).alias("position"),
        col("listing_id").alias("previous_id"),
    )
    return numbered.join(previous, ["publisher_id", "position"]).select(
        "listing_id", "publisher_id", "previous_id"
    )


def listing_changes(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return the reports `added`, `removed` or `retitled` between consecutive crawls of a publisher.

    Each report is joined to both comparisons involving its listing, so pages are parsed only once.
    """
    comparisons = pair_consecutive_listings(pages).withColumn(
        "source_id", explode(array("previous_id", "listing_id"))
    )
    reports = find_reachable_reports(pages, site).select(
        col("listing_id").alias("source_id"), "url", "title"
    )

    def get_title(listing_id_col: str) -> Column:
        return F.max(when(col("source_id") == col(listing_id_col), col("title")))

    group_keys = ["listing_id", "url", "publisher_id", "previous_id"]
    title_pairs = (
        reports.join(comparisons, "source_id")
        .groupBy(*group_keys)
        .agg(
            get_title("previous_id").alias("old_title"),
            get_title("listing_id").alias("new_title"),
        )
    )
    old_title = col("old_title")
    new_title = col("new_title")
    change = (
        when(old_title.isNull(), "added")
        .when(new_title.isNull(), "removed")
        .otherwise("retitled")
    )
    return title_pairs.filter(~old_title.eqNullSafe(new_title)).select(
        *group_keys, change.alias("change"), old_title, new_title
    )
