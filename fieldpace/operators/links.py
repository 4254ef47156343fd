"""Extract links from stored listing pages.

These transformations are stateless, so they work in both batch and streaming queries. Duplicate pages
produce duplicate links; deduplicate after extraction, as links are far cheaper to shuffle than pages.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, posexplode, when, year

from fieldpace.functions.dates import utc_date
from fieldpace.functions.html import (
    extract_anchor_text,
    extract_anchors,
    decode_entities,
)
from fieldpace.functions.urls import (
    build_download_url,
    extract_link_year,
    build_safe_file_name,
    extract_stem,
)

PAGE_KEY = ["listing_id", "page_no"]
LINK_KEY = [*PAGE_KEY, "link_pos"]
# The order in which links were discovered across crawls.
DISCOVERY_ORDER = ["fetched_at", *LINK_KEY]


@dataclass(frozen=True)
class Site:
    """Crawl settings for a listing site.

    Relative links are resolved against `origin`, a report link's href contains `link_text`
    (case-insensitive), and a crawl covers at most `page_limit` pages.
    """

    origin: str = "https://portal.example"
    link_text: str = "plantio-e-colheita"
    page_limit: int = 50


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per link, with its position on the page, `href` and `title`."""
    anchors = pages.select(
        *PAGE_KEY,
        "publisher_id",
        "fetched_at",
        posexplode(extract_anchors("html")).alias("index", "anchor")
    )
    anchor = col("anchor")
    href = col("href")
    text = col("text")
    links = anchors.withColumns(
        {
            "href": decode_entities(anchor["raw_href"]),
            "text": extract_anchor_text(anchor["source"]),
        }
    )
    with_titles = links.withColumns(
        {
            "link_pos": col("index") + 1,
            "title": when(text == "", extract_stem(href)).otherwise(text),
        }
    )
    return with_titles.drop("index", "anchor", "text")


def extract_report_links(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return the report links, each with its download `url`, `year` folder and `file_name`."""
    href = col("href")
    links = extract_page_links(pages).filter(
        lower(href).contains(site.link_text.lower())
    )
    resolved = links.withColumns(
        {
            "url": build_download_url(href, site.origin),
            "year": extract_link_year(href, year(utc_date("fetched_at"))),
        }
    )
    return resolved.withColumn(
        "file_name", build_safe_file_name(col("url"), col("title"))
    )
