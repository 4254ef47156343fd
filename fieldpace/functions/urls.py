"""Derive the download URL and local file name of a listed report."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    split_part,
    substring,
    when,
)

from fieldpace.functions.paths import base_name, has_workbook_extension
from fieldpace.functions.text import strip

# The listing sites serve an item's attachment at `<item>/@@download/file`.
DOWNLOAD_VIEW = "@@download"
DOWNLOAD_FIELD = "file"
MAX_FILE_NAME_TITLE_LENGTH = 80


def _strip_trailing_slashes(href: Column) -> Column:
    return rtrim(href, lit("/"))


def extract_stem(href: Column) -> Column:
    """Return the last non-empty segment of the href, without its final extension."""
    return regexp_replace(
        base_name(_strip_trailing_slashes(href)), r"(?s)(?<=.)\.[^.]++\z", ""
    )


def build_download_url(href: Column, origin: str) -> Column:
    """Build the absolute URL of the linked item's attachment."""
    attachment_href = concat(
        _strip_trailing_slashes(href), lit(f"/{DOWNLOAD_VIEW}/{DOWNLOAD_FIELD}")
    )
    return concat(
        when(href.startswith("http"), "").otherwise(origin),
        when(href.contains(DOWNLOAD_VIEW), href).otherwise(attachment_href),
    )


def extract_link_year(href: Column, fallback: Column) -> Column:
    """Extract a link's folder year: a four-digit segment, else any year from 2020 to 2039 in it, else `fallback`."""
    return coalesce(
        regexp_extract(href, "/([0-9]{4})/", 1).try_cast("int"),
        regexp_extract(href, "20[23][0-9]", 0).try_cast("int"),
        fallback,
    )


def build_safe_file_name(url: Column, title: Column) -> Column:
    """Build a sanitized workbook file name from the URL if it names a file, otherwise from the title."""

    def sanitize(text: Column) -> Column:
        return strip(regexp_replace(text, r"(?U)[^\p{L}\p{N}_\s.-]+", ""))

    segment_index = when(base_name(url).contains(DOWNLOAD_VIEW), -3).otherwise(-1)
    segment = sanitize(split_part(url, lit("/"), segment_index))
    name_from_title = substring(sanitize(title), 1, MAX_FILE_NAME_TITLE_LENGTH)
    name = when(segment.isin("", DOWNLOAD_FIELD), name_from_title).otherwise(segment)
    return concat(name, when(has_workbook_extension(name), "").otherwise(".xlsx"))
