"""Column expressions for paths in a publisher's file tree, such as `2023.zip` or `2025/week 01.xlsx`."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    left,
    lit,
    regexp_like,
    replace,
    right,
    substring_index,
)

from fieldpace.functions.text import regexp_extract_or_null


def base_name(path: Column | str) -> Column:
    """Return the path segment after the last slash."""
    return substring_index(path, "/", -1)


def get_top_level_folder(path: Column | str) -> Column:
    """Return the path segment before the first slash."""
    return substring_index(path, "/", 1)


def folder_year(path: Column | str) -> Column:
    """Extract the year from a path at any depth under a top-level year folder, or null for any other path."""
    return regexp_extract_or_null(path, r"\A([0-9]{4})/").try_cast("int")


def archive_year(path: Column | str) -> Column:
    """Extract the year from a yearly archive path, `<year>.zip`, or null for any other path."""
    return regexp_extract_or_null(path, r"\A([0-9]{4})\.zip\z").try_cast("int")


def get_archive_path(path: Column | str) -> Column:
    """Return the `<year>.zip` path for a yearly archive or one of its members."""
    return concat(left(path, lit(4)), lit(".zip"))


def matches_years(path: str, years: Iterable[int] | None) -> Column:
    """Check whether the path is the archive, or is in the folder, of one of `years`. With no years, all paths match.

    The predicates are simple comparisons, so they can be pushed down to Parquet to skip row groups.
    """
    conditions = [
        (col(path) == f"{year}.zip") | col(path).startswith(f"{year}/")
        for year in years or ()
    ]
    return reduce(or_, conditions) if conditions else lit(True)


def has_workbook_extension(path: Column | str) -> Column:
    """Check whether the path ends in `.xlsx`, ignoring case."""
    return regexp_like(right(path, lit(5)), lit(r"(?i)\.xlsx"))


def is_year_folder_workbook(path: str) -> Column:
    """Check whether the path is an `.xlsx` file directly in a year folder, marking that year as already unpacked."""
    return col(path).rlike(r"\A[0-9]{4}/[^/]*\z") & has_workbook_extension(path)


def is_workbook(path: Column | str) -> Column:
    """Check whether the path is a workbook to parse, excluding lock files (`~`) and hidden files (`.`)."""
    return has_workbook_extension(path) & ~left(base_name(path), lit(1)).isin("~", ".")


def path_order(path: Column | str) -> Column:
    """Return a sort key that compares paths segment by segment, so `a/x` precedes `a - x`.

    Slashes are replaced with NUL, which can't appear in a file name and sorts before every other character.
    """
    return replace(path, lit("/"), lit("\0"))


def file_sort_keys(years: list[int] | None = None) -> list[Column]:
    """Return the sort keys for ingesting a publisher's files: position in `years`, if given, then path."""
    year_keys = [array_position(lit(years), folder_year("path"))] if years else []
    return [*year_keys, path_order("path")]


def ingest_sort_keys(years: list[int] | None = None) -> list[Column]:
    """Return the sort keys that determine which duplicate record comes first: file order, then sheet row."""
    return [*file_sort_keys(years), col("row_idx")]
