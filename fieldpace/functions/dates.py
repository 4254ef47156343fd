"""Date and time expressions. None of them depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    lit,
    make_date,
    regexp_extract,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole `bucket_seconds` intervals between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def week_columns(report_date: Column) -> dict[str, Column]:
    """Return `week_start` and `week_end` for the seven days ending on the report date, regardless of weekday."""
    return {"week_start": date_sub(report_date, 6), "week_end": report_date}


def season_year(crop_season: Column | str) -> Column:
    """Extract the leading four-digit year from a season label: 2025 for `2025/26`, null for `atual`."""
    return regexp_extract(crop_season, r"\A[0-9]{4}", 0).try_cast("int")


def days_since_year_start(date: Column | str, year: Column | str) -> Column:
    """Return the days since 1 January of `year`. Unlike day-of-year, the count doesn't reset after December."""
    return datediff(date, make_date(year, lit(1), lit(1)))


def format_year_month(date: Column | str) -> Column:
    """Format the date as year and month, such as `2025-11`."""
    return date_format(date, "yyyy-MM")
