"""Maintain the download ledger, which records the latest download path and time per publisher and URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    desc,
    from_json,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    struct,
    translate,
    when,
)

from fieldpace.operators.groups import broadcast_if_small, first_per_group
from fieldpace.schemas import FILE_KEY

ENTRY_KEY = ["publisher_id", "url"]

# Entries are parsed individually so that a schema mismatch in one doesn't invalidate the others.
_BODY_SCHEMA = "downloaded map<string, string>"
_ENTRY_SCHEMA = "path string, timestamp string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Captures date, hours, minutes, optional seconds and offset, in ISO 8601 extended or basic (no separators) format.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)\z"


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset. A plain Spark cast would also accept `2025`."""
    extended = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6$7")
    with_seconds = regexp_replace(extended, r":(?!\d)", ":00")
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        translate(with_seconds, ",", ".").try_cast("timestamp"),
    )


def _is_valid_json(body_col: str) -> Column:
    """Check whether the column contains exactly one JSON value.

    Spark returns partial results on a parse error and ignores trailing text, so the body is followed
    by a sentinel field that is only reached if the whole body parses. The check runs both inside an
    object and inside an array, because no trailing text is valid in both.
    """

    def parses_completely(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit('{"body":' + prefix), body_col, lit(suffix + ',"complete":true}')
        )
        parsed = from_json(
            wrapped, "complete boolean, unparsed string", _STRICT_JSON_OPTIONS
        )
        return parsed.eqNullSafe(
            struct(
                lit(True).alias("complete"), lit(None).cast("string").alias("unparsed")
            )
        )

    return parses_completely("", "") & parses_completely("[", "]")


def find_malformed_ledgers(ledger_files: DataFrame) -> DataFrame:
    """Return the stored ledgers that aren't valid JSON, including their text so that they can be repaired."""
    return ledger_files.filter(col("body").isNotNull() & ~_is_valid_json("body"))


def parse_ledger_entries(ledger_files: DataFrame) -> DataFrame:
    """Flatten the nested JSON ledgers to one row per URL. A malformed ledger is treated as empty."""
    downloaded = from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)["downloaded"]
    entries = ledger_files.filter(_is_valid_json("body")).select(
        "publisher_id", posexplode(downloaded).alias("place", "url", "entry")
    )
    latest = first_per_group(entries, ENTRY_KEY, [desc("place")]).withColumn(
        "entry", from_json("entry", _ENTRY_SCHEMA)
    )
    return latest.select(
        *ENTRY_KEY,
        "entry.path",
        _parse_iso_timestamp(col("entry.timestamp")).alias("downloaded_at")
    )


def filter_newer_entries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter the staged output of `merge_downloads` to entries that are new or supersede the stored entry.

    When `incoming` is small enough to broadcast, the stored ledger is scanned but not shuffled.
    """
    version = struct("downloaded_at", "download_id")
    existing = stored.join(
        broadcast_if_small(incoming.select(*ENTRY_KEY)), ENTRY_KEY, "left_semi"
    )
    joined = incoming.join(
        existing.select(*ENTRY_KEY, version.alias("rival")), ENTRY_KEY, "left"
    )
    is_new = col("rival").isNull()
    action = when(~is_new & (col("action") == "inserted"), "updated").otherwise(
        col("action")
    )
    return (
        joined.filter(is_new | (version > col("rival")))
        .withColumn("action", action)
        .drop("rival")
    )


def merge_downloads(entries: DataFrame, downloads: DataFrame) -> DataFrame:
    """Upsert downloads into the stored entries, keeping the latest per URL. Downloads take precedence on ties.

    `action` is `inserted`, `updated` or `kept`, and `download_id` is null when the stored entry is kept.
    """
    stored = entries.select(*ENTRY_KEY, "path", "downloaded_at")
    is_stored = col("download_id").isNull()
    # Nulls sort first, so a null timestamp ranks as oldest and a stored entry (null download_id) loses ties.
    merged = (
        stored.unionByName(downloads, allowMissingColumns=True)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.max(struct("downloaded_at", "download_id", "path")).alias("latest"),
            bool_or(is_stored).alias("was_stored"),
        )
        .select(*ENTRY_KEY, "latest.*", "was_stored")
    )
    action = (
        when(is_stored, "kept").when(col("was_stored"), "updated").otherwise("inserted")
    )
    return merged.select(
        *ENTRY_KEY, "path", "downloaded_at", "download_id", action.alias("action")
    )


def reconcile(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each path as `matched`, `missing` (logged but not landed) or `unlogged` (landed but not logged)."""
    logged = (
        ledger.filter(col("path").isNotNull())
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("urls"), F.max("downloaded_at").alias("last_download"))
    )
    landed = files.select(
        *FILE_KEY, octet_length("content").cast("long").alias("size_bytes")
    )
    status = (
        when(col("size_bytes").isNull(), "missing")
        .when(col("urls") == 0, "unlogged")
        .otherwise("matched")
    )
    return (
        logged.join(landed, FILE_KEY, "full")
        .fillna(0, ["urls"])
        .withColumn("status", status)
    )
