"""Merge batches of parsed records into the published table and track their revision history."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from fieldpace.functions.dates import utc_date
from fieldpace.functions.measures import is_in_range
from fieldpace.functions.paths import ingest_sort_keys
from fieldpace.operators.groups import first_per_group
from fieldpace.schemas import LOGICAL_KEY, MEASURE_NAMES, PUBLISHED_COLUMNS


def latest_valid(records: DataFrame) -> DataFrame:
    """Return the most recently loaded record per key among those with `progress_pct` in range."""
    newest_first = [column.desc() for column in (col("loaded_at"), *ingest_sort_keys())]
    return first_per_group(
        records.filter(is_in_range("progress_pct")), LOGICAL_KEY, newest_first
    )


def missing_rows(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the rows of `offered` whose keys aren't in `stored`, with `action` set to `inserted`."""
    # Avoid an anti-join: Spark would push it below the deduplication and shuffle every duplicate.
    joined = offered.join(
        stored.select(*LOGICAL_KEY, lit(True).alias("is_stored")), LOGICAL_KEY, "left"
    )
    return joined.filter(col("is_stored").isNull()).select(
        *PUBLISHED_COLUMNS, lit("inserted").alias("action")
    )


def corrected_rows(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the rows of `offered` to upsert. `action` is `inserted` for new keys and `updated` for changed measures."""
    before = col("before")
    joined = offered.join(
        stored.select(*LOGICAL_KEY, array(*MEASURE_NAMES).alias("before")),
        LOGICAL_KEY,
        "left",
    )
    action = when(before.isNull(), "inserted").when(
        before != array(*MEASURE_NAMES), "updated"
    )
    return joined.select(*PUBLISHED_COLUMNS, action.alias("action")).filter(
        col("action").isNotNull()
    )


def compute_changeset(stored: DataFrame, desired: DataFrame) -> DataFrame:
    """Return the rows to be `inserted`, `updated` or `deleted` to sync `stored` with `desired`, skipping `is_pinned` rows."""
    values = struct(*(name for name in PUBLISHED_COLUMNS if name not in LOGICAL_KEY))
    before, after = col("before"), col("after")
    joined = stored.select(*LOGICAL_KEY, "is_pinned", values.alias("before")).join(
        desired.select(*LOGICAL_KEY, values.alias("after")), LOGICAL_KEY, "full"
    )
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
        .alias("action")
    )
    changed = joined.filter(
        before.isNull() | (~col("is_pinned") & ~before.eqNullSafe(after))
    )
    changed = changed.select(
        *LOGICAL_KEY, coalesce(after, before).alias("values"), action
    )
    return changed.select(*LOGICAL_KEY, "values.*", "action").select(
        *PUBLISHED_COLUMNS, "action"
    )


def _drop_consecutive_duplicates(loads: DataFrame, window: WindowSpec) -> DataFrame:
    value = struct("progress_pct")
    return loads.withColumn(
        "is_change", ~value.eqNullSafe(lag(value).over(window))
    ).filter("is_change")


def revision_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of `progress_pct` per key, with a validity interval for each version.

    To limit skew, frequently reloaded keys are deduplicated per timestamp and then per day, in parallel.
    The final per-key window processes only actual changes and one load per day.
    """
    daily_window = Window.partitionBy(*LOGICAL_KEY, utc_date("loaded_at")).orderBy(
        "loaded_at"
    )
    key_window = Window.partitionBy(*LOGICAL_KEY).orderBy("loaded_at")
    loads = first_per_group(records, [*LOGICAL_KEY, "loaded_at"], ingest_sort_keys())
    changes = _drop_consecutive_duplicates(
        _drop_consecutive_duplicates(loads, daily_window), key_window
    )
    return changes.select(
        *LOGICAL_KEY,
        row_number().over(key_window).alias("version"),
        "progress_pct",
        "path",
        col("loaded_at").alias("valid_from"),
        lead("loaded_at").over(key_window).alias("valid_to"),
    )
