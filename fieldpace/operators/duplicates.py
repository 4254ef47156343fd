"""Deduplicate records by logical key, and report duplicate counts and conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
)

from fieldpace.functions.paths import ingest_sort_keys
from fieldpace.operators.components import find_connected_components
from fieldpace.operators.groups import first_per_group, with_group_size_and_min
from fieldpace.schemas import FILE_KEY, LOGICAL_KEY, SHEET_ROW_KEY, TOPIC_KEY
from fieldpace.storage import stage


def keep_first(records: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Deduplicate by logical key, keeping the entire first record in ingest order even if a later file corrects it."""
    return first_per_group(records, LOGICAL_KEY, ingest_sort_keys(years))


def duplicate_counts(records: DataFrame) -> DataFrame:
    """Count each publisher's rows before and after `keep_first`, and how many dropped rows were replays of a source row."""
    rows_before = count("*")
    rows_after = count_distinct(*TOPIC_KEY)
    return records.groupBy("publisher_id").agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("dropped"),
        (rows_before - count_distinct("path", "row_idx")).alias("replayed"),
    )


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Return logical keys with conflicting `progress_pct` values, along with the value that `keep_first` keeps.

    A cheap aggregation finds the few conflicting keys first, so the distinct counts run only on their records.
    """
    value = col("progress_pct")
    has_conflict = (F.min(value) < F.max(value)) | (
        bool_or(value.isNull()) & bool_or(value.isNotNull())
    )
    conflicting_keys = (
        records.groupBy(*LOGICAL_KEY)
        .agg(has_conflict.alias("disagree"))
        .filter("disagree")
        .drop("disagree")
    )
    ingest_order = struct(*ingest_sort_keys())
    # Repartition after the join: Spark splits a skewed join only if nothing downstream relies on its partitioning.
    return (
        records.join(stage(conflicting_keys), LOGICAL_KEY, "left_semi")
        .select(*LOGICAL_KEY, "path", "row_idx", value)
        .repartition(*SHEET_ROW_KEY)
        .distinct()
        .groupBy(*LOGICAL_KEY)
        .agg(
            count("*").alias("records"),
            count_distinct("path").alias("files"),
            (count_distinct(value) + bool_or(value.isNull()).cast("int")).alias(
                "versions"
            ),
            min_by(value, ingest_order).alias("kept_pct"),
            min_by("path", ingest_order).alias("kept_path"),
            F.min(value).alias("min_pct"),
            F.max(value).alias("max_pct"),
        )
    )


def group_files_by_shared_keys(records: DataFrame) -> DataFrame:
    """Group each publisher's files that share logical keys, directly or transitively.

    For each key, every file gets an edge to the file with the minimum path. This yields the same
    connected components as linking all pairs, with only one edge per file.
    """
    shared_keys = (
        records.groupBy(*LOGICAL_KEY)
        .agg(F.min("path").alias("other"), F.max("path").alias("greatest"))
        .filter(col("other") < col("greatest"))
        .drop("greatest")
    )
    edges = records.join(stage(shared_keys), LOGICAL_KEY).select(*FILE_KEY, "other")
    components = find_connected_components(
        edges.filter(col("path") != col("other")).distinct()
    )
    components_with_size = with_group_size_and_min(
        components, ["publisher_id", "least"], "path"
    )
    files = (
        records.select(*FILE_KEY)
        .distinct()
        .join(components_with_size, FILE_KEY, "left")
    )
    return files.select(
        *FILE_KEY,
        coalesce("least", "path").alias("family_path"),
        coalesce("group_size", lit(1)).alias("family_size"),
    )
