"""The persisted table shared by backfills, updates, merges, corrections and exports, along with its source data.

State is stored under `<output>/state` as four tables (parts) that are committed atomically:

- `table`: one row per logical key, with the command that last modified it (`changed_by`) and the `action` applied
- `records`: all parsed records, so that a withdrawn record can be replaced by its next duplicate
- `opened`: parsed and unreadable files, with their `origin`, `months` and labels
- `landed`: landed files that have already been processed

Commands write only the rows they change. The first two parts are partitioned by month, and commands read only the
partitions that contain their rows. Compaction does not rewrite unchanged partitions.
"""

from collections.abc import Callable, Collection, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from fieldpace.concurrency import run_concurrently
from fieldpace.operators.groups import broadcast_if_small, prepare_hash_join_keys
from fieldpace.schemas import (
    FILE_KEY,
    LANDINGS_SCHEMA,
    LOCATED_RECORDS_SCHEMA,
    LOGICAL_KEY,
    OPENED_FILES_SCHEMA,
    PUBLISHED_SCHEMA,
    PUBLISHED_COLUMNS,
)
from fieldpace.sources.formats import create_empty_df
from fieldpace.sources.months import (
    repartition_by_month,
    month_partition_path,
    read_months,
    list_month_partitions,
    configure_monthly_writes,
)
from fieldpace.sources.stored import (
    CHANGES,
    COMPACTED,
    FULL,
    MAX_CHANGES,
    Version,
    VersionLog,
)
from fieldpace.storage import exists, list_names, touch


class _TableSpec(NamedTuple):
    schema: str
    # A row is superseded when its `key` appears in a later version of the `keyed_in` part.
    key: list[str]
    keyed_in: str
    # SQL predicate that distinguishes live rows from tombstones.
    is_present: str = "true"
    # SQL predicate for later rows that can supersede a live row. Inserts only occur for keys with no live row.
    supersedes: str = "true"


_TABLE_SCHEMA = f"{PUBLISHED_SCHEMA}, changed_by string, action string"
_TABLE_SPECS = {
    "table": _TableSpec(
        _TABLE_SCHEMA,
        LOGICAL_KEY,
        "table",
        "action <> 'deleted'",
        "action <> 'inserted'",
    ),
    "records": _TableSpec(LOCATED_RECORDS_SCHEMA, FILE_KEY, "opened"),
    "opened": _TableSpec(OPENED_FILES_SCHEMA, FILE_KEY, "opened", "origin IS NOT NULL"),
    "landed": _TableSpec(LANDINGS_SCHEMA, FILE_KEY, "landed"),
}
_MONTH_PARTITIONED_TABLES = ("table", "records")
_READ_SETTINGS_PREFIX = "_read-with-"


class Dataset:
    """Versioned state in an output directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = str(output_dir)
        self.versions = VersionLog(spark, f"{output_dir}/state")

    def read(
        self, part: str = "table", months: Collection[str] | None = None
    ) -> DataFrame:
        """Return a part's current rows, optionally limited to the given month partitions."""
        return self._present(part, months).drop("version")

    def rows_for(
        self, keys_df: DataFrame, months: Collection[str], part: str = "table"
    ) -> DataFrame:
        """Return the current rows in `months` that match the logical keys of `keys_df`, a materialized table."""
        keys_df = prepare_hash_join_keys(keys_df.select(*LOGICAL_KEY), LOGICAL_KEY)
        return self.read(part, months).join(keys_df, LOGICAL_KEY, "left_semi")

    def stored_rows(self, months: Collection[str]) -> int:
        """Count the rows stored in the table's files for these months, including superseded rows."""
        return self._stored("table", self.versions.live(), months).count()

    def actions_since(self, number: int | None) -> DataFrame:
        """Return current rows with their latest `action` after version `number` (or `kept`), plus rows deleted since."""
        since_version = -1 if number is None else number
        is_new = col("version") > since_version
        newer_versions = [v for v in self.versions.live() if v.number > since_version]
        deleted_df = self._current("table", newer_versions).filter(
            is_new & ~expr(_TABLE_SPECS["table"].is_present)
        )
        df = self._present("table").union(deleted_df)
        return df.select(
            *PUBLISHED_COLUMNS,
            when(is_new, col("action")).otherwise("kept").alias("action"),
        )

    def months_changed(self, versions: list[Version]) -> set[str]:
        """Return the table's month partitions that were modified by these versions."""
        return {
            month
            for path in self._paths("table", versions)
            for month in list_month_partitions(self.spark, path)
        }

    def readings(self) -> set[str] | None:
        """Return the recorded read settings that reproduce every opened file's records, or None if there are no files."""
        paths = self._paths("opened", self.versions.live())
        if not paths:
            return None
        return {
            name.removeprefix(_READ_SETTINGS_PREFIX)
            for name in list_names(self.spark, paths[-1])
            if name.startswith(_READ_SETTINGS_PREFIX)
        }

    def note_reading(self, read_settings: str) -> None:
        """Add a marker to `readings`. Opening more files invalidates it, so an interrupted job leaves no stale marker."""
        for path in self._paths("opened", self.versions.live())[-1:]:
            touch(self.spark, f"{path}/{_READ_SETTINGS_PREFIX}{read_settings}")

    def replace(self, alongside: Iterable[Callable] = (), **parts: DataFrame) -> None:
        """Replace all state with these parts. A part with a `month` column is assumed to be partitioned by it already."""
        self._commit(FULL, parts, alongside)

    def change(self, alongside: Iterable[Callable] = (), **parts: DataFrame) -> None:
        """Upsert or delete rows in these parts, committing only if the `alongside` actions also succeed.

        A table row's `action` may be `inserted` only if its key has no live row.
        """
        self._commit(CHANGES, parts, alongside)

    def compact(self) -> bool:
        """Compact the deltas once enough accumulate, to bound merge-on-read cost. Return True if compaction ran.

        Only the affected month partitions are read and rewritten, so the cost doesn't grow with the table's history.
        """
        versions = self.versions.live()
        if len(versions) <= MAX_CHANGES:
            return False
        changes = [version for version in versions if version.kind == CHANGES]
        recorded_settings = self.readings() or ()
        months = self.months_changed(changes) | self._months_parsed(changes)
        self._commit(
            COMPACTED,
            {part: self._current(part, versions, months) for part in _TABLE_SPECS},
            (),
            months,
        )
        for read_settings in recorded_settings:
            self.note_reading(read_settings)
        return True

    def _months_parsed(self, changes: list[Version]) -> set[str]:
        """Return months with added or removed records, including discarded duplicates that never affected the table."""
        changed_files_df = broadcast_if_small(
            self._stored("opened", changes, None).select(*FILE_KEY)
        )
        file_versions_df = self._stored("opened", self.versions.live(), None).join(
            changed_files_df, FILE_KEY, "left_semi"
        )
        return {
            month
            for (month,) in file_versions_df.select(explode("months"))
            .distinct()
            .collect()
        }

    def _present(self, part: str, months: Collection[str] | None = None) -> DataFrame:
        *_, is_present, supersedes = _TABLE_SPECS[part]
        return self._current(part, self.versions.live(), months, supersedes).filter(
            is_present
        )

    def _current(
        self,
        part: str,
        versions: list[Version],
        months: Collection[str] | None = None,
        supersedes: str = "true",
    ) -> DataFrame:
        _, key_cols, keyed_in, *_ = _TABLE_SPECS[part]
        df = self._stored(part, versions, months)
        if len(versions) < 2:
            return df
        later_df = self._stored(keyed_in, versions[1:], months).filter(supersedes)
        later_df = later_df.select(
            *(col(name).alias(f"later_{name}") for name in (*key_cols, "version"))
        )
        later_df = (
            prepare_hash_join_keys(later_df, later_df.columns[:-1])
            if key_cols == LOGICAL_KEY
            else broadcast_if_small(later_df)
        )
        key_conditions = [col(name) == col(f"later_{name}") for name in key_cols]
        return df.join(
            later_df,
            [*key_conditions, col("version") < col("later_version")],
            "left_anti",
        )

    def _paths(self, part: str, versions: list[Version]) -> list[str]:
        paths = (
            f"{self.versions.folder}/{version.name}/{part}" for version in versions
        )
        return [path for path in paths if exists(self.spark, path)]

    def _layers(self, version: Version) -> list[Version]:
        """Return the versions that hold a snapshot's partitions: the last full write and subsequent compactions."""
        snapshots = [
            v
            for v in self.versions.history()
            if v.kind != CHANGES and v.number <= version.number
        ]
        return snapshots[
            max((i for i, v in enumerate(snapshots) if v.kind == FULL), default=0) :
        ]

    def _stored(
        self, part: str, versions: list[Version], months: Collection[str] | None
    ) -> DataFrame:
        schema = f"{_TABLE_SPECS[part].schema}, version bigint"
        if part in _MONTH_PARTITIONED_TABLES:
            changes = [version for version in versions if version.kind == CHANGES]
            layers = [
                layer
                for version in versions
                if version.kind != CHANGES
                for layer in self._layers(version)
            ]
            return read_months(
                self.spark,
                self._paths(part, changes),
                schema,
                months,
                self._paths(part, layers),
            )
        paths = self._paths(part, versions)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _commit(
        self,
        kind: str,
        parts: dict[str, DataFrame],
        alongside: Iterable[Callable],
        replacing: Collection[str] = (),
    ) -> None:
        """Commit a new version. Every month in `replacing` gets a partition, even if empty, to shadow the older one."""
        number = self.versions.next_number()

        def write_part(part: str, df: DataFrame, version_dir: str) -> None:
            if kind != COMPACTED:
                df = df.withColumn("version", lit(number).cast("long"))
            if part in _MONTH_PARTITIONED_TABLES and "month" not in df.columns:
                df = repartition_by_month(df)
            df.write.parquet(
                f"{version_dir}/{part}",
                partitionBy="month" if part in _MONTH_PARTITIONED_TABLES else None,
            )
            for month in replacing if part in _MONTH_PARTITIONED_TABLES else ():
                touch(
                    self.spark,
                    f"{month_partition_path(f'{version_dir}/{part}', month)}/_complete",
                )

        with self.versions.adding(
            number, kind
        ) as version_dir, configure_monthly_writes(self.spark):
            run_concurrently(
                self.spark,
                *(partial(write_part, *part, version_dir) for part in parts.items()),
                *alongside,
            )
