"""File-based keyed tables with atomic updates.

Plain Parquet supports neither MERGE nor atomic replacement. Each update is therefore written to its own
directory and becomes visible only once its commit marker exists. Nothing is overwritten or deleted, so
an interrupted job leaves the table unchanged. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from fieldpace.operators.groups import broadcast_if_small, first_per_group
from fieldpace.sources import formats
from fieldpace.storage import list_names, touch

# A version is a full replacement, a compaction of all earlier versions, or a delta.
FULL = "full"
COMPACTED = "compacted"
CHANGES = "changes"
MAX_CHANGES = 16


class Version(NamedTuple):
    """A committed version directory."""

    number: int
    kind: str
    name: str


@dataclass(frozen=True)
class VersionLog:
    """The log of committed versions in a directory."""

    spark: SparkSession
    folder: str

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        names = list_names(self.spark, f"{self.folder}/_committed")
        return [
            Version(int(name.split("-")[0]), name.split("-")[1], name) for name in names
        ]

    def live(self) -> list[Version]:
        """Return the latest snapshot (full or compacted) and all subsequent deltas."""
        history = self.history()
        return history[
            max(
                (i for i, version in enumerate(history) if version.kind != CHANGES),
                default=0,
            ) :
        ]

    def newest(self) -> int | None:
        """Return the latest version number, or None if nothing has been committed."""
        return max((version.number for version in self.history()), default=None)

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        latest = self.newest()
        return 0 if latest is None else latest + 1

    @contextmanager
    def adding(self, number: int, kind: str) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        name = f"{number:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self.folder}/{name}"
        touch(self.spark, f"{self.folder}/_committed/{name}")


@dataclass(frozen=True)
class MergeOnReadTable(VersionLog):
    """A table with one row per `key`, read by merging the latest snapshot with subsequent deltas.

    An upsert writes only a delta. After `max_changes` deltas, the next upsert writes a compacted
    snapshot, which bounds merge-on-read cost.
    """

    schema: StructType | str
    key: list[str]
    file_format: str = "parquet"
    max_changes: int = MAX_CHANGES

    def read(self) -> DataFrame:
        """Return the current rows. The snapshot isn't shuffled while the deltas are small enough to broadcast."""
        paths = [f"{self.folder}/{version.name}" for version in self.live()]
        if not paths:
            return formats.create_empty_df(self.spark, self.schema)
        snapshot_df = formats.read(self.spark, paths[0], self.schema, self.file_format)
        if len(paths) == 1:
            return snapshot_df
        changes_df = formats.read(self.spark, paths[1:], self.schema, self.file_format)
        with_path_df = changes_df.withColumn("stored_in", col("_metadata.file_path"))
        latest_df = first_per_group(with_path_df, self.key, [desc("stored_in")]).drop(
            "stored_in"
        )
        key_conditions = [
            snapshot_df[name].eqNullSafe(changes_df[name]) for name in self.key
        ]
        return snapshot_df.join(
            broadcast_if_small(changes_df), key_conditions, "left_anti"
        ).unionByName(latest_df)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which may be derived from `read()`."""
        self._commit(df, self.next_number(), FULL)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key as version `batch_id`. Replaying a batch leaves the table unchanged."""
        versions = self.live()
        if not versions:
            self._commit(changes_df, batch_id, FULL)
        elif batch_id <= versions[-1].number:
            # A stateful stream commits its state only when the batch is consumed.
            changes_df.write.format("noop").mode("append").save()
        elif len(versions) <= self.max_changes:
            self._commit(changes_df, batch_id, CHANGES)
        else:
            combined_df = (
                self.read()
                .withColumn("is_new", lit(False))
                .unionByName(changes_df.withColumn("is_new", lit(True)))
            )
            self._commit(
                first_per_group(combined_df, self.key, [desc("is_new")]).drop("is_new"),
                batch_id,
                COMPACTED,
            )

    def _commit(self, df: DataFrame, number: int, kind: str) -> None:
        with self.adding(number, kind) as path:
            formats.create_writer(df, self.file_format).save(path)
