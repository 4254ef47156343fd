"""Maintain the history of scheduled updates: per-run changes and summaries, and time travel to any run.

The history is stored in `<output>/history`. Each call that finds new files appends one version with these tables:

- `landings`, `editions` and `records`: the ingested files and parse results, so later calls don't reparse them
- `changes` and `releases`: rows for every run from the earliest new file onward, superseding any stored for those runs
"""

from datetime import datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from fieldpace.concurrency import run_concurrently
from fieldpace.functions.paths import (
    get_archive_path,
    archive_year,
    has_workbook_extension,
)
from fieldpace.operators.blocks import UnknownCropPolicy
from fieldpace.operators.groups import (
    broadcast_if_small,
    first_per_group,
    skew_safe_join,
)
from fieldpace.operators.inventory import flag_eligible_archives
from fieldpace.operators.releases import (
    FILE_VERSION_KEY,
    Schedule,
    compute_changes_by_run,
    compute_validity_intervals,
    summarise_releases,
)
from fieldpace.plans.intake import select_landed_files
from fieldpace.plans.parsing import parse_workbooks
from fieldpace.plans.reports import reports_folder
from fieldpace.schemas import (
    LANDING_KEY,
    LANDINGS_SCHEMA,
    LOCATED_RECORDS_SCHEMA,
    LOGICAL_KEY,
    PUBLISHED_SCHEMA,
    PUBLISHED_COLUMNS,
    QUARANTINE_SCHEMA,
)
from fieldpace.sources.archives import filter_workbook_members, unpack_archives
from fieldpace.sources.formats import create_empty_df, save
from fieldpace.sources.packages import CANNOT_OPEN
from fieldpace.sources.stored import CHANGES, VersionLog
from fieldpace.sources.tables import ensure_min_partitions
from fieldpace.sources.trees import landed_files, select_open_args
from fieldpace.sources.workbooks import get_unreadable_files
from fieldpace.storage import Scratch, list_names, touch
from fieldpace.vocabulary import Vocabulary

_TABLE_SCHEMAS = {
    "landings": LANDINGS_SCHEMA,
    "editions": f"{QUARANTINE_SCHEMA}, landed_at timestamp, is_member boolean",
    "records": f"{LOCATED_RECORDS_SCHEMA}, landed_at timestamp, is_member boolean",
    "changes": f"{PUBLISHED_SCHEMA}, run_at timestamp, action string, previous_file string",
    "releases": (
        "publisher_id bigint, run_at timestamp, inserted bigint, updated bigint, deleted bigint, "
        "records bigint, min_date date, max_date date, source_files bigint"
    ),
}
_FIRST_RUN_PREFIX = "_first-run-"
_MAX_LONG = 2**63 - 1


class History:
    """Versioned history tables in an output folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.versions = VersionLog(spark, f"{output_dir}/history")

    def read(self, table: str) -> DataFrame:
        """Read a table's current rows. `releases` has one row per publisher and run with changes."""
        folders = [
            f"{self.versions.folder}/{version.name}"
            for version in self.versions.history()
        ]
        if not folders:
            return create_empty_df(self.spark, _TABLE_SCHEMAS[table])
        df = self.spark.read.schema(f"{_TABLE_SCHEMAS[table]}, version int").parquet(
            *(f"{folder}/{table}" for folder in folders)
        )
        if "run_at" in df.columns:
            superseded_from = list(
                accumulate(map(self._first_run, folders[:0:-1]), min, initial=_MAX_LONG)
            )[::-1]
            df = df.filter(
                unix_seconds("run_at") < get(lit(superseded_from), col("version"))
            )
        return df.drop("version")

    def table_as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the published table after the last run that started at or before `timestamp`."""
        changes = self.read("changes").filter(col("run_at") <= timestamp)
        latest = first_per_group(changes, LOGICAL_KEY, [desc("run_at")])
        return latest.filter(col("action") != "deleted").select(*PUBLISHED_COLUMNS)

    def add(self, first_run: int, **tables: DataFrame) -> None:
        """Commit all tables atomically as a new version. `first_run` is in seconds since the epoch."""
        version_number = self.versions.next_number()
        with self.versions.adding(version_number, CHANGES) as folder:
            writers = {
                table: df.withColumn("version", lit(version_number)).write
                for table, df in tables.items()
            }
            run_concurrently(
                self.spark,
                *(
                    partial(writer.parquet, f"{folder}/{table}")
                    for table, writer in writers.items()
                ),
            )
            touch(self.spark, f"{folder}/{_FIRST_RUN_PREFIX}{first_run}")

    def _first_run(self, folder: str) -> int:
        [marker] = [
            name
            for name in list_names(self.spark, folder)
            if name.startswith(_FIRST_RUN_PREFIX)
        ]
        return int(marker.removeprefix(_FIRST_RUN_PREFIX))


def record_releases(
    spark: SparkSession,
    raw: str,
    output_dir: str,
    *,
    vocabulary: Vocabulary | None = None,
    on_unknown_crop: UnknownCropPolicy = "carry",
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Incrementally update the history in `output_dir` from the files landed in `raw`, and return its `releases`.

    Each file is assigned to the last run that started at or before it landed. The table after a run equals the output
    of `update` on all files up to and including that run. Only new files are parsed, and runs before the earliest new
    file are unchanged. Files that can't be opened are retried on the next call. All calls on one history must use the
    same schedule. Writes the `quarantine` report inside the history folder.
    """
    history = History(spark, output_dir)
    files = landed_files(spark, raw)
    vocabulary = vocabulary or Vocabulary.builtin(spark)
    parse = partial(
        parse_workbooks, vocabulary=vocabulary, on_unknown_crop=on_unknown_crop
    )
    with Scratch(spark) as scratch:
        candidates = files.filter(
            has_workbook_extension("path") | archive_year("path").isNotNull()
        ).select(*LANDING_KEY)
        open_failures = _get_latest_failures(history.read("editions")).filter(
            col("reason") == CANNOT_OPEN
        )
        processed = history.read("landings").join(
            open_failures, LANDING_KEY, "left_anti"
        )
        pending = scratch.stage(
            candidates.distinct().join(processed, LANDING_KEY, "left_anti")
        )
        if not pending.isEmpty():
            landings = history.read("landings").union(pending)
            archives = scratch.stage(
                flag_eligible_archives(landings)
                .filter("counts")
                .join(pending, LANDING_KEY, "left_semi")
            )
            unpacked = unpack_archives(select_landed_files(files, archives), scratch)
            _append_history_version(
                history,
                pending,
                *_parse_file_versions(
                    select_landed_files(files, pending), unpacked, parse, scratch
                ),
                schedule,
                scratch,
            )
    save(
        _get_latest_failures(history.read("editions")),
        reports_folder(history.versions.folder),
        "quarantine",
    )
    return history.read("releases")


def _parse_file_versions(
    standalone_files: DataFrame, unpacked: DataFrame, parse, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the parse statuses of file versions and archives, and the parsed records.

    Versions of the same path must be kept separate, so those with inline content are parsed under a unique path alias.
    """
    members = ensure_min_partitions(
        filter_workbook_members(unpacked), LANDING_KEY
    ).withColumn("is_member", lit(True))
    inputs = (
        select_open_args(df, "landed_at", "is_member")
        for df in (standalone_files.withColumn("is_member", lit(False)), members)
    )
    versioned_path = concat_ws(
        "/", lit(""), unix_micros("landed_at"), "is_member", "path"
    )
    sources = DataFrame.union(*inputs).withColumn(
        "alias", when(isnull("tree"), versioned_path).otherwise(col("path"))
    )
    alias_lookup = scratch.stage(sources.select(*FILE_VERSION_KEY, "alias"))
    parsed = parse(sources.withColumn("path", col("alias")), scratch=scratch)

    def resolve_aliases(df: DataFrame, salt_column: str) -> DataFrame:
        df = df.withColumnRenamed("path", "alias")
        return skew_safe_join(
            df, alias_lookup, ["publisher_id", "alias"], [salt_column]
        ).drop("alias")

    archive_failures = get_unreadable_files(
        unpacked, "archive", "landed_at", isnotnull("member").alias("is_member")
    )
    statuses = (
        resolve_aliases(parsed.workbooks, "alias")
        .select(*archive_failures.columns)
        .union(archive_failures)
    )
    return scratch.stage(statuses), scratch.stage(
        resolve_aliases(parsed.records, "row_idx")
    )


def _append_history_version(
    history: History,
    pending: DataFrame,
    file_versions: DataFrame,
    records: DataFrame,
    schedule: Schedule,
    scratch: Scratch,
) -> None:
    """Append a history version, unless every pending file is a retry that failed to open again."""
    new_landings = pending.join(history.read("landings"), LANDING_KEY, "left_anti")
    opened = pending.join(
        file_versions.filter(col("reason") == CANNOT_OPEN), LANDING_KEY, "left_anti"
    )
    [first_run] = (
        new_landings.union(opened)
        .agg(unix_seconds(schedule.run_of(F.min("landed_at"))))
        .first()
    )
    if first_run is None:
        return
    start = timestamp_seconds(lit(first_run))
    all_file_versions = history.read("editions").unionByName(file_versions)
    landings = history.read("landings").union(new_landings)
    intervals = scratch.stage(
        compute_validity_intervals(
            all_file_versions.filter(isnull("reason")), landings, schedule
        )
    )
    record_intervals = skew_safe_join(
        history.read("records").unionByName(records),
        intervals,
        FILE_VERSION_KEY,
        ["row_idx"],
    )
    if history.versions.newest() is not None:
        affected_keys = scratch.stage(
            record_intervals.filter(greatest("since", "until") >= start)
            .select(*LOGICAL_KEY)
            .distinct()
        )
        record_intervals = record_intervals.join(
            broadcast_if_small(affected_keys), LOGICAL_KEY, "left_semi"
        )
    changes = scratch.stage(
        compute_changes_by_run(record_intervals).filter(col("run_at") >= start)
    )
    releases = summarise_releases(
        history.read("changes").filter(col("run_at") < start).union(changes)
    )
    tables = {
        "landings": new_landings,
        "editions": file_versions,
        "records": records,
        "changes": changes,
    }
    history.add(first_run, releases=releases.filter(col("run_at") >= start), **tables)


def _get_latest_failures(file_versions: DataFrame) -> DataFrame:
    """Return unreadable file versions and archives, excluding `CANNOT_OPEN` failures resolved by a retry."""
    failed_to_open = col("reason").eqNullSafe(CANNOT_OPEN)
    landing_path = when(col("is_member"), get_archive_path("path")).otherwise(
        col("path")
    )
    opened = file_versions.filter(~failed_to_open).withColumn("path", landing_path)
    open_failures = (
        file_versions.filter(failed_to_open)
        .dropDuplicates(LANDING_KEY)
        .join(opened, LANDING_KEY, "left_anti")
    )
    return file_versions.filter(isnotnull("reason") & ~failed_to_open).unionByName(
        open_failures
    )
