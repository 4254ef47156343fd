"""Incremental update steps. Each parses a batch of files and commits at most one dataset version.

All steps are idempotent, so an interrupted job can be recovered by rerunning it.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    sort_array,
    when,
)

from fieldpace.concurrency import run_concurrently
from fieldpace.functions.paths import (
    get_archive_path,
    archive_year,
    has_workbook_extension,
)
from fieldpace.operators.blocks import UnknownCropPolicy
from fieldpace.operators.duplicates import keep_first
from fieldpace.operators.groups import broadcast_if_small
from fieldpace.operators.inventory import flag_eligible_archives
from fieldpace.operators.merges import compute_changeset
from fieldpace.operators.wording import find_workbooks_to_reparse
from fieldpace.plans.parsing import ParseResult, parse_workbooks, reading_of
from fieldpace.plans.reports import log
from fieldpace.plans.unpacking import (
    ARCHIVE,
    FORCED,
    TREE,
    build_file_statuses,
    union_archive_members,
)
from fieldpace.schemas import FILE_KEY, LANDING_KEY, LOGICAL_KEY
from fieldpace.sources.archives import (
    filter_workbook_members,
    empty_unpacked_df,
    unpack_archives,
)
from fieldpace.sources.dataset import Dataset
from fieldpace.sources.months import collect_months
from fieldpace.sources.packages import CANNOT_OPEN
from fieldpace.sources.tables import ensure_min_partitions
from fieldpace.sources.trees import select_open_args
from fieldpace.sources.workbooks import hash_workbooks
from fieldpace.storage import Scratch
from fieldpace.vocabulary import Vocabulary


class _Retraction(NamedTuple):
    """Previously ingested files to retract, with the logical keys and months of their stored records."""

    files: DataFrame
    keys: DataFrame
    months: set[str]


@dataclass(frozen=True)
class Ingestor:
    """Ingests files into a dataset using a single vocabulary."""

    dataset: Dataset
    vocabulary: Vocabulary
    on_unknown_crop: UnknownCropPolicy

    def unopened(self) -> DataFrame:
        """Return the landed files that failed to open on the last attempt."""
        return (
            self.dataset.read("opened")
            .filter(col("reason") == CANNOT_OPEN)
            .select(*FILE_KEY)
        )

    def absorb(
        self, incoming_files: DataFrame, force: bool = False, retry: bool = False
    ) -> None:
        """Ingest new files. `retry` includes files that previously failed to open, and `force` includes all files."""
        dataset = self.dataset
        with Scratch(dataset.spark) as scratch:
            new_landings = scratch.stage(
                self._new_landings(incoming_files, force, retry)
            )
            if new_landings.isEmpty():
                return
            inventory = new_landings.select(*LANDING_KEY, lit(True).alias("is_new"))
            if not force:
                # A file only affects the archive and archive members of the same year.
                existing = _filter_matching_years(
                    dataset.read("landed"), new_landings
                ).join(broadcast_if_small(new_landings), FILE_KEY, "left_anti")
                inventory = inventory.unionByName(
                    existing.withColumn("is_new", lit(False))
                )
            archives = flag_eligible_archives(inventory).withColumn(
                "counts", col("counts") | force
            )
            archives = scratch.stage(archives.filter("is_new OR NOT counts"))

            workbooks, unpacked = select_landed_files(
                incoming_files, new_landings
            ), empty_unpacked_df(dataset.spark)
            if not archives.filter("counts").isEmpty():
                unpacked = unpack_archives(
                    select_landed_files(incoming_files, archives.filter("counts")),
                    scratch,
                )
                workbooks = union_archive_members(
                    workbooks, unpacked, scratch, force, inventory
                )
            outdated, moved = self._outdated_files(archives, force), None
            if force and self._is_read_alike():
                unchanged = scratch.stage(self._unchanged(workbooks, unpacked))
                changed = scratch.stage(
                    workbooks.select(*FILE_KEY).join(unchanged, FILE_KEY, "left_anti")
                )
                workbooks = workbooks.join(
                    broadcast_if_small(changed), FILE_KEY, "left_semi"
                )
                outdated, moved = outdated.join(
                    unchanged, FILE_KEY, "left_anti"
                ), unchanged.filter("is_moved").drop("is_moved")
            parsed, retraction = run_concurrently(
                dataset.spark,
                lambda: parse_workbooks(
                    workbooks, self.vocabulary, self.on_unknown_crop, scratch
                ),
                lambda: self._withdrawal(
                    workbooks.select(*FILE_KEY).union(outdated), scratch
                ),
            )
            file_statuses = build_file_statuses(
                parsed.workbooks, unpacked, FORCED if force else ARCHIVE
            )
            only_retries = retry and new_landings.filter("NOT is_retry").isEmpty()
            if not (
                only_retries
                and file_statuses.filter(
                    ~col("reason").eqNullSafe(CANNOT_OPEN)
                ).isEmpty()
            ):
                self._settle(
                    parsed,
                    file_statuses,
                    retraction,
                    moved,
                    landed=new_landings.select(*LANDING_KEY),
                )

    def reinterpret(self, files: DataFrame) -> bool:
        """Reparse the workbooks affected by vocabulary changes. Return True if all of them could be opened.

        `files` must contain all landed files. A workbook that fails to open keeps its existing records.
        """
        dataset = self.dataset
        with Scratch(dataset.spark) as scratch:
            stale = find_workbooks_to_reparse(
                dataset.read("opened"), self.vocabulary, self.on_unknown_crop, scratch
            )
            stale = scratch.stage(stale)
            if stale.isEmpty():
                return True
            is_standalone = col("origin") == TREE
            sources = stale.withColumn(
                "path",
                when(is_standalone, col("path")).otherwise(get_archive_path("path")),
            )
            sources = select_landed_files(
                files,
                scratch.stage(
                    dataset.read("landed").join(sources, FILE_KEY, "left_semi")
                ),
            )
            members = filter_workbook_members(unpack_archives(sources, scratch))
            members = ensure_min_partitions(members, FILE_KEY).join(
                broadcast_if_small(stale.filter(~is_standalone)), FILE_KEY, "left_semi"
            )
            workbooks = select_open_args(sources).union(select_open_args(members))
            parsed = parse_workbooks(
                workbooks, self.vocabulary, self.on_unknown_crop, scratch
            )
            file_statuses = scratch.stage(
                parsed.workbooks.filter(~col("reason").eqNullSafe(CANNOT_OPEN)).join(
                    stale, FILE_KEY
                )
            )
            reparsed_count = file_statuses.count()
            stale_count = stale.count()
            if reparsed_count:
                self._settle(
                    parsed, file_statuses, self._withdrawal(file_statuses, scratch)
                )
            if reparsed_count < stale_count:
                log.warning(
                    "%d workbooks can't be opened, and stay as an earlier vocabulary read them.",
                    stale_count - reparsed_count,
                )
            return reparsed_count == stale_count

    def _new_landings(
        self, incoming_files: DataFrame, force: bool, retry: bool
    ) -> DataFrame:
        """Return the latest landing of each workbook and archive to ingest, with an `is_retry` flag."""
        relevant = incoming_files.filter(
            has_workbook_extension("path") | archive_year("path").isNotNull()
        )
        latest = relevant.groupBy(*FILE_KEY).agg(F.max("landed_at").alias("landed_at"))
        if force:
            return latest.withColumn("is_retry", lit(False))
        known_at = col("known_at")
        landed_at = col("landed_at")
        joined = latest.join(
            self.dataset.read("landed").withColumnRenamed("landed_at", "known_at"),
            FILE_KEY,
            "left",
        )
        # A table retains rows for earlier landings, whereas a file on disk only has its current timestamp.
        should_ingest = known_at.isNull() | (
            known_at < landed_at
            if "content" in incoming_files.columns
            else known_at != landed_at
        )
        if retry:
            joined = joined.join(
                self.unopened().withColumn("is_unopened", lit(True)), FILE_KEY, "left"
            )
            should_ingest |= col("is_unopened") & (known_at == landed_at)
        return joined.filter(should_ingest).select(
            *LANDING_KEY, known_at.eqNullSafe(landed_at).alias("is_retry")
        )

    def _outdated_files(self, archives: DataFrame, force: bool) -> DataFrame:
        """Return the files ingested from replaced or now ineligible archives, or all ingested files with `force`."""
        file_statuses = self.dataset.read("opened")
        if not force:
            file_statuses = _filter_matching_years(
                file_statuses.filter(col("origin") == ARCHIVE), archives
            )
        return file_statuses.select(*FILE_KEY)

    def _is_read_alike(self) -> bool:
        """Return whether the stored data was parsed with the current settings and deduplicated by path order alone."""
        settings_match = reading_of(self.vocabulary, self.on_unknown_crop) in (
            self.dataset.readings() or ()
        )
        return (
            settings_match
            and self.dataset.read("landed").filter(isnull("landed_at")).isEmpty()
        )

    def _unchanged(self, workbooks: DataFrame, unpacked: DataFrame) -> DataFrame:
        """Return workbooks with unchanged hashes, their `origin` in a forced run, and whether it changed (`is_moved`)."""

        def collect_digests(default: str) -> Column:
            return sort_array(collect_list(coalesce("sha256", lit(default)))).alias(
                "digests"
            )

        stored = (
            self.dataset.read("opened")
            .groupBy(*FILE_KEY)
            .agg(collect_digests("not noted"), F.min("origin").alias("was"))
        )
        unchanged = (
            hash_workbooks(workbooks)
            .groupBy(*FILE_KEY)
            .agg(collect_digests(CANNOT_OPEN))
            .join(stored, [*FILE_KEY, "digests"])
        )
        members = (
            filter_workbook_members(unpacked)
            .select(*FILE_KEY, lit(FORCED).alias("origin"))
            .distinct()
        )
        unchanged = unchanged.join(members, FILE_KEY, "left").fillna({"origin": TREE})
        return unchanged.select(
            *FILE_KEY, "origin", (col("origin") != col("was")).alias("is_moved")
        )

    def _withdrawal(self, files: DataFrame, scratch: Scratch) -> _Retraction:
        """Build the retraction for `files`, scanning only the month partitions recorded for them."""
        files = broadcast_if_small(scratch.stage(files.select(*FILE_KEY)))
        ingested = scratch.stage(
            self.dataset.read("opened")
            .join(files, FILE_KEY, "left_semi")
            .select(*FILE_KEY, "months")
        )
        months = {
            month
            for (month,) in ingested.select(explode("months")).distinct().collect()
        }
        ingested, records = ingested.select(*FILE_KEY), self.dataset.read(
            "records", months
        )
        keys = records.join(broadcast_if_small(ingested), FILE_KEY, "left_semi").select(
            *LOGICAL_KEY
        )
        return _Retraction(ingested, scratch.stage(keys) if months else keys, months)

    def _settle(
        self,
        parsed: ParseResult,
        file_statuses: DataFrame,
        retraction: _Retraction,
        moved: DataFrame | None = None,
        **parts: DataFrame,
    ) -> None:
        """Commit the parsed batch, rerunning deduplication for each key with added or retracted records.

        `moved` must be staged. Only the `origin` of those files changes.
        """
        dataset, records = self.dataset, parsed.records
        if months := retraction.months.union(collect_months(records)):
            affected_keys = records.select(*LOGICAL_KEY).union(retraction.keys)
            existing_records = dataset.rows_for(affected_keys, months, "records")
            existing_records = existing_records.join(
                broadcast_if_small(retraction.files), FILE_KEY, "left_anti"
            )
            is_pinned = col("changed_by").isin("merge", "correction")
            target_rows = dataset.rows_for(affected_keys, months).withColumn(
                "is_pinned", is_pinned
            )
            changes = compute_changeset(
                target_rows, keep_first(records.unionByName(existing_records))
            )
            parts |= {
                "table": changes.withColumn("changed_by", lit("update")),
                "records": records,
            }
        if moved is not None and not moved.isEmpty():
            # A new status entry supersedes the file's stored records, so they must be rewritten with it.
            moved = broadcast_if_small(moved)
            file_statuses = file_statuses.unionByName(
                dataset.read("opened").drop("origin").join(moved, FILE_KEY)
            )
            parts["records"] = records.unionByName(
                dataset.read("records").join(moved, FILE_KEY, "left_semi")
            )

        reports_dir = f"{dataset.output_dir}/update/reports"
        batch_id = dataset.versions.next_number()
        report_writers = [
            partial(
                df.write.parquet, f"{reports_dir}/{name}/batch={batch_id}", "overwrite"
            )
            for name, df in parsed.reports.items()
        ]
        # A retracted file that was not reingested gets a null origin, which acts as a tombstone.
        dataset.change(
            alongside=report_writers,
            opened=file_statuses.join(retraction.files, FILE_KEY, "full"),
            **parts,
        )


def _filter_matching_years(files: DataFrame, reference_files: DataFrame) -> DataFrame:
    """Keep the files that share a year folder or yearly archive with any of the staged `reference_files`."""
    archive_keys = broadcast_if_small(
        reference_files.select(
            "publisher_id", get_archive_path("path").alias("archive")
        )
    )
    return (
        files.withColumn("archive", get_archive_path("path"))
        .join(archive_keys, archive_keys.columns, "left_semi")
        .drop("archive")
    )


def select_landed_files(files: DataFrame, landings: DataFrame) -> DataFrame:
    """Semi-join `files` to the staged `landings`, which are broadcast if small to avoid shuffling file contents."""
    return files.join(broadcast_if_small(landings), LANDING_KEY, "left_semi")
