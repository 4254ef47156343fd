"""Rebuild the published table from landed files."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fieldpace.concurrency import run_concurrently
from fieldpace.functions.paths import archive_year, has_workbook_extension
from fieldpace.operators.blocks import UnknownCropPolicy
from fieldpace.operators.duplicates import duplicate_counts, keep_first
from fieldpace.plans.parsing import parse_workbooks, reading_of
from fieldpace.plans.publishing import build_file_reports, publish, sorted_once
from fieldpace.plans.reports import log, build_report_writers
from fieldpace.plans.unpacking import (
    ARCHIVE,
    FORCED,
    TREE,
    select_archives_to_unpack,
    build_file_statuses,
    union_archive_members,
)
from fieldpace.schemas import FILE_KEY, PUBLISHED_SCHEMA
from fieldpace.sources.archives import (
    extract_archives,
    empty_unpacked_df,
    unpack_archives,
)
from fieldpace.sources.dataset import Dataset
from fieldpace.sources.formats import create_empty_df
from fieldpace.sources.trees import is_single_tree, is_table, landed_files
from fieldpace.storage import Scratch
from fieldpace.vocabulary import Vocabulary


def parse_years(years: str | Iterable[int | str] | None) -> list[int]:
    """Parse a list or comma-separated string of years into distinct integers, preserving order and dropping blanks."""
    entries = years.split(",") if isinstance(years, str) else years or ()
    tokens = [token for entry in entries if (token := str(entry).strip())]
    try:
        return list(dict.fromkeys(map(int, tokens)))
    except ValueError:
        raise ValueError(f"Years must be integers, not {years!r}.") from None


def rebuild(
    spark: SparkSession,
    raw: str,
    output_dir: str,
    *,
    years: str | Iterable[int] | None = None,
    force: bool = False,
    unpack: bool = True,
    land_members: bool = False,
    vocabulary: Vocabulary | None = None,
    on_unknown_crop: UnknownCropPolicy = "carry",
) -> DataFrame:
    """Parse the landed files at `raw`, deduplicate the records, and overwrite the table in `output_dir`.

    `years` limits the run to those archives and year folders, sets their deduplication priority, and
    leaves only their records in the table. `unpack=False` skips archives. `land_members` extracts
    archived workbooks into the year folders of `raw`, which is otherwise never modified.

    A run with no records leaves the existing table and reports unchanged, and writes diagnostics to
    `empty_run`. An interrupted run can be recovered by rerunning it. Incremental updates build on the result.
    """
    if land_members and is_table(raw):
        raise ValueError(
            "Members can be landed only in real folders, not in a table of files."
        )
    years = parse_years(years)
    vocabulary = vocabulary or Vocabulary.builtin(spark)
    files = workbooks = landed_files(spark, raw, years)
    with Scratch(spark) as scratch:
        if not unpack:
            unpacked = empty_unpacked_df(spark)
        elif land_members:
            archives = select_archives_to_unpack(files, force, scratch)
            unpacked = extract_archives(
                archives, raw, is_single_tree(spark, raw), scratch
            )
            files = workbooks = landed_files(spark, raw, years)
        else:
            unpacked = unpack_archives(
                select_archives_to_unpack(files, force, scratch), scratch
            )
            workbooks = union_archive_members(files, unpacked, scratch, replacing=force)
        records, workbook_statuses, reports = parse_workbooks(
            workbooks, vocabulary, on_unknown_crop, scratch
        )
        file_statuses = build_file_statuses(
            workbook_statuses,
            unpacked,
            TREE if land_members else FORCED if force else ARCHIVE,
        )

        if records.isEmpty():
            run_concurrently(
                spark,
                *build_report_writers(
                    reports | build_file_reports(file_statuses),
                    f"{output_dir}/empty_run",
                ),
            )
            log.warning(
                "Found no records in %s, so nothing is published. See %s/empty_run.",
                raw,
                output_dir,
            )
            return create_empty_df(spark, PUBLISHED_SCHEMA)

        del reports["quarantine"]
        reports["duplicates"] = duplicate_counts(records)
        dataset = Dataset(spark, output_dir)
        landed = _get_processed_landings(files, years, unpack)
        with sorted_once(keep_first(records, years)) as ordered:

            def replace_and_publish() -> DataFrame:
                table = ordered.withColumns(
                    {"changed_by": lit("backfill"), "action": lit("inserted")}
                )
                dataset.replace(
                    table=table, records=records, opened=file_statuses, landed=landed
                )
                return publish(dataset, ordered)

            other_actions = [
                partial(reading_of, vocabulary, on_unknown_crop),
                *build_report_writers(reports, output_dir),
            ]
            published, settings_fingerprint, *_ = run_concurrently(
                spark, replace_and_publish, *other_actions
            )
        dataset.note_reading(settings_fingerprint)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Kept %d of %d parsed records; the others are duplicates.",
                published.count(),
                records.count(),
            )
        return published


def _get_processed_landings(
    files: DataFrame, years: list[int], unpack: bool
) -> DataFrame:
    """Return the landings that updates can skip. With `unpack`, skipped archives are included so updates ignore them."""
    relevant = files.filter(
        has_workbook_extension("path") | (archive_year("path").isNotNull() & unpack)
    )
    # Updates deduplicate by path order alone. If `years` is unsorted, a null timestamp makes them reingest the files.
    return relevant.select(
        *FILE_KEY,
        when(lit(years == sorted(years)), col("landed_at")).alias("landed_at"),
    )
