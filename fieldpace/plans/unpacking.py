"""Combine workbooks from yearly archives with standalone workbooks, for a single run or permanently.

A build skips an archive if its year folder already contains a workbook. With `force` it is unpacked
anyway, and its members take precedence over standalone files with the same path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, octet_length

from fieldpace.concurrency import run_concurrently
from fieldpace.functions.paths import base_name, folder_year
from fieldpace.operators.groups import broadcast_if_small
from fieldpace.operators.inventory import list_populated_year_folders
from fieldpace.plans.reports import build_report_writers
from fieldpace.schemas import FILE_KEY
from fieldpace.sources.archives import (
    extract_archives,
    list_archives,
    filter_workbook_members,
    filter_yearly_archives,
)
from fieldpace.sources.tables import ensure_min_partitions
from fieldpace.sources.trees import is_single_tree, landed_files, select_open_args
from fieldpace.sources.workbooks import get_unreadable_files
from fieldpace.storage import Scratch

# File origins: the directory tree, an archive (valid while that archive is eligible), or a force-unpacked archive.
TREE = "tree"
ARCHIVE = "archive"
FORCED = "forced"


def select_archives_to_unpack(
    files: DataFrame, force: bool, scratch: Scratch
) -> DataFrame:
    """Return the yearly archives whose year folder has no workbooks, or all yearly archives with `force`."""
    archives = filter_yearly_archives(files)
    populated_folders = list_populated_year_folders(files)
    return (
        archives
        if force
        else _anti_join_files(
            archives, populated_folders, ["publisher_id", "year"], scratch
        )
    )


def union_archive_members(
    standalone_files: DataFrame,
    unpacked: DataFrame,
    scratch: Scratch,
    replacing: bool,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Union standalone files with staged archive members.

    With `replacing`, members override files with the same path. Otherwise files in `inventory`, if given, take precedence.
    """
    members = filter_workbook_members(unpacked)
    if replacing:
        standalone_files = _anti_join_files(
            standalone_files, members, FILE_KEY, scratch
        )
    members = ensure_min_partitions(members, FILE_KEY)
    if inventory is not None and not replacing:
        members = _anti_join_files(members, inventory, FILE_KEY, scratch)
    return select_open_args(standalone_files).union(select_open_args(members))


def build_file_statuses(
    workbooks: DataFrame, unpacked: DataFrame, member_origin: str
) -> DataFrame:
    """Return the statuses of parsed workbooks and unreadable archives, with their `origin`."""
    members = filter_workbook_members(unpacked).select(
        *FILE_KEY, lit(member_origin).alias("origin")
    )
    unreadable_archives = get_unreadable_files(
        unpacked, "archive", lit(ARCHIVE).alias("origin")
    )
    workbooks = workbooks.join(members, FILE_KEY, "left").fillna({"origin": TREE})
    return workbooks.unionByName(unreadable_archives, allowMissingColumns=True)


def _anti_join_files(
    files: DataFrame, exclusions: DataFrame, join_keys: list[str], scratch: Scratch
) -> DataFrame:
    """Anti-join by finding the matching keys first and broadcasting them if small, to avoid shuffling file contents."""
    matched_keys = scratch.stage(
        files.select(*join_keys).join(exclusions, join_keys, "left_semi")
    )
    return files.join(broadcast_if_small(matched_keys), join_keys, "left_anti")


def list_sources(files: DataFrame, force: bool = False) -> DataFrame:
    """Return the path and `size_bytes` of every standalone file and archive member that a build would consider."""
    archives = select_archives_to_unpack(files, force, Scratch(files.sparkSession))
    members = filter_workbook_members(list_archives(archives)).select(
        *FILE_KEY, "size_bytes"
    )
    standalone_files = files.select(
        *FILE_KEY, octet_length("content").cast("long").alias("size_bytes")
    )
    return standalone_files.join(
        broadcast_if_small(members), FILE_KEY, "left_anti"
    ).union(members)


def unpack_to_folders(
    spark: SparkSession, raw: str, target_dir: str, output_dir: str
) -> DataFrame:
    """Extract the workbooks from all yearly archives into year folders under `target_dir`, and return a manifest.

    The folder layout matches `raw`, so `target_dir` may be `raw` itself. Writes the reports `quarantine`,
    `renamed` (file names that were too long) and `unpacked` (file counts per publisher and year).
    """
    extracted = extract_archives(
        landed_files(spark, raw), target_dir, is_single_tree(spark, raw)
    )
    members = filter_workbook_members(extracted).select(
        *FILE_KEY,
        folder_year("path").alias("year"),
        base_name("path").alias("source_file"),
        "member",
        "size_bytes",
        "sha256",
    )
    reports = {
        "quarantine": get_unreadable_files(extracted, "archive"),
        "renamed": extracted.filter(col("saved_as") != col("path")).select(
            *FILE_KEY, "saved_as"
        ),
        "unpacked": members.groupBy("publisher_id", "year").agg(
            count("*").alias("files")
        ),
    }
    run_concurrently(spark, *build_report_writers(reports, output_dir))
    return members
