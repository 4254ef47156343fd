"""Queries over the raw landed files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldpace.functions.paths import file_sort_keys, folder_year
from fieldpace.operators import inventory
from fieldpace.plans.parsing import find_unreadable_files, parse_workbooks
from fieldpace.plans.rebuilding import parse_years
from fieldpace.plans.reports import reports_folder
from fieldpace.plans.unpacking import list_sources
from fieldpace.schemas import FILE_KEY, SHEET_ROW_KEY
from fieldpace.sources.formats import save
from fieldpace.sources.tables import read_table, ensure_min_partitions
from fieldpace.sources.workbooks import (
    decode_workbooks,
    has_complete_rows,
    to_typed_cells,
    get_unreadable_files,
)
from fieldpace.storage import resolve_output_dir, stage
from fieldpace.vocabulary import Vocabulary


def _read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each publisher's workbooks in ingest order, which determines deduplication precedence."""
    return inventory.list_workbooks(_read_raw_files(spark, data_dir), file_sort_keys())


def scan_years(
    spark: SparkSession, data_dir: str, years: str | Iterable[int] | None = None
) -> DataFrame:
    """List standalone workbooks in parse order for a backfill of `years` (default: all years, newest first)."""
    files = _read_raw_files(spark, data_dir)
    year = folder_year("path")
    if years := parse_years(years):
        return inventory.list_workbooks(
            inventory.filter_by_years(files, years), file_sort_keys(years)
        )
    return inventory.list_workbooks(
        files.filter(year.isNotNull()), [year.desc(), *file_sort_keys()]
    )


def union_sources(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """List the standalone and archived workbooks for a full build, in parse order."""
    return inventory.list_workbooks(
        list_sources(_read_raw_files(spark, data_dir), force), file_sort_keys()
    )


def identical_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workbooks that landed under different paths."""
    return inventory.identical_workbooks(_read_raw_files(spark, data_dir))


def read_sheet_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the active sheet of every workbook into typed cells, quarantining unreadable workbooks."""
    decoded = stage(
        decode_workbooks(
            ensure_min_partitions(_read_raw_files(spark, data_dir), FILE_KEY)
        )
    )
    save(
        get_unreadable_files(decoded, "workbook"),
        reports_folder(resolve_output_dir(spark, output_dir)),
        "quarantine",
    )
    value_cols = (
        col(f"cell.{name}").alias(f"cell_{name}") for name in ("text", "num", "date")
    )
    cells = to_typed_cells(decoded, has_complete_rows(decoded))
    return cells.select(
        *SHEET_ROW_KEY, "col_idx", "declared_cols", "cell.kind", *value_cols
    )


def quarantine_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the list of unreadable workbooks and archives, with failure reasons."""
    return save(
        find_unreadable_files(
            ensure_min_partitions(_read_raw_files(spark, data_dir), FILE_KEY)
        ),
        resolve_output_dir(spark, output_dir),
        "quarantine",
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count workbooks and their records per file, year folder and publisher."""
    parsed = parse_workbooks(
        ensure_min_partitions(_read_raw_files(spark, data_dir), FILE_KEY),
        Vocabulary.read(spark, data_dir),
    )
    return parsed.reports["ingest_counts"]


def pending_archives(
    spark: SparkSession, data_dir: str, years: Iterable[int] = range(2019, 2027)
) -> DataFrame:
    """Plan a backfill: whether to fetch, unpack or skip each year's archive, or to use the listing."""
    return inventory.plan_archives(
        read_table(spark, data_dir, "archive_catalog"),
        _read_raw_files(spark, data_dir),
        years,
    )
