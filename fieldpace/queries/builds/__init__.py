"""The end-to-end jobs that build, update and export the published table."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldpace.plans import history, parsing, publishing, rebuilding, unpacking
from fieldpace.sources.tables import table_path
from fieldpace.storage import resolve_output_dir
from fieldpace.streaming import updating
from fieldpace.vocabulary import Vocabulary


def _run_on_landed_files(
    job, spark: SparkSession, data_dir: str, output_dir: str | None, **options
) -> DataFrame:
    raw = table_path(data_dir, "raw_files")
    vocabulary = Vocabulary.read(spark, data_dir)
    return job(
        spark,
        raw,
        resolve_output_dir(spark, output_dir),
        vocabulary=vocabulary,
        **options,
    )


def build_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one deduplicated table from all landed archives and workbooks."""
    return _run_on_landed_files(rebuilding.rebuild, spark, data_dir, output_dir)


def backfill_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: str | Iterable[int] = "2025, 2024,,2019,2023",
    force: bool = True,
) -> DataFrame:
    """Overwrite the published table with the records for the given years, unpacking their archives again."""
    return _run_on_landed_files(
        rebuilding.rebuild, spark, data_dir, output_dir, years=years, force=force
    )


def reparse_landed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table from standalone workbooks only, skipping archives."""
    return _run_on_landed_files(
        rebuilding.rebuild, spark, data_dir, output_dir, unpack=False
    )


def incremental_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the workbooks and archives that landed since the last run into the published table."""
    return _run_on_landed_files(updating.update, spark, data_dir, output_dir)


def release_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the published table's changes and summary as of each twice-weekly update."""
    return _run_on_landed_files(history.record_releases, spark, data_dir, output_dir)


def parse_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all standalone workbooks into flat English records, without deduplicating."""
    return _run_on_landed_files(parsing.parse_reports, spark, data_dir, output_dir)


def explode_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the workbooks from all yearly archives into year folders under `<output_dir>/files`."""
    output_dir = resolve_output_dir(spark, output_dir)
    return unpacking.unpack_to_folders(
        spark, table_path(data_dir, "raw_files"), f"{output_dir}/files", output_dir
    )


def export_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: str | Iterable[str] = "Parquet, CSV ,xml",
) -> DataFrame:
    """Export the published table in each supported format in `formats`, then read back and union the exports."""
    source = table_path(data_dir, "published_progress")
    exports = publishing.export(
        spark, source, resolve_output_dir(spark, output_dir), formats
    )
    if not exports:
        raise ValueError(f"None of the formats {formats!r} is known.")
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("format"), "*") for name, df in exports.items()),
    )
