"""Validate and deduplicate parsed records and merge them into the published table."""

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators import duplicates, merges, quality, summaries
from fieldpace.plans import merging
from fieldpace.plans.reports import log, reports_folder
from fieldpace.schemas import RECORD_COLUMNS, SHEET_ROW_KEY
from fieldpace.sources.formats import save
from fieldpace.sources.tables import read_table, table_path
from fieldpace.storage import resolve_output_dir


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parsed_records")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by logical key, keeping the first record in ingest order."""
    return duplicates.keep_first(_read_records(spark, data_dir)).select(
        *SHEET_ROW_KEY, *RECORD_COLUMNS
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each publisher's records before and after deduplication."""
    return duplicates.duplicate_counts(_read_records(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values, where keeping the first record may drop a correction."""
    return duplicates.duplicate_conflicts(_read_records(spark, data_dir))


def report_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into connected components by shared keys, so they can be reviewed together."""
    return duplicates.group_files_by_shared_keys(_read_records(spark, data_dir))


def contract_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each rule in the published table's data contract. Missing columns raise an error."""
    # Infer the schema from the files, as an explicit schema would fill a missing column with nulls.
    records = spark.read.parquet(table_path(data_dir, "parsed_records"))
    counts = quality.count_violations(
        records, read_table(spark, data_dir, "crop_labels")
    )
    counts = save(
        counts, reports_folder(resolve_output_dir(spark, output_dir)), "violations"
    )
    if records.isEmpty():
        log.warning("There are no records to check in %s.", data_dir)
    return counts


def state_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose state name does not match their state code."""
    return quality.state_code_mismatches(
        _read_records(spark, data_dir), read_table(spark, data_dir, "state_codes")
    )


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct record, file and publisher counts per crop and activity without deduplicating."""
    return summaries.approximate_coverage(_read_records(spark, data_dir))


def merge_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid parsed records into the published table without overwriting existing rows."""
    published, crop_labels = (
        read_table(spark, data_dir, name)
        for name in ("published_progress", "crop_labels")
    )
    return merging.merge_records(
        published,
        _read_records(spark, data_dir),
        crop_labels,
        resolve_output_dir(spark, output_dir),
    )


def apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert re-issued records into the published table, keeping the latest correction per key."""
    published = read_table(spark, data_dir, "published_progress")
    return merging.apply_corrections(
        published, _read_records(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each value with its validity interval (SCD Type 2), for backtesting."""
    return save(
        merges.revision_history(_read_records(spark, data_dir)),
        resolve_output_dir(spark, output_dir),
        "revision_history",
    )
