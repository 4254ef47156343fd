"""Read, update and audit the download ledgers."""

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators import ledgers
from fieldpace.plans import fetching
from fieldpace.sources.tables import read_table
from fieldpace.storage import resolve_output_dir


def ledger_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the nested JSON ledgers to one entry per URL and write the result."""
    return fetching.flatten_ledgers(
        read_table(spark, data_dir, "ledger_files"),
        resolve_output_dir(spark, output_dir),
    )


def upsert_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert completed downloads into the ledger, keeping the latest entry per URL."""
    ledger_files, downloads = (
        read_table(spark, data_dir, name) for name in ("ledger_files", "downloads")
    )
    return fetching.update_ledger(
        ledger_files, downloads, resolve_output_dir(spark, output_dir)
    )


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the merged ledger with the landed files to find missing, unlogged and shared paths."""
    ledger_files, downloads, raw_files = (
        read_table(spark, data_dir, name)
        for name in ("ledger_files", "downloads", "raw_files")
    )
    return ledgers.reconcile(
        ledgers.merge_downloads(ledgers.parse_ledger_entries(ledger_files), downloads),
        raw_files,
    )
