"""Maintain manifests, fetch lists and download ledgers for an external downloader. Nothing is downloaded here."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from fieldpace.concurrency import run_concurrently
from fieldpace.operators.inventory import plan_downloads, trace_downloads
from fieldpace.operators.ledgers import (
    ENTRY_KEY,
    parse_ledger_entries,
    find_malformed_ledgers,
    merge_downloads,
    filter_newer_entries,
)
from fieldpace.operators.links import Site
from fieldpace.operators.listings import (
    MANIFEST_COLUMNS,
    summarise_crawls,
    find_reachable_reports,
)
from fieldpace.plans.parsing import parse_workbooks
from fieldpace.plans.reports import build_report_writers, reports_folder
from fieldpace.schemas import LEDGER_SCHEMA
from fieldpace.sources.formats import save
from fieldpace.sources.stored import MergeOnReadTable
from fieldpace.storage import Scratch, stage
from fieldpace.vocabulary import Vocabulary


def write_manifest(pages: DataFrame, output_dir: str, site: Site = Site()) -> DataFrame:
    """Write the reports discovered by each crawl to `manifest`.

    Also writes the `crawls` report, which counts failed pages and links per listing.
    """
    manifest = save(
        find_reachable_reports(pages, site).select(*MANIFEST_COLUMNS),
        output_dir,
        "manifest",
    )
    save(summarise_crawls(pages, manifest), reports_folder(output_dir), "crawls")
    return manifest


def write_fetch_list(
    pages: DataFrame,
    files: DataFrame,
    output_dir: str,
    force: bool = False,
    site: Site = Site(),
) -> DataFrame:
    """Write the status of every discovered URL to `download_plan`, and the URLs to download to `to_fetch`."""
    plan = save(
        plan_downloads(find_reachable_reports(pages, site), files, force),
        output_dir,
        "download_plan",
    )
    save(
        plan.filter(col("status") == "fetch").select("publisher_id", "url", "path"),
        output_dir,
        "to_fetch",
    )
    return plan


def trace_reports(
    pages: DataFrame,
    downloads: DataFrame,
    files: DataFrame,
    vocabulary: Vocabulary,
    site: Site = Site(),
) -> DataFrame:
    """Trace every discovered URL through download, landing, parsing and deduplication.

    The `outcome` is `collision`, `not_fetched`, `lost`, `unreadable`, `no_records`, `superseded` or `published`.
    """
    plan, parsed = run_concurrently(
        pages.sparkSession,
        lambda: stage(
            plan_downloads(find_reachable_reports(pages, site), files, force=True)
        ),
        lambda: parse_workbooks(files, vocabulary),
    )
    return trace_downloads(
        plan, downloads, files, parsed.reports["quarantine"], parsed.records
    )


def flatten_ledgers(ledger_files: DataFrame, output_dir: str) -> DataFrame:
    """Flatten nested ledgers to `ledger_entries.json`, one line per URL, and write the `malformed_ledgers` report."""
    entries, _ = run_concurrently(
        ledger_files.sparkSession,
        lambda: save(
            parse_ledger_entries(ledger_files), output_dir, "ledger_entries", "json"
        ),
        *build_report_writers(
            {"malformed_ledgers": find_malformed_ledgers(ledger_files)}, output_dir
        ),
    )
    return entries


def update_ledger(
    ledger_files: DataFrame, downloads: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert completed downloads into the ledger stored as JSON Lines in `<output>/ledger`.

    Only changed entries are written, and they are committed atomically. An entry from the nested ledgers replaces
    the stored entry only if it is newer. Returns the full ledger with each entry's `action` in this run.
    """
    spark = downloads.sparkSession
    schema = f"{LEDGER_SCHEMA}, download_id bigint, action string, run bigint"
    ledger = MergeOnReadTable(spark, f"{output_dir}/ledger", schema, ENTRY_KEY, "json")
    run_number = ledger.next_number()

    def upsert_changes() -> None:
        changes = merge_downloads(
            parse_ledger_entries(ledger_files), downloads
        ).withColumn("run", lit(run_number).cast("long"))
        with Scratch(spark) as scratch:
            if run_number:
                changes = scratch.stage(
                    filter_newer_entries(ledger.read(), scratch.stage(changes))
                )
            if not (run_number and changes.isEmpty()):
                ledger.upsert(changes, run_number)

    report_writers = build_report_writers(
        {"malformed_ledgers": find_malformed_ledgers(ledger_files)}, output_dir
    )
    run_concurrently(spark, upsert_changes, *report_writers)
    action = when(col("run") == run_number, col("action")).otherwise("kept")
    return ledger.read().select(
        *ENTRY_KEY, "path", "downloaded_at", action.alias("action")
    )
