"""Command-line interface: starts a Spark session and dispatches to a single job."""

import argparse
import inspect
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators.links import Site
from fieldpace.plans import merging, parsing, publishing, rebuilding, unpacking
from fieldpace.plans.history import History, record_releases
from fieldpace.plans.reports import log
from fieldpace.queries import listings
from fieldpace.queries.catalog import all_queries
from fieldpace.schemas import TABLE_SCHEMAS
from fieldpace.session import build_session
from fieldpace.sources.dataset import Dataset
from fieldpace.sources.formats import read, save
from fieldpace.streaming import updating
from fieldpace.vocabulary import Vocabulary


def _load_vocabulary(spark: SparkSession, args: argparse.Namespace) -> Vocabulary:
    return (
        Vocabulary.read(spark, args.vocabulary)
        if args.vocabulary
        else Vocabulary.builtin(spark)
    )


def _build_parse_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    return {
        "vocabulary": _load_vocabulary(spark, args),
        "on_unknown_crop": args.on_unknown_crop,
    }


def _read_parsed_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read(spark, args.records, TABLE_SCHEMAS["parsed_records"], "parquet")


def _build_site(args: argparse.Namespace) -> Site:
    return Site(args.origin, args.link_text, args.page_limit)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the table from landed archives and workbooks."""
    options = {
        "years": args.years,
        "force": args.force,
        "land_members": args.land_members,
    }
    rebuilding.rebuild(
        spark, args.raw, args.output, **options, **_build_parse_options(spark, args)
    )


def reparse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the table from standalone workbooks, without unpacking archives."""
    rebuilding.rebuild(
        spark, args.raw, args.output, unpack=False, **_build_parse_options(spark, args)
    )


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the workbooks and archives that landed since the last backfill or update."""
    updating.update(
        spark,
        args.raw,
        args.output,
        force=args.force,
        **_build_parse_options(spark, args),
    )


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the table changes from each twice-weekly update, based on file arrival times."""
    record_releases(spark, args.raw, args.output, **_build_parse_options(spark, args))


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a point-in-time snapshot of the table from the recorded history to OUTPUT/snapshot.parquet."""
    history_store = History(spark, args.output)
    if history_store.versions.newest() is None:
        raise FileNotFoundError(
            f"There is no history in {args.output}. Record it before taking a snapshot."
        )
    save(history_store.table_as_of(args.as_of), args.output, "snapshot")


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the valid parsed records whose keys are not yet in the table."""
    merging.merge_records(
        None,
        _read_parsed_records(spark, args),
        _load_vocabulary(spark, args).crop_labels,
        args.output,
    )
    publishing.publish(Dataset(spark, args.output))


def correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the most recently loaded record for each key into the table."""
    merging.apply_corrections(None, _read_parsed_records(spark, args), args.output)
    publishing.publish(Dataset(spark, args.output))


def parse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse a workbook or folder and write its records without deduplicating."""
    save(
        parsing.parse_reports(
            spark, args.raw, args.output, **_build_parse_options(spark, args)
        ),
        args.output,
        "records",
    )


def unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpack yearly archives into year folders."""
    unpacking.unpack_to_folders(
        spark, args.raw, args.into or f"{args.output}/files", args.output
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the published table in the given formats."""
    if args.source:
        publishing.export(spark, args.source, args.output, args.formats)
    else:
        publishing.export_dataset(spark, args.output, args.formats)


def discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the manifest of the reports that stored listing pages link to."""
    listings.discover_reports(spark, args.tables, args.output, _build_site(args))


def plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the list of discovered reports that are still to be fetched."""
    listings.pending_files(
        spark, args.tables, args.output, args.force, _build_site(args)
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of tables and write its rows to OUTPUT/result.parquet."""
    query_fn = all_queries()[args.name]
    options = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(query_fn).parameters
        else {}
    )
    save(query_fn(spark, args.tables, **options), args.output, "result")


def _build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldpace",
        description="Build and analyse a table of weekly crop progress.",
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser.add_argument(
        "-q", "--quiet", action="store_true", help="log only warnings and errors"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    parsing_jobs = (backfill, reparse, update, history, parse)
    for job in (
        *parsing_jobs,
        merge,
        correct,
        snapshot,
        unpack,
        export,
        discover,
        plan,
        query,
    ):
        commands[job] = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        commands[job].set_defaults(job=job)
        commands[job].add_argument(
            "--output", required=True, help="folder for results and reports"
        )
    for job in (*parsing_jobs, unpack):
        commands[job].add_argument(
            "--raw",
            required=True,
            help="landed files: a folder, a file or a .parquet table",
        )
    for job in (merge, correct):
        commands[job].add_argument(
            "--records", required=True, help="a Parquet table of parsed records"
        )
    for job in (*parsing_jobs, merge):
        commands[job].add_argument(
            "--vocabulary",
            help="folder with lookup tables to replace the built-in ones",
        )
    for job in parsing_jobs:
        commands[job].add_argument(
            "--on-unknown-crop", choices=("carry", "skip"), default="carry"
        )
    for job in (discover, plan, query):
        commands[job].add_argument(
            "--tables", required=True, help="folder of <table>.parquet inputs"
        )
    for job in (discover, plan):
        commands[job].add_argument(
            "--origin",
            default=Site.origin,
            help="the site that relative links belong to",
        )
        commands[job].add_argument(
            "--link-text",
            default=Site.link_text,
            help="what a report link's href contains",
        )
        commands[job].add_argument(
            "--page-limit",
            type=int,
            default=Site.page_limit,
            help="the most pages per crawl",
        )
    commands[plan].add_argument(
        "--force", action="store_true", help="plan files that have landed, too"
    )
    commands[backfill].add_argument(
        "--years", type=rebuilding.parse_years, help="comma-separated; all if left out"
    )
    commands[backfill].add_argument(
        "--force",
        action="store_true",
        help="unpack archives of years that have workbooks",
    )
    commands[backfill].add_argument(
        "--land-members", action="store_true", help="leave unpacked workbooks in RAW"
    )
    commands[update].add_argument(
        "--force", action="store_true", help="read all files and archives again"
    )
    commands[snapshot].add_argument(
        "--as-of", type=_instant, required=True, help="ISO 8601; UTC without an offset"
    )
    commands[unpack].add_argument(
        "--into", help="where the year folders go, such as RAW (default: OUTPUT/files)"
    )
    commands[export].add_argument(
        "--source", help="the published Parquet table; by default the one in OUTPUT"
    )
    commands[export].add_argument(
        "--formats",
        default="parquet,csv",
        help="comma-separated (default: %(default)s)",
    )
    commands[query].add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_argument_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if args.quiet else logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(args.master), args)
    except FileNotFoundError as exc:
        log.error("%s", exc)
        return 1
    return 0
