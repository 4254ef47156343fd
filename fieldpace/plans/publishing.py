"""Publish the progress table, and export a published table in other formats."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldpace.concurrency import run_concurrently
from fieldpace.functions.dates import format_year_month
from fieldpace.operators.ranking import sort_for_write
from fieldpace.operators.summaries import (
    MONTHLY_PARTIALS_SCHEMA,
    merge_coverage_partials,
    merge_summary_partials,
    compute_monthly_partials,
)
from fieldpace.operators.wording import count_unknown_labels
from fieldpace.plans.reports import log, build_report_writers, reports_folder
from fieldpace.schemas import OUTPUT_ORDER, PUBLISHED_SCHEMA, PUBLISHED_COLUMNS
from fieldpace.sources.dataset import Dataset
from fieldpace.sources.formats import create_empty_df, output_path, read, save
from fieldpace.sources.months import (
    read_months,
    replace_months,
    list_month_partitions,
    configure_monthly_writes,
)
from fieldpace.sources.stored import Version
from fieldpace.sources.workbooks import get_unreadable_files
from fieldpace.storage import cached, canonicalize_path, exists, touch

TABLE_NAME = "progress"
FORMATS = ("parquet", "csv")


@contextmanager
def sorted_once(table: DataFrame) -> Iterator[DataFrame]:
    """Yield the published columns and `month` in output order, cached so that all sinks share one sort."""
    df = table.select(
        *PUBLISHED_COLUMNS, format_year_month("report_date").alias("month")
    )
    with configure_monthly_writes(table.sparkSession), cached(
        sort_for_write(df, ["month", *OUTPUT_ORDER])
    ) as ordered:
        yield ordered


def publish(dataset: Dataset, ordered: DataFrame | None = None) -> DataFrame:
    """Bring `progress.parquet`, `progress.csv` and the reports on the table up to date. Returns the table as written.

    The outputs have a folder per month, and their files, read in name order, follow the output order. Only the
    months that changed are read and written again. That holds for the report `monthly` too, from which `summary` and
    `coverage` are merged. A marker inside each output names the version that it holds, so an output that something
    else replaced is written whole. A job that has just stored the whole table passes it `sorted_once`, as `ordered`.
    """
    spark = dataset.spark
    versions = dataset.versions.live()
    if not versions:
        return create_empty_df(spark, PUBLISHED_SCHEMA)
    outputs = {
        file_format: output_path(dataset.output_dir, TABLE_NAME, file_format)
        for file_format in FORMATS
    }
    monthly = output_path(reports_folder(dataset.output_dir), "monthly")

    def get_marker_paths(version: Version) -> list[str]:
        return [
            f"{path}/_holds-{version.name}" for path in (*outputs.values(), monthly)
        ]

    def mark_published() -> None:
        for marker in get_marker_paths(dataset.versions.live()[-1]):
            touch(spark, marker)

    published_indices = [
        index
        for index, version in enumerate(versions)
        if all(map(partial(exists, spark), get_marker_paths(version)))
    ]
    if len(versions) - 1 not in published_indices:
        months = (
            dataset.months_changed(versions[published_indices[-1] + 1 :])
            if published_indices
            else None
        )
        with (
            sorted_once(dataset.read(months=months))
            if ordered is None
            else nullcontext(ordered)
        ) as sorted_df:
            report_writers = build_report_writers(
                build_file_reports(dataset.read("opened")), dataset.output_dir
            )
            run_concurrently(
                spark,
                partial(
                    _overwrite_month_partitions,
                    sorted_df,
                    months,
                    outputs,
                    monthly,
                    dataset.output_dir,
                ),
                *report_writers,
            )
        mark_published()
    if dataset.compact():
        mark_published()
    return read(spark, outputs["parquet"], PUBLISHED_SCHEMA, "parquet").select(
        *PUBLISHED_COLUMNS
    )


def build_file_reports(opened: DataFrame) -> dict[str, DataFrame]:
    """Build the reports of unreadable files and of labels missing from the vocabulary."""
    return {
        "quarantine": get_unreadable_files(opened, col("file_kind")),
        "unknown_labels": count_unknown_labels(opened),
    }


def _overwrite_month_partitions(
    ordered: DataFrame,
    months: set[str] | None,
    outputs: dict[str, str],
    monthly: str,
    output_dir: str,
) -> None:
    """Overwrite the given month partitions with `ordered`, or all partitions if `months` is None."""
    if months == set():
        return
    spark = ordered.sparkSession
    is_incremental = months is not None
    with cached(compute_monthly_partials(ordered)) as new_partials:
        populated_months = {
            month for (month,) in new_partials.select("month").distinct().collect()
        }
        # Spark writes nothing for an empty partition, which would leave stale files or an output with no schema.
        empty_months = (
            months - populated_months
            if is_incremental
            else [] if populated_months else ["none"]
        )
        unchanged_months = (
            set(list_month_partitions(spark, monthly)) - months
            if is_incremental
            else ()
        )
        partials = read_months(
            spark, [monthly], MONTHLY_PARTIALS_SCHEMA, unchanged_months
        ).unionByName(new_partials.drop("month"))
        reports = {
            "summary": merge_summary_partials(partials),
            "coverage": merge_coverage_partials(partials),
        }
        sinks = [
            *((ordered, path, file_format) for file_format, path in outputs.items()),
            (new_partials, monthly, "parquet"),
        ]
        writers = (
            partial(replace_months, *sink, empty_months, is_incremental)
            for sink in sinks
        )
        *_, coverage = run_concurrently(
            spark, *writers, *build_report_writers(reports, output_dir)
        )
    if log.isEnabledFor(logging.INFO):
        totals = coverage.groupBy("crop", "activity").agg(
            F.sum("records"), F.min("min_date"), F.max("max_date")
        )
        for row in sorted(totals.collect()):
            log.info("Published %s %s: %d records from %s to %s.", *row)


def parse_formats(formats: str | Iterable[str]) -> list[str]:
    """Parse a list or comma-separated string of formats, ignoring case. Unknown formats are logged and skipped."""
    names = formats.split(",") if isinstance(formats, str) else formats
    requested = list(dict.fromkeys(name.strip().lower() for name in names))
    for name in requested:
        if name not in FORMATS:
            log.warning("Skipping the unknown export format %r.", name)
    return [name for name in requested if name in FORMATS]


def export(
    spark: SparkSession,
    source: str,
    output_dir: str,
    formats: str | Iterable[str] = FORMATS,
) -> dict[str, DataFrame]:
    """Write the Parquet table at `source` as `progress.<format>`, and return each export as read back.

    A Parquet export to the source path is a no-op.
    """
    if not exists(spark, source):
        raise FileNotFoundError(
            f"There is no published table at {source}. Build it before exporting."
        )
    # Infer the schema so that an empty folder or the wrong table fails before anything is overwritten.
    table = spark.read.parquet(str(source)).select(*PUBLISHED_COLUMNS)
    source_path = canonicalize_path(spark, source) + "/"

    actions = {}
    for file_format in parse_formats(formats):
        target_path = (
            canonicalize_path(spark, output_path(output_dir, TABLE_NAME, file_format))
            + "/"
        )
        if target_path == source_path and file_format == "parquet":
            actions[file_format] = lambda: table
        elif source_path.startswith(target_path) or target_path.startswith(source_path):
            raise ValueError(
                f"Exporting to {target_path} would damage the table at {source_path}."
            )
        else:
            actions[file_format] = partial(
                save, table, output_dir, TABLE_NAME, file_format
            )
    return dict(zip(actions, run_concurrently(spark, *actions.values())))


def export_dataset(
    spark: SparkSession, output_dir: str, formats: str | Iterable[str] = FORMATS
) -> dict[str, DataFrame]:
    """Export the shared dataset in `output_dir`, including its merges and corrections. See `export`."""
    dataset = Dataset(spark, output_dir)
    if dataset.versions.newest() is None:
        return export(spark, output_path(output_dir, TABLE_NAME), output_dir, formats)
    publish(dataset)
    paths = {
        file_format: output_path(output_dir, TABLE_NAME, file_format)
        for file_format in parse_formats(formats)
    }
    return {
        name: read(spark, path, PUBLISHED_SCHEMA, name).select(*PUBLISHED_COLUMNS)
        for name, path in paths.items()
    }
