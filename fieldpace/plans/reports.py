"""Job run reports. They grow with the data, so they are stored as tables under `<output>/reports`."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from fieldpace.sources.formats import save

log = logging.getLogger("fieldpace")


def reports_folder(output_dir: str) -> str:
    """Return the path of a job's reports folder."""
    return f"{output_dir}/reports"


def build_report_writers(
    reports: dict[str, DataFrame], output_dir: str
) -> list[Callable[[], DataFrame]]:
    """Return one write action per report, for use with `run_concurrently`."""
    return [
        partial(save, df, reports_folder(output_dir), name)
        for name, df in reports.items()
    ]


def write_and_log_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a report and log its rows. Use only for reports with a small, fixed number of rows."""
    for row in save(df, reports_folder(output_dir), name).collect():
        log.info("%s: %s", name, row.asDict())
