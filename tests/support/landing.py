"""Helpers for writing synthetic reports to a landing table and collecting progress values."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.tables import (
    BASE_DATE,
    BASE_TIMESTAMP,
    make_arrow_table,
    make_block,
    collect_tuples,
)
from tests.support.workbooks import make_workbook

SUMMER_DATE = BASE_DATE - timedelta(100)


def make_report(report_date=BASE_DATE, **progress_by_state: float | None) -> bytes:
    return make_workbook(make_block(progress_by_state, report_date))


def collect_progress_values(df) -> dict:
    rows = collect_tuples(df, "state", "progress_pct")
    assert len(rows) == len(dict(rows))
    return dict(rows)


def append_landed_files(
    table_dir: Path, offset_hours: float, files: dict[str, bytes | None]
) -> None:
    """Append files to a landing table, with `landed_at` set `offset_hours` after `BASE_TIMESTAMP` (Monday noon)."""
    table_dir.mkdir(exist_ok=True)
    metadata = {
        "publisher_id": 1,
        "landed_at": BASE_TIMESTAMP + timedelta(hours=offset_hours),
    }
    rows = [
        metadata | {"path": path, "content": content} for path, content in files.items()
    ]
    pq.write_table(
        make_arrow_table(rows, "raw_files"),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
