"""Check that streaming queries match their reference SQL across restarts, regardless of batching or arrival order."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldpace.concurrency import run_concurrently
from fieldpace.queries import catalog, streams
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.tables import (
    BASE_TIMESTAMP,
    make_arrow_table,
    make_listing_page,
    collect_tuples,
)

STREAMS = {
    name: query
    for name, query in catalog.all_queries().items()
    if query.__module__ == streams.__name__
}


def append_batch(input_dir: Path, table_name: str, batch: pa.Table) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(batch, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    """Return each stream's output after two overlapping batches of out-of-order rows, with a restart between them."""
    input_dir = tmp_path_factory.mktemp("deliveries")
    for start, end in ((0.4, 1.0), (0.0, 0.6)):
        for table_name in ("parsed_records", "listing_pages", "downloads"):
            table = pq.read_table(f"{data_dir}/{table_name}.parquet")
            append_batch(
                input_dir,
                table_name,
                table[int(start * len(table)) : int(end * len(table))],
            )
        outputs = run_concurrently(
            spark,
            *(
                partial(stream, spark, input_dir, input_dir / "out")
                for stream in STREAMS.values()
            ),
        )
    return dict(zip(STREAMS, outputs))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name], run_sql(catalog.sql(name), data_dir))


def make_downloads(*offsets: timedelta, url: str = "u") -> pa.Table:
    events = [
        {
            "download_id": offset // timedelta(microseconds=1),
            "publisher_id": 1,
            "url": url,
            "path": "p",
            "downloaded_at": BASE_TIMESTAMP + offset,
        }
        for offset in offsets
    ]
    return make_arrow_table(events, "downloads")


def test_late_download_merges_two_sessions(spark, tmp_path):
    session_gap = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    append_batch(
        tmp_path,
        "downloads",
        make_downloads(0 * session_gap, 2 * session_gap, 3 * session_gap + microsecond),
    )
    assert streams.stream_download_runs(spark, tmp_path, tmp_path / "out").count() == 3
    append_batch(tmp_path, "downloads", make_downloads(session_gap))
    for _ in range(2):
        sessions = streams.stream_download_runs(spark, tmp_path, tmp_path / "out")
        assert collect_tuples(sessions, "started_at", "downloads") == [
            (BASE_TIMESTAMP, 3),
            (BASE_TIMESTAMP + 3 * session_gap + microsecond, 1),
        ]


def test_fetch_delay_joins_downloads_within_one_day_after_listing_inclusive(
    spark, tmp_path
):
    day = timedelta(1)
    microsecond = timedelta(microseconds=1)
    url = "https://portal.example/2025/plantio-e-colheita-a/@@download/file"
    append_batch(
        tmp_path,
        "downloads",
        make_downloads(
            -microsecond, 0 * day, microsecond, day, day + microsecond, url=url
        ),
    )
    append_batch(
        tmp_path,
        "listing_pages",
        make_arrow_table([make_listing_page(1, 0, "aab")], "listing_pages"),
    )
    assert collect_tuples(
        streams.stream_fetch_delay(spark, tmp_path), "delay_seconds"
    ) == [(0.0,), (0.000001,), (86400.0,)]
