"""Tests for parsing and updating download ledgers. The malformed JSON is synthetic."""

import json
from datetime import timedelta

from fieldpace.plans.fetching import flatten_ledgers, update_ledger
from tests.support.tables import BASE_TIMESTAMP, make_df, collect_tuples


def make_ledgers_df(spark, *bodies):
    return make_df(
        spark,
        [
            {"publisher_id": publisher_id, "body": body}
            for publisher_id, body in enumerate(bodies, 1)
        ],
        "ledger_files",
    )


def test_parses_valid_ledgers_and_quarantines_malformed_json(spark, tmp_path):
    valid_json = """{"other": [1], "downloaded": {
        "ação": {"path": "first"},
        "basic": {"timestamp": "20251103T120000Z"},
        "fraction": {"path": "\\u00e7", "timestamp": "2025-11-03T09:00:00.000001-03:00"},
        "minutes": {"timestamp": "2025-11-03 17:30+0530"},
        "no object": "text",
        "no offset": {"timestamp": "2025-11-03T12:00:00"},
        "no such day": {"timestamp": "2025-02-30T12:00:00+00:00"},
        "ação": {"path": "last", "timestamp": "2025-11-03T12:00:00Z"}}}"""
    entry = '{"downloaded": {"u": {"path": "p"}}}'
    malformed = [
        entry[:-1],
        entry[:-2] + ', "v": {"pa',
        entry + "x",
        entry + "}",
        entry * 2,
        entry + ',"v":{"path":"q"}',
        entry + ',"complete":true}',
        f"{entry},{entry}",
        entry.replace('"p"', "NaN"),
        entry.replace('"', "'"),
        "",
    ]
    empty = [None, "{}", "[]", '{"downloaded": {}}', '{"downloaded": null}']
    assert collect_tuples(
        flatten_ledgers(
            make_ledgers_df(spark, valid_json, *malformed, *empty), tmp_path
        )
    ) == [
        (1, "ação", "last", BASE_TIMESTAMP),
        (1, "basic", None, BASE_TIMESTAMP),
        (1, "fraction", "ç", BASE_TIMESTAMP + timedelta(microseconds=1)),
        (1, "minutes", None, BASE_TIMESTAMP),
        (1, "no object", None, None),
        (1, "no offset", None, None),
        (1, "no such day", None, None),
    ]
    quarantined = collect_tuples(
        spark.read.parquet(f"{tmp_path}/reports/malformed_ledgers.parquet"), "body"
    )
    assert [body for (body,) in quarantined] == sorted(malformed)


def test_update_ledger_keeps_latest_entry_and_is_idempotent(spark, tmp_path):
    timestamps = {
        "newer": (BASE_TIMESTAMP + timedelta(1)).isoformat(),
        "tied": BASE_TIMESTAMP.isoformat(),
        "untimed": None,
    }
    existing_df = make_ledgers_df(
        spark,
        json.dumps(
            {
                "downloaded": {
                    url: {"path": "stored", "timestamp": ts}
                    for url, ts in timestamps.items()
                }
            }
        ),
    )
    events = [
        {
            "download_id": download_id,
            "publisher_id": 1,
            "url": url,
            "path": f"p{9 - download_id}",
            "downloaded_at": BASE_TIMESTAMP,
        }
        for download_id, url in enumerate([*timestamps, "new", "new"])
    ]
    downloads_df = make_df(spark, events * 2, "downloads")
    first_run_rows = collect_tuples(
        update_ledger(existing_df, downloads_df, tmp_path),
        "url",
        "path",
        "downloaded_at",
        "action",
    )
    assert first_run_rows == [
        ("new", "p5", BASE_TIMESTAMP, "inserted"),
        ("newer", "stored", BASE_TIMESTAMP + timedelta(1), "kept"),
        ("tied", "p8", BASE_TIMESTAMP, "updated"),
        ("untimed", "p7", BASE_TIMESTAMP, "updated"),
    ]
    rerun_df = update_ledger(make_ledgers_df(spark), downloads_df, tmp_path)
    assert collect_tuples(rerun_df, "url", "path", "downloaded_at") == [
        row[:3] for row in first_run_rows
    ]


def test_second_run_applies_only_newer_entries(spark, tmp_path):
    def run_update(path: str, **day_offsets: int):
        entries = {
            url: {
                "path": path,
                "timestamp": (BASE_TIMESTAMP + timedelta(offset)).isoformat(),
            }
            for url, offset in day_offsets.items()
        }
        ledgers_df = make_ledgers_df(spark, json.dumps({"downloaded": entries}))
        return update_ledger(ledgers_df, make_df(spark, [], "downloads"), tmp_path)

    run_update("first", newer=0, older=0, tied=0)
    merged_df = run_update("second", newer=365, older=-1, tied=0)
    assert collect_tuples(merged_df, "url", "path") == [
        ("newer", "second"),
        ("older", "first"),
        ("tied", "first"),
    ]


def test_update_ledger_writes_only_new_downloads(spark, tmp_path):
    def run_update(*events: tuple[int, str]) -> list[tuple]:
        rows = [
            {
                "download_id": download_id,
                "publisher_id": 1,
                "url": url,
                "path": f"p{download_id}",
                "downloaded_at": BASE_TIMESTAMP,
            }
            for download_id, url in events
        ]
        return collect_tuples(
            update_ledger(
                make_ledgers_df(spark), make_df(spark, rows, "downloads"), tmp_path
            ),
            "path",
            "action",
        )

    events = [(5, "a"), (6, "b"), (7, "c")]
    run_update(*events)
    assert run_update(*events, (8, "b")) == [
        ("p5", "kept"),
        ("p7", "kept"),
        ("p8", "updated"),
    ]
    assert (
        run_update(*events, (8, "b"), (4, "a"))
        == run_update((3, "c"))
        == [("p5", "kept"), ("p7", "kept"), ("p8", "kept")]
    )
    [changes_dir] = tmp_path.glob("ledger/*-changes-*")
    lines = [
        line
        for part_file in changes_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert [json.loads(line)["url"] for line in lines] == ["b"]
