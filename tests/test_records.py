"""Tests for deduplication, data quality checks and merges of parsed records."""

from datetime import timedelta

import pytest

from fieldpace.operators import duplicates, merges, quality
from fieldpace.plans import merging
from fieldpace.queries import catalog, records
from tests.support.comparison import run_sql
from tests.support.tables import (
    BASE_TIMESTAMP,
    dicts,
    make_df,
    make_record,
    collect_tuples,
)


def test_deduplication_keeps_first_record_even_with_null_progress(spark):
    rows = [
        make_record(path="2025/a - x.xlsx", row_idx=1),
        make_record(path="2025/a/x.xlsx", row_idx=10),
        make_record(path="2025/a/x.xlsx", row_idx=9, progress_pct=None),
        make_record(path="2026/a.xlsx", progress_pct=56.0),
    ]
    parsed = make_df(spark, rows * 2, "parsed_records")
    assert collect_tuples(
        duplicates.keep_first(duplicates.keep_first(parsed)), "row_idx", "progress_pct"
    ) == [(9, None)]
    assert collect_tuples(duplicates.keep_first(parsed, [2026, 2025]), "path") == [
        ("2026/a.xlsx",)
    ]
    assert collect_tuples(duplicates.duplicate_counts(parsed)) == [(1, 8, 1, 7, 4)]
    assert collect_tuples(duplicates.duplicate_conflicts(parsed))[0][6:] == (
        4,
        3,
        3,
        None,
        "2025/a/x.xlsx",
        0.5,
        56.0,
    )


def test_reverted_value_creates_new_version(spark):
    values = [None, None, 0.1, 0.1, None, 0.1]
    rows = [
        make_record(
            path=f"b{day}",
            loaded_at=BASE_TIMESTAMP + timedelta(day),
            progress_pct=value,
        )
        for day, value in enumerate(values)
    ]
    history = merges.revision_history(
        make_df(
            spark, [*rows, make_record(path="c", progress_pct=0.9)], "parsed_records"
        )
    )
    assert collect_tuples(history, "version", "progress_pct", "path", "valid_to") == [
        (1, None, "b0", BASE_TIMESTAMP + timedelta(2)),
        (2, 0.1, "b2", BASE_TIMESTAMP + timedelta(4)),
        (3, None, "b4", BASE_TIMESTAMP + timedelta(5)),
        (4, 0.1, "b5", None),
    ]


def test_quality_checks_require_all_columns_and_log_empty_input(
    spark, vocabulary, tmp_path, caplog
):
    empty_df = make_df(spark, [], "parsed_records")
    with pytest.raises(ValueError, match="week_end"):
        quality.count_violations(empty_df.drop("week_end"), vocabulary.crop_labels)
    empty_df.write.parquet(f"{tmp_path}/parsed_records.parquet")
    vocabulary.crop_labels.write.parquet(f"{tmp_path}/crop_labels.parquet")
    assert (
        collect_tuples(
            records.contract_violations(spark, tmp_path),
            "violations",
            "checked",
            "passed",
        )
        == [(0, 0, True)] * 6
    )
    assert "no records" in caplog.text


def test_merge_quarantines_invalid_records_and_is_idempotent(
    spark, vocabulary, tmp_path
):
    published = make_df(spark, [make_record(progress_pct=None)], "published_progress")
    rows = [
        make_record(),
        make_record(state="Acre", path="b", progress_pct=float("nan"), state_code=None),
        make_record(state="Acre", path="c"),
    ]
    for action in ("inserted", "kept"):
        merged = merging.merge_records(
            published,
            make_df(spark, rows * 2, "parsed_records"),
            vocabulary.crop_labels,
            tmp_path,
        )
        assert collect_tuples(merged, "state", "progress_pct", "action") == [
            ("Acre", 0.5, action),
            ("Bahia", None, "kept"),
        ]
    invalid = spark.read.parquet(f"{tmp_path}/reports/invalid_records.parquet")
    assert collect_tuples(invalid, "path", "broken_rules") == [
        ("b", "progress_range,state_code_length")
    ]


def test_corrections_replace_entire_rows_and_are_idempotent(spark, tmp_path):
    published = make_df(
        spark, [make_record(), make_record(state="Acre")], "published_progress"
    )
    rows = [
        make_record(path="a", source_file="renamed only"),
        make_record(path="b", state="Acre", prev_week_pct=0.4, source_file="corrected"),
        make_record(
            path="c",
            state="Acre",
            progress_pct=56.0,
            loaded_at=BASE_TIMESTAMP + timedelta(1),
        ),
    ]
    for action in ("updated", "kept"):
        table = merging.apply_corrections(
            published, make_df(spark, rows, "parsed_records"), tmp_path
        )
        assert collect_tuples(table, "state", "source_file", "action") == [
            ("Acre", "corrected", action),
            ("Bahia", "a.xlsx", "kept"),
        ]


def test_approx_coverage_is_within_tolerance_of_exact_counts(spark, data_dir):
    exact_counts = {
        (row["crop"], row["activity"]): row
        for row in run_sql(catalog.sql("exact_coverage"), data_dir).to_pylist()
    }
    estimates = dicts(records.approx_coverage(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        expected = exact_counts[row["crop"], row["activity"]]
        assert row["rows_seen"] == expected["rows_seen"]
        for column in ("records", "files", "publishers"):
            assert row[column] == pytest.approx(expected[column], rel=0.05, abs=2)
