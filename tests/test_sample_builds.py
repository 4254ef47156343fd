"""Compare job output on the sample workbooks with a reference implementation: a naive reader plus the parsing SQL."""

import hashlib
from collections import Counter
from functools import partial
from io import BytesIO
from zipfile import is_zipfile

import pyarrow.parquet as pq
import pytest

from fieldpace.concurrency import run_concurrently
from fieldpace.queries import builds, files
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.naive_build import (
    build_expected_cells,
    extract_archive_members,
    build_expected_records,
    cached_naive_cells,
    build_deduplicated_records,
    is_directly_in,
    extract_members_for_missing_years,
    workbooks,
)
from tests.support.tables import collect_tuples


@pytest.fixture(scope="module")
def results(spark, data_dir):
    jobs = [
        builds.build_dataset,
        builds.backfill_years,
        builds.reparse_landed,
        builds.incremental_update,
    ]
    jobs += [builds.parse_reports, builds.explode_archives]
    jobs += [
        files.read_sheet_cells,
        files.quarantine_files,
        files.ingest_counts,
        files.union_sources,
    ]
    return dict(
        zip(
            jobs,
            run_concurrently(spark, *(partial(job, spark, data_dir) for job in jobs)),
        )
    )


@pytest.fixture(scope="module")
def landed(data_dir) -> dict[tuple[int, str], bytes]:
    return {
        (row["publisher_id"], row["path"]): row["content"]
        for row in pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def members(landed) -> dict[tuple[int, str], bytes]:
    return extract_archive_members(landed)


def test_sheet_cells_match_reference(results, data_dir, landed):
    statement = """SELECT publisher_id, path, row_idx, col_idx, declared_cols, cell.kind,
                          cell.text AS cell_text, cell.num AS cell_num, cell.date AS cell_date FROM sheet_cells"""
    assert_same_rows(
        results[files.read_sheet_cells],
        run_sql(statement, data_dir, sheet_cells=build_expected_cells(landed)),
    )


def test_quarantines_unreadable_workbooks_and_archives(results, landed):
    invalid_files = [
        (*file_key, "workbook")
        for file_key, content in workbooks(landed).items()
        if cached_naive_cells(content) is None
    ]
    invalid_files += [
        (*file_key, "archive")
        for file_key, content in landed.items()
        if file_key[1][4:] == ".zip" and not is_zipfile(BytesIO(content))
    ]
    assert collect_tuples(
        results[files.quarantine_files], "publisher_id", "path", "file_kind"
    ) == sorted(invalid_files)


def test_archive_members_match_reference(results, members):
    expected = sorted(
        (*file_key, hashlib.sha256(content).hexdigest())
        for file_key, content in members.items()
    )
    assert (
        collect_tuples(
            results[builds.explode_archives], "publisher_id", "path", "sha256"
        )
        == expected
    )


def test_parsed_records_match_reference(results, data_dir, landed):
    assert_same_rows(
        results[builds.parse_reports], build_expected_records(landed, data_dir)
    )


def test_ingest_counts_roll_up_by_file_year_and_publisher(results, data_dir, landed):
    record_counts = Counter(
        (row["publisher_id"], row["path"])
        for row in build_expected_records(landed, data_dir).to_pylist()
    )
    counts_by_group = {}
    for publisher_id, path in workbooks(landed):
        year = int(path[:4])
        for group_key in (
            ("file", publisher_id, year, path),
            ("year", publisher_id, year, None),
            ("publisher", publisher_id, None, None),
        ):
            counts_by_group.setdefault(group_key, []).append(
                record_counts[publisher_id, path]
            )
    expected = {
        (*group_key, len(counts), counts.count(0), sum(counts))
        for group_key, counts in counts_by_group.items()
    }
    assert Counter(collect_tuples(results[files.ingest_counts])) == Counter(expected)


def test_reparse_builds_table_from_standalone_workbooks(results, data_dir, landed):
    assert_same_rows(
        results[builds.reparse_landed], build_deduplicated_records(landed, data_dir)
    )


def test_incremental_update_includes_archives_landed_before_same_year_workbooks(
    results, data_dir, landed, members
):
    rows = pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist()
    landed_at_by_file = {
        (row["publisher_id"], row["path"]): row["landed_at"] for row in rows
    }

    def archive_landed_first(publisher_id: int, year: str) -> bool:
        workbook_timestamps = (
            landed_at
            for file_key, landed_at in landed_at_by_file.items()
            if file_key[0] == publisher_id and is_directly_in(year, file_key[1])
        )
        return all(
            landed_at > landed_at_by_file[publisher_id, f"{year}.zip"]
            for landed_at in workbook_timestamps
        )

    extracted_files = {
        file_key: content
        for file_key, content in members.items()
        if archive_landed_first(file_key[0], file_key[1][:4])
    }
    assert_same_rows(
        results[builds.incremental_update],
        build_deduplicated_records(extracted_files | landed, data_dir),
    )


def test_build_falls_back_to_archives_for_years_without_workbooks(
    results, data_dir, landed, members
):
    extracted_files = extract_members_for_missing_years(landed)
    assert 0 < len(extracted_files) < len(members)
    assert collect_tuples(
        results[files.union_sources], "publisher_id", "path"
    ) == sorted(workbooks(landed | extracted_files))
    assert_same_rows(
        results[builds.build_dataset],
        build_deduplicated_records(landed | extracted_files, data_dir),
    )


def test_backfill_builds_table_from_selected_years(results, data_dir, landed, members):
    years = ["2025", "2024", "2019", "2023"]
    selected_files = {
        file_key: content
        for file_key, content in (landed | members).items()
        if file_key[1][:4] in years
    }
    assert_same_rows(
        results[builds.backfill_years],
        build_deduplicated_records(
            selected_files, data_dir, f"list_position({years}, path[:4])"
        ),
    )
