"""End-to-end tests for rebuilding and exporting the table, using synthetic files on disk."""

import csv
from datetime import timedelta
from pathlib import Path

import pytest

from fieldpace import cli
from fieldpace.plans import rebuilding
from fieldpace.plans.publishing import export
from fieldpace.plans.rebuilding import parse_years, rebuild
from fieldpace.schemas import PUBLISHED_COLUMNS
from fieldpace.sources.trees import landed_files
from tests.support.comparison import assert_same_rows
from tests.support.tables import (
    BASE_DATE,
    make_block,
    make_df,
    make_listing_page,
    make_record,
    collect_tuples,
)
from tests.support.workbooks import read_tree, make_workbook, write_tree, make_zip

PREVIOUS_WEEK = BASE_DATE - timedelta(7)


def read_report(spark, output_dir: Path, name: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        spark.read.parquet(f"{output_dir}/reports/{name}.parquet"), *columns
    )


def read_published_files(output_dir: Path) -> dict[str, bytes]:
    return {
        path: content
        for path, content in read_tree(output_dir).items()
        if path.startswith(("progress.", "reports/"))
    }


@pytest.fixture
def raw(tmp_path) -> str:
    files = {
        "2022.zip": b"cut off",
        "2023.zip": make_zip(
            {
                "w/old.xlsx": make_workbook(
                    make_block(
                        {"São Paulo": 0.1, "Sergipe": 0.2, "2 estados": 0.15},
                        PREVIOUS_WEEK,
                    )
                )
            }
        ),
        "2024.zip": make_zip({"a.xlsx": make_workbook(make_block({"Acre": 0.9}))}),
        "2024/a.xlsx": make_workbook(make_block({"Acre": 0.3, "Pará": 0.3})),
        "2025/a - x.xlsx": make_workbook(make_block({"Bahia": 0.5, "Acre": 0.6})),
        "2025/a/_x.XLSX": make_workbook(make_block({"Bahia": None, "Atlantis": 0.1})),
        "2025/~$lock.xlsx": make_workbook(make_block({"Ceará": 0.1})),
        "2025/empty.xlsx": b"",
    }
    return write_tree(tmp_path / "raw", files)


def test_rebuild_publishes_table_and_reports_and_overwrites_only_when_non_empty(
    spark, raw, tmp_path
):
    output_dir = tmp_path / "out"
    raw_files = read_tree(Path(raw))
    published_df = rebuild(spark, raw, output_dir)
    assert published_df.columns == PUBLISHED_COLUMNS
    part_files = sorted(output_dir.glob("progress.csv/*/part-*"))
    csv_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]
    assert [
        (row["report_date"], row["state"], row["state_code"], row["progress_pct"])
        for row in csv_rows
    ] == [
        ("2025-10-25", "Sergipe", "SE", "0.2"),
        ("2025-10-25", "São Paulo", "SP", "0.1"),
        ("2025-10-25", "Total", "", "0.15"),
        ("2025-11-01", "Acre", "AC", "0.3"),
        ("2025-11-01", "Bahia", "BA", ""),
        ("2025-11-01", "Pará", "PA", "0.3"),
    ]
    assert collect_tuples(published_df, "state") == sorted(
        (row["state"],) for row in csv_rows
    )
    assert read_report(spark, output_dir, "quarantine", "path", "reason") == [
        ("2022.zip", "not_zip"),
        ("2025/empty.xlsx", "empty"),
    ]
    assert read_report(spark, output_dir, "rejected_rows", "value") == [("Atlantis",)]
    assert read_report(spark, output_dir, "duplicates", "rows_before", "dropped") == [
        (8, 2)
    ]
    assert ("publisher", 5, 1, 8) in read_report(
        spark, output_dir, "ingest_counts", "level", "files", "empty_files", "records"
    )
    assert read_report(
        spark, output_dir, "summary", "records", "states", "source_files"
    ) == [(6, 6, 3)]
    assert read_report(spark, output_dir, "coverage") == [
        (1, "soybeans", "planting", 6, PREVIOUS_WEEK, BASE_DATE)
    ]

    files_before = read_published_files(output_dir)
    empty_df = rebuild(spark, raw, output_dir, years=[2019, 2022])
    assert (empty_df.columns, empty_df.count(), read_published_files(output_dir)) == (
        PUBLISHED_COLUMNS,
        0,
        files_before,
    )
    assert read_report(spark, output_dir / "empty_run", "quarantine", "path") == [
        ("2022.zip",)
    ]

    assert (
        cli.main(
            [
                "backfill",
                "--raw",
                raw,
                "--output",
                str(output_dir),
                "--years",
                "2025, 2024,",
                "--force",
            ]
        )
        == 0
    )
    backfilled_df = spark.read.parquet(f"{output_dir}/progress.parquet")
    assert collect_tuples(backfilled_df, "state", "progress_pct") == [
        ("Acre", 0.6),
        ("Bahia", None),
    ]
    assert read_report(spark, output_dir, "quarantine", "path") == [
        ("2025/empty.xlsx",)
    ]
    assert read_tree(Path(raw)) == raw_files


def test_parses_year_lists():
    assert (
        parse_years("2025, 2024,,2025") == parse_years([2025, "2024"]) == [2025, 2024]
    )
    assert parse_years(None) == parse_years(" ,") == []
    for years in ("2024,next", [2024.5]):
        with pytest.raises(ValueError, match="integers"):
            parse_years(years)


def test_rebuild_quarantines_unreadable_files_and_publishes_the_rest(
    spark, tmp_path, monkeypatch
):
    files = {
        "2025/a.xlsx": make_workbook(make_block({"Acre": 0.4})),
        "2025/b.xlsx": b"",
        "2023.zip": b"",
    }
    listing_df = landed_files(spark, write_tree(tmp_path / "raw", files))
    # Simulate two files being deleted after the directories were listed.
    stale_df = listing_df.replace(
        {"2025/b.xlsx": "2025/gone.xlsx", "2023.zip": "2022.zip"}, subset="path"
    )
    monkeypatch.setattr(rebuilding, "landed_files", lambda *_: stale_df)
    assert collect_tuples(
        rebuild(spark, tmp_path / "raw", tmp_path / "out"), "state"
    ) == [("Acre",)]
    assert read_report(spark, tmp_path / "out", "quarantine", "path", "reason") == [
        ("2022.zip", "cannot_open"),
        ("2025/gone.xlsx", "cannot_open"),
    ]


@pytest.fixture
def awkward_table(spark, tmp_path):
    texts = [
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'say "x"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
        '\\"',
        "#",
        "ç⁽¹⁾",
        "null",
        "\t",
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, -0.0, 1e300, float("inf"), float("nan")]
    rows = [
        make_record(
            publisher_id=n,
            crop_season=text,
            state_code=text,
            source_file=text,
            progress_pct=numbers[n % len(numbers)],
        )
        for n, text in enumerate(texts)
    ]
    df = make_df(spark, rows, "published_progress")
    df.coalesce(2).write.parquet(f"{tmp_path}/progress.parquet")
    return df


def test_export_preserves_values_and_skips_unknown_formats(
    spark, awkward_table, tmp_path, caplog
):
    for _ in range(2):
        exports = export(
            spark,
            f"{tmp_path}/progress.parquet",
            f"{tmp_path}/out",
            "Parquet, CSV ,xml,csv",
        )
    assert list(exports) == ["parquet", "csv"]
    assert "'xml'" in caplog.text
    for exported_df in exports.values():
        assert_same_rows(exported_df, awkward_table)


def test_export_to_source_path_does_not_lose_data(spark, awkward_table, tmp_path):
    (tmp_path / "alias").symlink_to(tmp_path)
    assert_same_rows(
        export(spark, f"file:{tmp_path}/progress.parquet/", f"{tmp_path}/alias")[
            "parquet"
        ],
        awkward_table,
    )
    with pytest.raises(ValueError, match="would damage"):
        export(
            spark, next(tmp_path.glob("progress.parquet/part-*")), tmp_path, "parquet"
        )


def test_export_of_missing_table_fails_with_clear_error(spark, tmp_path, caplog):
    assert cli.main(["export", "--output", str(tmp_path)]) == 1
    assert "no published table" in caplog.text


def test_cli_runs_query_by_name(spark, data_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "contract_violations",
                "--tables",
                data_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result.parquet").count() == 6


def test_discovery_uses_cli_site_options(spark, tmp_path):
    pages = [
        make_listing_page(
            1, page_number, None, html=f'<a href="/boletim-{page_number}">x</a>'
        )
        for page_number in range(3)
    ]
    make_df(spark, pages, "listing_pages").write.parquet(
        f"{tmp_path}/listing_pages.parquet"
    )
    site_args = [
        "--origin",
        "https://other.example",
        "--link-text",
        "BOLETIM",
        "--page-limit",
        "1",
    ]
    assert (
        cli.main(
            [
                "discover",
                "--tables",
                str(tmp_path),
                "--output",
                str(tmp_path),
                *site_args,
            ]
        )
        == 0
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest.parquet")
    assert collect_tuples(manifest_df, "url") == [
        ("https://other.example/boletim-0/@@download/file",)
    ]
