"""Tests for workbooks whose shared strings exceed the per-task memory limit. Non-sample workbooks are synthetic."""

import io
import tracemalloc

from pyspark.sql.functions import spark_partition_id

from fieldpace.operators import groups
from fieldpace.plans.parsing import parse_workbooks
from fieldpace.sources import packages, workbooks, xlsx
from fieldpace.sources.tables import read_table
from fieldpace.sources.trees import landed_files
from fieldpace.sources.workbooks import (
    decode_workbooks,
    has_complete_rows,
    to_typed_cells,
)
from fieldpace.storage import default_setting, stage
from tests.support.comparison import assert_same_rows
from tests.support.tables import collect_tuples
from tests.support.workbooks import package, write_tree


def make_shared_string_workbook(string_indices: list[int], num_strings: int) -> bytes:
    """Build a workbook in which each row references one shared string by index."""
    rows_xml = "".join(
        f'<row><c t="s"><v>{index}</v></c></row>' for index in string_indices
    )
    strings_xml = "".join(
        f"<si><t>text {index}</t></si>" for index in range(num_strings)
    )
    return package(f"<sheetData>{rows_xml}</sheetData>", strings=strings_xml)


def test_peak_memory_stays_bounded_as_shared_strings_grow(monkeypatch):
    def measure_peak_bytes(num_strings: int) -> int:
        source = io.BytesIO(
            make_shared_string_workbook(list(range(num_strings)), num_strings)
        )
        tracemalloc.start()
        try:
            sheet = xlsx.read_active_sheet(source)
            num_references = sum(
                cell_type == "shared" for _, [(_, cell_type, _, _)] in sheet.rows
            )
            assert (
                num_strings - 200
                < num_references
                == sum(1 for _ in sheet.other_strings)
                < num_strings
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(xlsx, "HELD_ROWS", 100)
    monkeypatch.setattr(xlsx, "HELD_STRING_BYTES", 5_000)
    monkeypatch.setattr(packages, "_CHUNK_BYTES", 1 << 13)
    assert measure_peak_bytes(20_000) < 1.2 * measure_peak_bytes(2_000)


def test_shared_string_join_matches_in_memory_lookup_on_samples(
    spark, data_dir, vocabulary, monkeypatch
):
    files = read_table(spark, data_dir, "raw_files")
    in_memory_df = stage(decode_workbooks(files))
    expected_records = parse_workbooks(files, vocabulary).records
    monkeypatch.setattr(xlsx, "HELD_STRING_BYTES", 200)
    unresolved_df = stage(decode_workbooks(files))
    assert has_complete_rows(in_memory_df) and not has_complete_rows(unresolved_df)
    cells, expected_cells = (
        to_typed_cells(df).select("*", "cell.*").drop("cell")
        for df in (unresolved_df, in_memory_df)
    )
    assert_same_rows(cells, expected_cells)
    assert_same_rows(parse_workbooks(files, vocabulary).records, expected_records)


def test_skewed_shared_string_in_file_on_disk_is_spread_across_partitions(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(xlsx, "HELD_STRING_BYTES", 0)
    monkeypatch.setattr(workbooks, "FETCHED_BYTES", 0)
    monkeypatch.setattr(groups, "is_small", lambda *_: False)
    string_indices = [row if row % 3 == 0 else 599 for row in range(600)]
    contents = {
        "a.xlsx": make_shared_string_workbook(string_indices, 600),
        "b.xlsx": make_shared_string_workbook([0, 2], 2),
        "c.xlsx": make_shared_string_workbook([-1], 2),
    }
    decoded = stage(
        decode_workbooks(landed_files(spark, write_tree(tmp_path, contents)))
    )
    expected_reasons = [
        ("a.xlsx", None),
        ("b.xlsx", "bad_workbook"),
        ("c.xlsx", "bad_workbook"),
    ]
    assert (
        collect_tuples(decoded.filter("piece = 0"), "path", "reason")
        == expected_reasons
    )

    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        cells = collect_tuples(
            to_typed_cells(decoded).select(
                "row_idx", "cell.text", spark_partition_id().alias("task")
            )
        )
    assert [text for _, text, _ in cells] == [
        f"text {index}" for index in string_indices
    ]
    assert (
        len({partition_id for _, text, partition_id in cells if text == "text 599"}) > 3
    )
