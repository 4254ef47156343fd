"""Tests for decoding workbooks, unpacking archives and reading directory trees. The corrupt files are synthetic."""

import contextlib
import hashlib
import io
import random
import re
import tracemalloc
import zipfile
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from fieldpace.operators.blocks import records_of
from fieldpace.plans.parsing import (
    find_unreadable_files,
    interpret_decoded,
    parse_workbooks,
)
from fieldpace.plans.unpacking import unpack_to_folders
from fieldpace.sources import archives, packages, trees, xlsx
from fieldpace.sources.packages import ZipPackage, TransientReadError
from fieldpace.sources.trees import landed_files, open_file, select_open_args
from fieldpace.sources.workbooks import ROWS_PER_CHUNK, decode_workbooks, to_typed_cells
from fieldpace.storage import Scratch, stage
from fieldpace.vocabulary import CROPS, STATES
from tests.support.tables import make_block, make_df, collect_tuples
from tests.support.workbooks import (
    package,
    read_tree,
    make_sheet_xml,
    make_workbook,
    write_tree,
    make_zip,
)

STATE_PROGRESS_STRATEGY = st.dictionaries(
    st.sampled_from(list(STATES.values())), st.none() | st.floats(0, 1), min_size=1
)


def make_raw_files_df(spark, contents: dict[str, bytes]):
    return make_df(
        spark,
        [
            {"publisher_id": 1, "path": path, "content": data}
            for path, data in contents.items()
        ],
        "raw_files",
    )


def decode_cells(spark, contents: dict[str, bytes], *columns: str) -> list[tuple]:
    return collect_tuples(
        to_typed_cells(decode_workbooks(make_raw_files_df(spark, contents))), *columns
    )


def test_decodes_all_cell_types(spark):
    shared_strings = '<si><r><t xml:space="preserve"> Mato </t></r><r><t>Grosso</t></r><rPh><t>x</t></rPh></si><si><t/></si>'
    cases = {
        '<c t="s"><v>0</v></c>': ("str", " Mato Grosso", None, None),
        '<c t="s"><v>1</v></c>': ("str", "", None, None),
        '<c t="inlineStr"><is><t>a &amp; b</t></is></c>': ("str", "a & b", None, None),
        '<c t="str"><f>A1</f><v>50%</v></c>': ("str", "50%", None, None),
        '<c t="e"><f>1/0</f><v>#DIV/0!</v></c>': ("str", "#DIV/0!", None, None),
        '<c t="b"><v>0</v></c>': ("bool", None, 0.0, None),
        "<c><f>1/4</f><v>2.5E-1</v></c>": ("num", None, 0.25, None),
        '<c s="1"><v>45962.75</v></c>': ("date", None, None, date(2025, 11, 1)),
        '<c s="3"><v>59</v></c>': ("date", None, None, date(1900, 2, 28)),
        '<c t="d"><v>2025-11-01T23:00:00Z</v></c>': (
            "date",
            None,
            None,
            date(2025, 11, 1),
        ),
        '<c s="2"><v>0.5</v></c>': ("other", None, None, None),
        '<c s="1"><v>1E300</v></c>': ("other", None, None, None),
        '<c s="4"><v>45962</v></c>': ("num", None, 45962.0, None),
        '<c s="5"><v>45962</v></c>': ("num", None, 45962.0, None),
    }
    empty_cells = '<c s="1"/><c><f>A1</f></c><c><v/></c>'
    content = package(
        f"<sheetData><row>{''.join(cases)}{empty_cells}</row></sheetData>",
        strings=shared_strings,
    )
    cells = decode_cells(
        spark, {"a.xlsx": content}, "row_idx", "col_idx", "declared_cols", "cell.*"
    )
    assert cells == [
        (1, col_idx, None, *cell) for col_idx, cell in enumerate(cases.values(), 1)
    ]


def test_reads_only_active_sheet_using_date_system_and_ignoring_declared_range(spark):
    active_sheet_xml = '<dimension ref="A1"/><sheetData><row r="12"><c r="AB12" s="1"><v>1</v></c></row></sheetData>'
    content = package(
        make_sheet_xml([["draft"]]), active_sheet_xml, active=1, from_1904=True
    )
    cells = decode_cells(
        spark, {"a.xlsx": content}, "row_idx", "col_idx", "declared_cols", "cell.date"
    )
    assert cells == [(12, 28, 1, date(1904, 1, 2))]


def test_shared_workbook_parts_are_parsed_once(monkeypatch):
    def read_sheet(number: int, **options) -> tuple:
        sheet = xlsx.read_active_sheet(
            io.BytesIO(
                package(
                    make_sheet_xml([[number]]), make_sheet_xml([[-number]]), **options
                )
            )
        )
        return sheet.from_1904, [cell[-1] for _, cells in sheet.rows for cell in cells]

    assert read_sheet(1) == (False, [1])
    parse_calls = []
    original_parse = xlsx.ElementTree.fromstring
    monkeypatch.setattr(
        xlsx.ElementTree,
        "fromstring",
        lambda xml: parse_calls.append(xml) or original_parse(xml),
    )
    assert read_sheet(2) == (False, [2]) and not parse_calls
    assert read_sheet(3, active=1, from_1904=True) == (True, [-3])


def test_parser_cache_limits_entry_count_and_size():
    parse_calls = []
    cached_parse = xlsx._memoize_parser(lambda xml: parse_calls.append(xml) or len(xml))
    small_parts = [bytes(size) for size in range(xlsx._MAX_CACHED_PARTS + 1)]
    oversized_part = bytes(xlsx._MAX_CACHED_BYTES + 1)
    parts = [*small_parts, small_parts[0], oversized_part, oversized_part]
    assert (
        list(map(cached_parse, parts)) == list(map(len, parts)) and parse_calls == parts
    )


def test_reads_all_rows_of_multi_chunk_sheet(spark, monkeypatch):
    monkeypatch.setattr(xlsx, "HELD_ROWS", 100)
    numbers = range(2 * ROWS_PER_CHUNK + 1)
    content = make_workbook([[number] for number in numbers], "XFD")
    assert decode_cells(spark, {"a.xlsx": content}, "cell.num", "declared_cols") == [
        (number, 16384) for number in numbers
    ]


def test_unreadable_files_are_quarantined_and_produce_no_cells(spark):
    valid_workbook = make_workbook([["Acre"]])
    invalid_files = {
        "empty.xlsx": (b"", "empty"),
        "page.xlsx": (b"<html>503</html>", "not_zip"),
        "cut.xlsx": (valid_workbook[:-30], "not_zip"),
        "other.xlsx": (make_zip({"readme.txt": "x"}), "bad_workbook"),
        "tab.xlsx": (package(make_sheet_xml([["Acre"]]), active=1), "bad_workbook"),
        "negative tab.xlsx": (
            package(make_sheet_xml([["Acre"]]), active=-1),
            "bad_workbook",
        ),
        "tail.xlsx": (package(make_sheet_xml([["Acre"]]) + "<open>"), "bad_workbook"),
        "string.xlsx": (
            package('<sheetData><row><c t="s"><v>9</v></c></row></sheetData>'),
            "bad_workbook",
        ),
        "negative.xlsx": (
            package(
                '<sheetData><row><c t="s"><v>-1</v></c></row></sheetData>',
                strings="<si><t>x</t></si>",
            ),
            "bad_workbook",
        ),
        "number.xlsx": (
            package("<sheetData><row><c><v>x</v></c></row></sheetData>"),
            "bad_workbook",
        ),
        "row.xlsx": (
            package(
                '<sheetData><row r="99999999999"><c><v>1</v></c></row></sheetData>'
            ),
            "bad_workbook",
        ),
        "2020.zip": (b"", "empty"),
        "2021.zip": (
            make_zip({"a.xlsx": "payload"}, zipfile.ZIP_STORED).replace(
                b"payload", b"pay1oad"
            ),
            "not_zip",
        ),
    }
    non_quarantined_files = {
        "good.xlsx": valid_workbook,
        "2022.zip": make_zip({"broken.xlsx": "x"}),
        "~$lock.xlsx": b"x",
        "x/2023.zip": b"x",
    }
    contents = {
        path: content for path, (content, _) in invalid_files.items()
    } | non_quarantined_files
    assert collect_tuples(
        find_unreadable_files(make_raw_files_df(spark, contents)),
        "path",
        "size_bytes",
        "reason",
    ) == sorted(
        (path, len(content), reason)
        for path, (content, reason) in invalid_files.items()
    )
    assert decode_cells(spark, contents, "path") == [("good.xlsx",)]


def test_reads_all_files_in_directory_tree(spark, tmp_path):
    files = {
        "2023.zip": b"z",
        "2025/_a.xlsx": b"1",
        "2025/.b.xlsx": b"2",
        "2025/empty.xlsx": b"",
        "2025/x y/ç %20.gz": b"3",
    }
    write_tree(tmp_path / "publisher_id=4", files)
    write_tree(tmp_path / "publisher_id=9", {"a.xlsx": b"4"})

    def read_files(location):
        results = []
        for publisher_id, *open_args in collect_tuples(
            select_open_args(landed_files(spark, location))
        ):
            with open_file(*open_args) as source:
                results.append((publisher_id, open_args[0], source.read()))
        return results

    assert read_files(f"file://{tmp_path}/") == [
        *((4, *file) for file in sorted(files.items())),
        (9, "a.xlsx", b"4"),
    ]
    assert (
        read_files(tmp_path / "publisher_id=9")
        == read_files(tmp_path / "publisher_id=9/a.xlsx")
        == [(1, "a.xlsx", b"4")]
    )
    with pytest.raises(FileNotFoundError):
        landed_files(spark, tmp_path / "nowhere")


def test_unpack_flattens_archives_into_year_folders_and_is_idempotent(spark, tmp_path):
    members = {
        "x/a.xlsx": "old",
        "y/a.xlsx": "new",
        "../../A.XLSX": "upper",
        "__MACOSX/a.xlsx": "junk",
        "r.pdf": "pdf",
    }
    write_tree(
        tmp_path / "raw/publisher_id=1",
        {"2023.zip": make_zip(members), "2024.zip": b"cut"},
    )
    for _ in range(2):
        members_df = unpack_to_folders(
            spark, tmp_path / "raw", tmp_path / "files", tmp_path / "out"
        )
        assert read_tree(tmp_path / "files/publisher_id=1") == {
            "2023/a.xlsx": b"new",
            "2023/A.XLSX": b"upper",
        }
    assert collect_tuples(members_df)[1] == (
        1,
        "2023/a.xlsx",
        2023,
        "a.xlsx",
        "y/a.xlsx",
        3,
        hashlib.sha256(b"new").hexdigest(),
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/reports/unpacked.parquet")
    ) == [(1, 2023, 2)]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/reports/quarantine.parquet"), "path"
    ) == [("2024.zip",)]


def test_unpacks_single_tree_in_place_with_overlong_filename(spark, tmp_path):
    long_name = "é" * 200 + ".xlsx"
    files = {"2023.zip": make_zip({"a.xlsx": "a", long_name: "b"})}
    raw = write_tree(tmp_path / "raw", files)
    assert unpack_to_folders(spark, raw, raw, tmp_path).count() == 2
    [(path, saved_as)] = collect_tuples(
        spark.read.parquet(f"{tmp_path}/reports/renamed.parquet"), "path", "saved_as"
    )
    assert (
        path == f"2023/{long_name}"
        and saved_as.startswith("2023/éé")
        and saved_as.endswith(".xlsx")
    )
    sidecar = {f"2023/.{saved_as[5:]}.name": long_name.encode()}
    assert (
        read_tree(tmp_path / "raw")
        == files | {"2023/a.xlsx": b"a", saved_as: b"b"} | sidecar
    )
    assert {
        listed_path
        for (listed_path,) in collect_tuples(landed_files(spark, raw), "path")
    } == {*files, "2023/a.xlsx", path, *sidecar}
    with open_file(path, None, raw) as source:
        assert source.read() == b"b"


def test_lists_only_requested_year_folders(spark, tmp_path, monkeypatch):
    files = dict.fromkeys(
        [
            "2023.zip",
            "2023/a.xlsx",
            "2024.zip",
            "2024/x/b.xlsx",
            "20245/c.xlsx",
            "d.xlsx",
        ],
        b"",
    )
    write_tree(tmp_path / "raw/publisher_id=4", files)
    write_tree(tmp_path / "raw/publisher_id=9", {"2023/e.xlsx": b"", "2019": b""})
    original_look_up = trees._look_up
    log_path = tmp_path / "listed"

    def spy_look_up(entry, selector):
        if not isinstance(selector, list):
            with log_path.open("a") as log_file:
                log_file.write(f"{selector.base_dir}\n")
        return original_look_up(entry, selector)

    monkeypatch.setattr(trees, "_look_up", spy_look_up)
    files_df = landed_files(spark, tmp_path / "raw", [2024, 2019])
    assert collect_tuples(files_df, "publisher_id", "path") == [
        (4, "2024.zip"),
        (4, "2024/x/b.xlsx"),
    ]
    assert log_path.read_text().splitlines() == [f"{tmp_path}/raw/publisher_id=4/2024"]


def test_archive_is_split_across_tasks_and_rejected_on_any_corruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "SPLIT_BYTES", 50_000)
    members = {f"{n // 8}/{n % 8}.xlsx": f"member {n}".encode() for n in range(11)}
    valid_archive = make_zip(members | {"notes.txt": b"payload"}, zipfile.ZIP_STORED)
    contents = {
        "2021.zip": b"cut",
        "2022.zip": valid_archive.replace(b"payload", b"pay1oad"),
        "2023.zip": valid_archive,
    }
    files_df = landed_files(
        spark, write_tree(tmp_path / "raw", contents | {"2024.zip": make_zip({})})
    )
    splits_df = archives.split_archives(files_df, Scratch(spark)).withColumn(
        "task", spark_partition_id()
    )
    ranges = collect_tuples(
        splits_df.filter("archive = '2023.zip'"), "start", "stop", "task"
    )
    assert [bounds for *bounds, _ in ranges] == [[0, 3], [3, 6], [6, 9], [9, None]]
    assert len({partition_id for *_, partition_id in ranges}) > 1

    deduplicated_members = {
        f"2023/{name[2:]}": content for name, content in members.items()
    }
    failures = [("2021.zip", "not_zip", None), ("2022.zip", "not_zip", None)]
    unpacked_rows = collect_tuples(
        archives.unpack_archives(files_df), "path", "reason", "content"
    )
    assert unpacked_rows == failures + [
        (path, None, content) for path, content in deduplicated_members.items()
    ]
    extracted_df = archives.extract_archives(
        files_df, tmp_path / "files", single_tree=True
    )
    assert collect_tuples(extracted_df, "path", "reason") == [
        row[:2] for row in unpacked_rows
    ]
    assert read_tree(tmp_path / "files") == deduplicated_members

    write_tree(tmp_path / "raw", {"2023.zip": make_zip({"new.xlsx": b""} | members)})
    monkeypatch.setattr(archives, "split_archives", lambda *_: splits_df.drop("task"))
    assert collect_tuples(archives.list_archives(files_df), "path", "reason")[2:] == [
        ("2023.zip", "cannot_open")
    ]


def test_oversized_member_does_not_affect_other_members(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "_VALUE_BYTES", 1_000)
    monkeypatch.setattr(archives, "_HELD_BYTES", 10)
    oversized_content = bytes(600_000)
    files_df = make_raw_files_df(
        spark,
        {
            "2023.zip": make_zip(
                {
                    "scan.pdf": oversized_content,
                    "large.xlsx": oversized_content,
                    "a.xlsx": "a",
                }
            )
        },
    )
    assert collect_tuples(
        archives.unpack_archives(files_df), "path", "reason", "content"
    ) == [
        ("2023/a.xlsx", None, b"a"),
        ("2023/large.xlsx", "too_large", None),
    ]
    assert archives.extract_archives(files_df, tmp_path, single_tree=True).count() == 2
    assert read_tree(tmp_path) == {
        "2023/a.xlsx": b"a",
        "2023/large.xlsx": oversized_content,
    }
    assert "binary" not in dict(archives.list_archives(files_df).dtypes).values()


def test_decodes_large_and_out_of_order_row_indices(spark):
    coordinates = [(1_048_577, "A"), (2, "A"), (1_048_577, "B")]
    xml = "".join(
        f'<row r="{row}"><c r="{column}{row}"><v>1</v></c></row>'
        for row, column in coordinates
    )
    cells = decode_cells(
        spark,
        {"a.xlsx": package(f"<sheetData>{xml}</sheetData>")},
        "row_idx",
        "col_idx",
    )
    assert cells == [(2, 1), (1_048_577, 1), (1_048_577, 2)]


def test_decodes_large_out_of_order_sheet_in_bounded_memory(monkeypatch):
    def measure_peak_bytes(num_rows: int) -> int:
        xml = "".join(
            f'<row r="{row}"><c><v>{row}</v></c></row>'
            for row in range(num_rows, 0, -1)
        )
        content = package(f"<sheetData>{xml}</sheetData>")
        tracemalloc.start()
        try:
            sheet = xlsx.read_active_sheet(io.BytesIO(content))
            assert not sheet.in_order and sum(1 for _ in sheet.rows) == num_rows
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(xlsx, "HELD_ROWS", 100)
    monkeypatch.setattr(packages, "_CHUNK_BYTES", 1 << 14)
    assert measure_peak_bytes(20_000) < 1.2 * measure_peak_bytes(2_000)


def test_merges_out_of_order_row_fragments(spark, vocabulary):
    rows = [
        row for block_idx in range(60) for row in make_block({"Acre": block_idx / 100})
    ]
    fragments = [
        f'<row r="{cell_match[1]}">{cell_match[0]}</row>'
        for cell_match in re.finditer(r'<c r="\w(\d+)".*?</c>', make_sheet_xml(rows))
    ]
    random.Random(0).shuffle(fragments)
    contents = {
        "a.xlsx": make_workbook(rows),
        "b.xlsx": package(f"<sheetData>{''.join(fragments * 2)}</sheetData>"),
    }
    records_df = parse_workbooks(make_raw_files_df(spark, contents), vocabulary).records
    expected = [
        (path, 5 * block_idx + 5, 0.1, block_idx / 100)
        for path in contents
        for block_idx in range(60)
    ]
    assert (
        collect_tuples(records_df, "path", "row_idx", "prev_year_pct", "progress_pct")
        == expected
    )


def test_io_error_is_treated_as_transient_not_as_corruption():
    class FailingReader(pa.BufferReader):
        def read(self, size=None):
            raise OSError("connection reset")

    with pytest.raises(TransientReadError):
        ZipPackage(trees._StorageFileReader(FailingReader(make_zip({"a.xlsx": "a"}))))


def test_large_single_crop_workbook_is_partitioned_without_shuffling_cells(
    spark, vocabulary, many_partitions
):
    progress_values = [number / 1_000 for number in range(400)]
    content = make_workbook(
        make_block({})
        + [
            row
            for progress in progress_values
            for row in [["Acre", 0, 0, progress], *[["Nota:"]] * 4]
        ]
    )
    rows_df = interpret_decoded(
        stage(decode_workbooks(make_raw_files_df(spark, {"a.xlsx": content}))),
        vocabulary,
        "carry",
        253,
    )
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        rows_df.explain("formatted")
    [shuffle_input] = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan.getvalue(), re.MULTILINE
    )
    assert "label_b" in shuffle_input and not re.search(
        "cell|col_idx|stored", shuffle_input
    )
    assert [
        progress
        for _, progress in collect_tuples(
            records_of(rows_df), "row_idx", "progress_pct"
        )
    ] == progress_values
    assert (
        len(
            set(
                collect_tuples(
                    rows_df.filter("is_record").withColumn(
                        "task", spark_partition_id()
                    ),
                    "task",
                )
            )
        )
        > 3
    )


@settings(max_examples=2, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(CROPS)),
            st.dates(date(1900, 3, 1)),
            STATE_PROGRESS_STRATEGY,
        ),
        min_size=20,
    )
)
def test_blocks_round_trip_through_workbook(spark, vocabulary, blocks):
    content = make_workbook(
        [
            row
            for crop, report_date, progress_by_state in blocks
            for row in make_block(progress_by_state, report_date, crop)
        ]
    )
    records_df = parse_workbooks(
        make_raw_files_df(spark, {"a.xlsx": content}), vocabulary
    ).records
    actual = [
        row[1:]
        for row in collect_tuples(
            records_df, "row_idx", "crop", "report_date", "state", "progress_pct"
        )
    ]
    assert actual == [
        (CROPS[crop], report_date, *entry)
        for crop, report_date, progress_by_state in blocks
        for entry in progress_by_state.items()
    ]


def test_decoded_files_are_not_coalesced_to_one_partition_per_core(
    spark, vocabulary, monkeypatch
):
    def spy_interpret_decoded(decoded_df, *args, **kwargs):
        file_and_partition_counts.append(
            (len(decoded_df.inputFiles()), decoded_df.rdd.getNumPartitions())
        )
        return interpret_decoded(decoded_df, *args, **kwargs)

    file_and_partition_counts = []
    num_files = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "fieldpace.plans.parsing.interpret_decoded", spy_interpret_decoded
    )
    file_columns = {
        "path": lit("a.xlsx"),
        "content": lit(make_workbook(make_block({"Bahia": 0.5}))),
    }
    files_df = (
        spark.range(0, num_files, 1, num_files)
        .toDF("publisher_id")
        .withColumns(file_columns)
    )
    assert parse_workbooks(files_df, vocabulary).records.count() == num_files
    assert file_and_partition_counts == [(num_files, num_files)]
