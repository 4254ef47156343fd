"""Tests for archive eligibility and splitting archives across tasks. The archives and their corruption are synthetic."""

import io
import random
import zipfile
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from fieldpace.operators.inventory import flag_eligible_archives
from fieldpace.sources import archives
from fieldpace.sources.packages import SparseFile, ZipPackage, UnreadableFileError
from fieldpace.storage import Scratch
from tests.support.tables import BASE_TIMESTAMP, make_df, collect_tuples
from tests.support.workbooks import read_tree, make_zip

MEMBERS = {
    f"{n // 8}/{n % 8}.xlsx": random.Random(n).randbytes(8_000) for n in range(11)
}


def make_shuffled_archive() -> bytes:
    """Build a ZIP archive with a shuffled central directory, a preamble and a trailing comment."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in MEMBERS.items():
            with archive.open(name, "w", force_zip64=True) as member:
                member.write(content)
        random.Random(0).shuffle(archive.infolist())
        archive.comment = b"a comment"
    return b"a preamble" + buffer.getvalue()


def read_in_excerpts(content: bytes, step: int) -> list[bytes]:
    full_archive = ZipPackage(io.BytesIO(content))
    member_contents = []
    starts = range(0, len(full_archive.members), step)
    for start, extents in zip(
        starts,
        full_archive.extents(
            [full_archive.members[start : start + step] for start in starts]
        ),
    ):
        split = ZipPackage(
            SparseFile(
                io.BytesIO(b"".join(content[begin:end] for begin, end in extents)),
                extents,
            )
        )
        member_contents += map(split.read, split.members[start : start + step])
    return member_contents


@pytest.mark.parametrize(
    "content", [make_zip(MEMBERS), make_shuffled_archive()], ids=["plain", "shuffled"]
)
def test_split_reads_match_full_read_regardless_of_corruption_offset(content):
    def get_result_or_error(read_fn, *args):
        try:
            return read_fn(*args)
        except UnreadableFileError as error:
            return error.args[0]

    def read_full_archive(content: bytes) -> list[bytes]:
        package = ZipPackage(io.BytesIO(content))
        return list(map(package.read, package.members))

    assert sorted(read_in_excerpts(content, 3)) == sorted(MEMBERS.values())
    for offset in (
        *range(80),
        *range(80, len(content), 997),
        *range(len(content) - 750, len(content)),
    ):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]
        )
        assert get_result_or_error(
            read_in_excerpts, corrupted, 3
        ) == get_result_or_error(read_full_archive, corrupted), offset


def test_splits_large_archive_across_tasks_by_byte_range(spark, tmp_path, monkeypatch):
    valid_archive = make_zip(MEMBERS | {"notes.txt": b"payload"}, zipfile.ZIP_STORED)
    landed_files = {
        "2019.zip": None,
        "2020.zip": make_zip({"a.xlsx": b"a"}),
        "2021.zip": valid_archive[:-30],
    }
    landed_files |= {
        "2022.zip": valid_archive.replace(b"payload", b"pay1oad"),
        "2023.zip": valid_archive,
    }
    rows = [
        {"publisher_id": 1, "path": path, "content": content}
        for path, content in landed_files.items()
    ]
    files_df = make_df(spark, rows, "raw_files")
    columns = ("path", "reason", "size_bytes", "content")
    unsplit_rows = collect_tuples(archives.unpack_archives(files_df), *columns)
    expected_failures = {
        "2019.zip": "cannot_open",
        "2021.zip": "not_zip",
        "2022.zip": "not_zip",
    }
    assert {
        path: reason for path, reason, *_ in unsplit_rows if reason
    } == expected_failures

    monkeypatch.setattr(archives, "SPLIT_BYTES", 50_000)
    splits_df = archives.split_archives(files_df, Scratch(spark)).withColumn(
        "task", spark_partition_id()
    )
    splits = collect_tuples(splits_df.filter("archive = '2023.zip'"), "task", "content")
    assert len(splits) == 6 and len({task for task, _ in splits}) > 1
    assert max(len(content) for _, content in splits) < len(valid_archive) / 5
    assert collect_tuples(archives.unpack_archives(files_df), *columns) == unsplit_rows

    extracted_df = archives.extract_archives(files_df, tmp_path, single_tree=True)
    assert collect_tuples(extracted_df, "path", "reason") == [
        row[:2] for row in unsplit_rows
    ]
    assert read_tree(tmp_path) == {"2020/a.xlsx": b"a"} | {
        f"2023/{name[2:]}": data for name, data in MEMBERS.items()
    }


def test_archive_eligibility_is_evaluated_as_of_each_landing_time(spark):
    landings = [
        ("2023.zip", 1),
        ("2023/a.xlsx", 2),
        ("2023.zip", 2),
        ("2023.zip", 3),
        ("2024.zip", 4),
    ]
    landings += [("2024/deeper/b.xlsx", 0), ("2024/notes.txt", 0), ("20245/c.xlsx", 0)]
    rows = [
        {
            "publisher_id": 1,
            "path": path,
            "landed_at": BASE_TIMESTAMP + timedelta(hours=hour),
        }
        for path, hour in landings
    ]
    flagged_rows = collect_tuples(
        flag_eligible_archives(make_df(spark, rows, "raw_files").drop("content")),
        "path",
        "landed_at",
        "counts",
    )
    assert [is_eligible for *_, is_eligible in flagged_rows] == [
        True,
        False,
        False,
        True,
    ]
