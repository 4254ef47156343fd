"""Extract workbooks from yearly ZIP archives into flat year folders.

A workbook's path is `<year>/<base name>`. If members share a base name, the last one is kept. An
unreadable archive produces a single row with its own path and a `reason`. All results are staged.

Each archive is split into member ranges using its central directory, and each range is decompressed in its own task.
For a file in storage, the task reads its range directly. For a binary column, it receives only that range, compressed.
"""

import hashlib
import io
import math
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import pairwise
from typing import NamedTuple
from zipfile import ZipInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from fieldpace.functions.paths import archive_year
from fieldpace.operators.groups import broadcast_if_small, first_per_group
from fieldpace.sources.formats import create_empty_df
from fieldpace.sources.packages import (
    CANNOT_OPEN,
    SparseFile,
    ZipPackage,
    UnreadableFileError,
)
from fieldpace.sources.tasks import flat_map_files
from fieldpace.sources.trees import (
    open_file,
    select_open_args,
    save_file,
    to_storage_path,
)
from fieldpace.storage import Scratch, canonicalize_path

# Target uncompressed size of a split. A larger member gets its own split.
SPLIT_BYTES = 32 << 20
# Seek overhead per member, expressed as the equivalent number of decompressed bytes.
_MEMBER_OVERHEAD_BYTES = 16 << 10
# Maximum size of a single Spark value.
_VALUE_BYTES = 2**31 - 1024
# Workbooks up to this total size are buffered until their split is verified. Above it, they are read twice.
_HELD_BYTES = 64 << 20

_ARCHIVE_KEY = ["publisher_id", "archive"]
_SPLIT_SCHEMA = (
    "publisher_id bigint, archive string, content binary, tree string, landed_at timestamp, "
    "start int, stop int, directory string, extents array<array<bigint>>, cost bigint"
)
_MEMBER_SCHEMA = (
    "publisher_id bigint, path string, size_bytes bigint, reason string, detail string, member string, "
    "archive string, landed_at timestamp"
)
_MEMBER_CONTENT_SCHEMA = f"{_MEMBER_SCHEMA}, content binary"


class _Split(NamedTuple):
    publisher_id: int
    package: ZipPackage
    members: list[ZipInfo]
    # Workbook members keyed by path, excluding those superseded by a later member anywhere in the archive.
    workbooks: dict[str, ZipInfo]


def filter_yearly_archives(files: DataFrame) -> DataFrame:
    """Filter to files named `<year>.zip` and add a `year` column."""
    return files.withColumn("year", archive_year("path")).filter(
        col("year").isNotNull()
    )


def split_archives(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Split yearly archives into `[start, stop)` member ranges and distribute them across tasks.

    Nothing is decompressed here. An archive with an unreadable directory becomes one split that later reports the error.
    An archive in a binary column that is no larger than `SPLIT_BYTES` is used as a single split and is not shuffled.
    """
    archives = select_open_args(
        filter_yearly_archives(files), "landed_at"
    ).withColumnRenamed("path", "archive")
    if "tree" in files.columns:
        return _distribute_splits(archives, scratch)
    is_large = coalesce(octet_length("content"), lit(0)) > SPLIT_BYTES
    if archives.filter(is_large).isEmpty():
        return archives
    large_archive_splits = _distribute_splits(archives.filter(is_large), scratch)
    return large_archive_splits.unionByName(
        archives.filter(~is_large), allowMissingColumns=True
    )


def list_archives(files: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """List the names and sizes of the workbooks in the yearly archives. Tasks return only metadata, not content."""
    scratch = scratch or Scratch(files.sparkSession)
    return _read_splits(
        split_archives(files, scratch), _verify_split, _MEMBER_SCHEMA, scratch
    )


def unpack_archives(files: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return the workbooks in the yearly archives, with their `content`.

    A workbook over Spark's value size limit gets the reason `too_large` instead. Use `extract_archives` to save it.
    """

    def read_contents(split: _Split) -> Iterable[dict]:
        too_large = {
            "reason": "too_large",
            "detail": "unpack the archive into its year folder",
        }
        workbooks = split.workbooks.values()
        contents = (
            (
                {"content": split.package.read(m)}
                if m.file_size <= _VALUE_BYTES
                else too_large
            )
            for m in workbooks
        )
        if sum(member.file_size for member in workbooks) <= _HELD_BYTES:
            contents = list(contents)
        split.package.verify(split.members)
        return contents

    scratch = scratch or Scratch(files.sparkSession)
    return _read_splits(
        split_archives(files, scratch), read_contents, _MEMBER_CONTENT_SCHEMA, scratch
    )


def empty_unpacked_df(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the `unpack_archives` schema, without scanning any files."""
    return create_empty_df(spark, _MEMBER_CONTENT_SCHEMA)


def extract_archives(
    files: DataFrame,
    trees_dir: str,
    single_tree: bool = False,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Save each workbook listed by `list_archives`, adding its `sha256` checksum and `saved_as` path.

    Files are written to `<trees_dir>/publisher_id=<n>`, or directly to `trees_dir` if `single_tree` is set. An
    archive is only extracted after all its splits pass the integrity check.
    """
    root = canonicalize_path(files.sparkSession, trees_dir)
    scratch = scratch or Scratch(files.sparkSession)
    splits = split_archives(files, scratch)
    schema = f"{_MEMBER_SCHEMA}, sha256 string, saved_as string"

    def save_workbooks(split: _Split) -> Iterator[dict]:
        if len(split.members) == len(split.package.members):
            split.package.verify()
        tree = root if single_tree else f"{root}/publisher_id={split.publisher_id}"
        for path, member in split.workbooks.items():
            yield {
                "sha256": save_file(tree, path, split.package.chunks(member)),
                "saved_as": to_storage_path(path),
            }

    if "start" not in splits.columns:
        return _read_splits(splits, save_workbooks, schema, scratch)
    failed_archives = _filter_failed_archives(
        _read_splits(
            splits.filter(col("start").isNotNull()),
            _verify_split,
            _MEMBER_SCHEMA,
            scratch,
        )
    )
    failed_archives = scratch.stage(failed_archives)
    saved = _read_splits(
        splits.join(broadcast_if_small(failed_archives), _ARCHIVE_KEY, "left_anti"),
        save_workbooks,
        schema,
        scratch,
    )
    return saved.unionByName(failed_archives, allowMissingColumns=True)


def filter_workbook_members(unpacked: DataFrame) -> DataFrame:
    """Return the non-error workbook rows from `list_archives`, `unpack_archives` or `extract_archives`."""
    return unpacked.filter(col("reason").isNull()).drop("reason", "detail")


def _distribute_splits(archives: DataFrame, scratch: Scratch) -> DataFrame:
    splits = scratch.stage(
        flat_map_files(archives, partial(_split_archive, SPLIT_BYTES), _SPLIT_SCHEMA)
    )
    num_splits, total_cost = splits.agg(count("*"), F.sum("cost")).first()
    target_partitions = max(
        archives.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_cost or 0) / SPLIT_BYTES),
    )
    return splits.drop("cost").repartition(max(min(target_partitions, num_splits), 1))


def _split_archive(
    split_bytes: int,
    publisher_id: int,
    path: str,
    content: bytes | None,
    tree: str | None,
    landed_at: datetime,
) -> Iterator[dict]:
    """Yield the splits of one archive. A split without `start` and `stop` covers the whole archive."""
    archive_row = {
        "publisher_id": publisher_id,
        "archive": path,
        "content": content,
        "tree": tree,
        "landed_at": landed_at,
    }
    try:
        with open_file(path, content, tree) as source:
            package = ZipPackage(source)
        starts, costs = _compute_split_ranges(package.members, split_bytes)
    except UnreadableFileError:
        starts, costs = [0], [0]
    if len(starts) == 1:
        yield archive_row | {"cost": costs[0]}
        return
    ranges = list(pairwise([*starts, None]))
    fingerprint = _fingerprint(package)
    all_extents = package.extents(
        [package.members[start:stop] for start, stop in ranges]
    )
    for (start, stop), cost, extents in zip(ranges, costs, all_extents):
        split = archive_row | {
            "start": start,
            "stop": stop,
            "directory": fingerprint,
            "cost": cost,
        }
        if content is not None:
            split |= {
                "content": b"".join(content[offset:end] for offset, end in extents),
                "extents": extents,
            }
        yield split


def _compute_split_ranges(
    members: list[ZipInfo], split_bytes: int
) -> tuple[list[int], list[int]]:
    """Return the starting member index and estimated cost of each split."""
    starts, costs = [0], [0]
    for index, member in enumerate(members):
        cost = max(member.file_size, member.compress_size) + _MEMBER_OVERHEAD_BYTES
        if costs[-1] and costs[-1] + cost > split_bytes:
            starts.append(index)
            costs.append(0)
        costs[-1] = min(costs[-1] + cost, split_bytes)
    return starts, costs


def _read_splits(
    splits: DataFrame,
    process_split: Callable[[_Split], Iterable[dict]],
    schema: str,
    scratch: Scratch,
) -> DataFrame:
    """Read splits into one row per workbook, or one error row per unreadable archive.

    `process_split` yields extra columns for each workbook and must raise any corruption error before its first result.
    """

    def read_split(
        publisher_id,
        path,
        content,
        tree,
        landed_at,
        start=None,
        stop=None,
        directory=None,
        extents=None,
    ) -> Iterator[dict]:
        archive_row = {
            "publisher_id": publisher_id,
            "path": path,
            "archive": path,
            "landed_at": landed_at,
        }
        try:
            with open_file(path, content, tree) as archive_file:
                source = SparseFile(archive_file, extents) if extents else archive_file
                archive_row["size_bytes"] = source.seek(0, io.SEEK_END)
                package = ZipPackage(source)
                if directory and directory != _fingerprint(package):
                    raise UnreadableFileError(
                        CANNOT_OPEN,
                        "the archive was replaced while it was being unpacked",
                    )
                members = package.members[start:stop]
                workbooks = _select_workbook_members(
                    package, path.removesuffix(".zip"), set(members)
                )
                results = process_split(
                    _Split(publisher_id, package, members, workbooks)
                )
                for extra_cols, (workbook_path, member) in zip(
                    results, workbooks.items()
                ):
                    yield archive_row | {
                        "path": workbook_path,
                        "size_bytes": member.file_size,
                        "member": member.filename,
                    } | extra_cols
        except UnreadableFileError as error:
            yield archive_row | dict(zip(("reason", "detail"), error.args))

    rows = scratch.stage(flat_map_files(splits, read_split, schema))
    if "start" not in splits.columns or _filter_failed_archives(rows).isEmpty():
        return rows
    # A failure in any split invalidates the whole archive.
    failed_archives = scratch.stage(
        first_per_group(
            _filter_failed_archives(rows), _ARCHIVE_KEY, ["reason", "detail"]
        )
    )
    return rows.join(
        broadcast_if_small(failed_archives), _ARCHIVE_KEY, "left_anti"
    ).unionByName(failed_archives)


def _filter_failed_archives(rows: DataFrame) -> DataFrame:
    return rows.filter(col("reason").isNotNull() & col("member").isNull())


def _verify_split(split: _Split) -> Iterable[dict]:
    split.package.verify(split.members)
    return [{}] * len(split.workbooks)


def _select_workbook_members(
    package: ZipPackage, year: str, split_members: set[ZipInfo]
) -> dict[str, ZipInfo]:
    last_member_by_path = {
        f"{year}/{member.filename.rpartition('/')[2]}": member
        for member in package.members
        if member.filename.lower().endswith(".xlsx")
        and not member.filename.startswith("__MACOSX")
    }
    return {
        path: member
        for path, member in last_member_by_path.items()
        if member in split_members
    }


def _fingerprint(package: ZipPackage) -> str:
    return hashlib.sha256(
        ascii([(member.filename, member.CRC) for member in package.members]).encode()
    ).hexdigest()
