"""Access landed files stored either as table rows or in directory trees.

Spark's `binaryFile` source silently skips empty files and names that start with `_` or `.`, all of
which matter here. Directories are therefore listed, read and written on executors, through Arrow's file
systems (local and mounted paths, S3, GCS and HDFS).

A file whose name exceeds the file system limit is saved under a shortened name, with the original in a hidden sidecar
file. Listing and opening resolve this mapping, so other modules never see shortened names.
"""

import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from fieldpace.functions.paths import matches_years
from fieldpace.schemas import FILE_KEY, TABLE_SCHEMAS
from fieldpace.sources.packages import (
    CANNOT_OPEN,
    TransientReadError,
    UnreadableFileError,
)
from fieldpace.sources.tables import ensure_min_partitions
from fieldpace.sources.tasks import flat_map_files
from fieldpace.storage import canonicalize_path, stage, warn_if_machine_local

# Publisher ID for a tree that has no `publisher_id=<n>` directories.
DEFAULT_PUBLISHER_ID = 1
FILES_PER_TASK = 5_000

_PUBLISHER_FOLDER = re.compile(r"publisher_id=(-?[0-9]+)")
_ENTRY_SCHEMA = "publisher_id bigint, tree string, path string, is_folder boolean, modified_micros bigint"
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)
# Non-retryable errors that Arrow identifies only in the message text.
_NON_RETRYABLE_MESSAGE_PATTERN = re.compile(
    "ACCESS_DENIED|PERMISSION_DENIED|is a directory"
)
# The longest file name, in bytes, that common file systems accept.
_MAX_NAME_BYTES = 255
_NAME_SIDECAR_PATTERN = re.compile(r"\.(.*-[0-9a-f]{32}.*)\.name", re.DOTALL)
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class _Entry(NamedTuple):
    publisher_id: int
    tree: str
    path: str = ""
    is_folder: bool = True
    modified_micros: int = 0


def _get_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a canonical location to its file system and the path within it."""
    scheme, separator, rest = location.partition("://")
    if not separator:
        return fs.LocalFileSystem(), location
    authority, _, path = rest.partition("/")
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    file_system, base = _filesystem_cache[root]
    return file_system, posixpath.join(base or "/", path)


def is_table(location: str) -> bool:
    """Return whether the location is a Parquet table of landed files rather than a directory tree."""
    return str(location).rstrip("/").endswith(".parquet")


def landed_files(
    spark: SparkSession, location: str, years: Iterable[int] = ()
) -> DataFrame:
    """Return one row per landed file, with `publisher_id`, `path` and `landed_at`.

    `location` is a `.parquet` table with the `raw_files` schema, a directory of `publisher_id=<n>` trees,
    a single tree or a single file. Filter the rows first, then pass the `select_open_args` columns to tasks.
    If `years` is given, their archives and directories are looked up by name and the rest of each tree isn't listed.
    """
    years = sorted(set(years))
    year_filter = matches_years("path", years)
    if is_table(location):
        return ensure_min_partitions(
            spark.read.schema(TABLE_SCHEMAS["raw_files"])
            .parquet(str(location))
            .filter(year_filter),
            FILE_KEY,
        )
    warn_if_machine_local(spark, location)
    entries_df = spark.createDataFrame(
        _list_root_entries(canonicalize_path(spark, location))
    )
    num_tasks = spark.sparkContext.defaultParallelism
    # Repartition year directories before the recursive listing, so a large publisher is spread across tasks.
    entries_df = flat_map_files(
        entries_df.repartition(num_tasks),
        lambda *row: _list_top_level(_Entry(*row), years),
        _ENTRY_SCHEMA,
    )
    entries_df = flat_map_files(
        entries_df.repartition(num_tasks),
        lambda *row: _list_entries(_Entry(*row), recursive=True),
        _ENTRY_SCHEMA,
    )
    landed_at = timestamp_micros("modified_micros").alias("landed_at")
    # Stage the listing so that all steps of a job see the same files and directories are listed only once.
    files = stage(
        entries_df.filter(~col("is_folder") & year_filter).select(
            *FILE_KEY, landed_at, "tree"
        )
    )
    return files.repartition(max(num_tasks, files.count() // FILES_PER_TASK), *FILE_KEY)


def _list_publisher_trees(root: str) -> dict[int, str]:
    """Map publisher IDs to their `publisher_id=<n>` directories. This is the only level listed on the driver."""
    file_system, path = _get_filesystem(root)
    dir_names = (
        child.base_name
        for child in file_system.get_file_info(fs.FileSelector(path))
        if not child.is_file
    )
    return {
        int(match[1]): f"{root}/{match[0]}"
        for match in map(_PUBLISHER_FOLDER.fullmatch, dir_names)
        if match
    }


def _list_root_entries(root: str) -> pa.Table:
    file_system, path = _get_filesystem(root)
    info = file_system.get_file_info(path)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"There are no landed files at {root}.")
    if info.is_file:
        entries = [
            _Entry(
                DEFAULT_PUBLISHER_ID,
                posixpath.dirname(root),
                info.base_name,
                False,
                info.mtime_ns // 1000,
            )
        ]
    else:
        entries = [
            _Entry(*tree)
            for tree in (
                _list_publisher_trees(root) or {DEFAULT_PUBLISHER_ID: root}
            ).items()
        ]
    return pa.Table.from_pylist([entry._asdict() for entry in entries])


def is_single_tree(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single publisher's tree, with year directories at the top level."""
    root = canonicalize_path(spark, location)
    return not is_table(location) and _list_root_entries(root)["tree"].to_pylist() == [
        root
    ]


def _list_top_level(entry: _Entry, years: list[int]) -> Iterable[_Entry]:
    if not (years and entry.is_folder):
        return _list_entries(entry, recursive=False)
    _, base = _get_filesystem(entry.tree)
    return _look_up(
        entry, [f"{base}/{year}{suffix}" for year in years for suffix in ("", ".zip")]
    )


def _list_entries(entry: _Entry, recursive: bool) -> Iterable[_Entry]:
    if not entry.is_folder:
        return [entry]
    _, base = _get_filesystem(entry.tree)
    return _look_up(
        entry, fs.FileSelector(posixpath.join(base, entry.path), recursive=recursive)
    )


def _look_up(entry: _Entry, wanted: fs.FileSelector | list[str]) -> Iterator[_Entry]:
    file_system, base = _get_filesystem(entry.tree)
    file_infos = [
        info
        for info in file_system.get_file_info(wanted)
        if info.is_file or info.type == fs.FileType.Directory
    ]
    original_paths = {}
    for sidecar in (
        info
        for info in file_infos
        if info.is_file and _NAME_SIDECAR_PATTERN.fullmatch(info.base_name)
    ):
        with file_system.open_input_file(sidecar.path) as stream:
            original_path = posixpath.join(
                posixpath.dirname(sidecar.path), stream.read().decode(errors="replace")
            )
        original_paths[to_storage_path(original_path)] = original_path
    for info in file_infos:
        path = original_paths.get(info.path, info.path).removeprefix(base).lstrip("/")
        yield entry._replace(
            path=path,
            is_folder=not info.is_file,
            modified_micros=(info.mtime_ns or 0) // 1000,
        )


def to_storage_path(path: str) -> str:
    """Return the path, deterministically shortening an overlong file name while keeping its prefix and extension."""
    parent_dir, name = posixpath.split(path)
    if len(name.encode()) <= _MAX_NAME_BYTES:
        return path
    prefix, extension = (
        part.decode(errors="ignore")
        for part in (name.encode()[:200], name.encode()[-len(".xlsx") :])
    )
    return posixpath.join(
        parent_dir,
        f"{prefix}-{hashlib.sha256(name.encode()).hexdigest()[:32]}{extension}",
    )


def select_open_args(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `publisher_id`, the `open_file` arguments (`path`, and either `content` or `tree`), and `extra_cols`."""
    source_types = {"content": "binary", "tree": "string"}
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in source_types.items()
        if name not in files.columns
    }
    return files.withColumns(missing_cols).select(*FILE_KEY, *source_types, *extra_cols)


class _StorageFileReader:
    """A file wrapper that raises `TransientReadError` on read failures, so they aren't mistaken for corruption."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self.tell = source.tell
        self.seekable = source.seekable

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Clamp end-relative seeks to the start, like `BytesIO`. ZIP readers seek past the start of very short files."""
        return self._source.seek(
            max(offset, -self._source.size()) if whence == io.SEEK_END else offset,
            whence,
        )

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._source.read(size)
        except OSError as error:
            raise TransientReadError(repr(error)) from error


@contextmanager
def open_file(path: str, content: bytes | None, tree: str | None) -> Iterator[BinaryIO]:
    """Open a landed file for random access within a task.

    Raises `UnreadableFileError` if the file is missing, access is denied, or its table row has no content. Other
    errors may be transient, so they propagate and trigger a task retry.
    """
    if tree is None:
        if content is None:
            raise UnreadableFileError(
                CANNOT_OPEN, "the file is listed without its content"
            )
        yield io.BytesIO(content)
        return
    file_system, base = _get_filesystem(tree)
    try:
        if (
            to_storage_path(path) != path
            and file_system.get_file_info(f"{base}/{to_storage_path(path)}").is_file
        ):
            path = to_storage_path(path)
        source = file_system.open_input_file(f"{base}/{path}")
    except OSError as error:
        if not isinstance(
            error, _NON_RETRYABLE_ERRORS
        ) and not _NON_RETRYABLE_MESSAGE_PATTERN.search(str(error)):
            raise
        raise UnreadableFileError(CANNOT_OPEN, repr(error)) from error
    with source:
        yield _StorageFileReader(source)


def save_file(tree: str, path: str, chunks: Iterable[bytes]) -> str:
    """Write a file to a tree from within a task and return its SHA-256.

    The file is moved to its final path only once complete, so task retries and reruns are safe.
    """
    if to_storage_path(path) != path:
        parent_dir, short_name = posixpath.split(to_storage_path(path))
        save_file(
            tree,
            posixpath.join(parent_dir, f".{short_name}.name"),
            [posixpath.basename(path).encode()],
        )
        path = to_storage_path(path)
    file_system, base = _get_filesystem(tree)
    target_dir = posixpath.dirname(f"{base}/{path}")
    temp_path = f"{target_dir}/.{uuid.uuid4().hex}.part"
    digest = hashlib.sha256()
    file_system.create_dir(target_dir)
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        for chunk in chunks:
            sink.write(chunk)
            digest.update(chunk)
    file_system.move(temp_path, f"{base}/{path}")
    return digest.hexdigest()
