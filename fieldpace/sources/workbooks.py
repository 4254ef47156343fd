"""Decode a table of workbooks into typed cells, quarantining unreadable files.

Tasks never hold all rows or shared strings of a large workbook in memory. Whatever can't be resolved while streaming
is left to Spark, which aggregates fragmented rows and joins cells to the shared strings they reference.
"""

import hashlib
import io
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import cache, partial
from itertools import islice
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    date_add,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from fieldpace.functions.paths import is_workbook
from fieldpace.operators.groups import skew_safe_join
from fieldpace.schemas import FILE_KEY, SHEET_ROW_KEY
from fieldpace.sources.packages import UnreadableFileError
from fieldpace.sources.tasks import flat_map_files
from fieldpace.sources.trees import open_file, select_open_args
from fieldpace.sources.xlsx import read_active_sheet
from fieldpace.storage import Scratch

ROWS_PER_CHUNK = 250
# Files in storage up to this size are fetched in one request. Larger files are read in place with range reads.
FETCHED_BYTES = 32 << 20
_HASH_BUFFER_BYTES = 1 << 20

_DECODED_SCHEMA = (
    "publisher_id bigint, path string, size_bytes bigint, reason string, detail string, piece int, "
    "declared_cols int, from_1904 boolean, whole_rows boolean, "
    "rows array<struct<row_idx:int,stored:array<struct<col_idx:int,stored_as:string,text:string,num:double>>>>, "
    "strings array<struct<string_no:bigint,text:string>>, sha256 string"
)
# Serial dates in Excel's 1900 date system, which includes the nonexistent 29 February 1900.
_FAKE_LEAP_DAY_SERIAL = 60
_EPOCH_1904_SERIAL = 1_462
_YEAR_10000_SERIAL = 2_958_466


def decode_workbooks(files: DataFrame, with_values: bool = True) -> DataFrame:
    """Decode each workbook's active sheet into chunks of rows with raw values, numbered from 0 by `piece`.

    Every workbook has a chunk 0, with its `sha256` if the file could be opened. For an unreadable workbook, that chunk
    has a `reason` and no rows. If `whole_rows` is false, rows may be fragmented or may reference shared `strings`
    emitted in additional, unnumbered chunks.
    """
    return flat_map_files(
        select_open_args(files.filter(is_workbook("path"))),
        partial(_decode_workbook, with_values),
        _DECODED_SCHEMA,
    )


def hash_workbooks(files: DataFrame) -> DataFrame:
    """Compute the same `sha256` as `decode_workbooks` for each workbook, without decoding it."""

    def hash_file(
        publisher_id: int, path: str, content: bytes | None, tree: str
    ) -> list[tuple]:
        try:
            with open_file(path, content, tree) as source:
                return [(publisher_id, path, _sha256(source))]
        except UnreadableFileError:
            return [(publisher_id, path, None)]

    workbooks_df = select_open_args(files.filter(is_workbook("path")))
    is_file_backed = isnotnull("tree")
    file_hashes_df = flat_map_files(
        workbooks_df.filter(is_file_backed),
        hash_file,
        "publisher_id bigint, path string, sha256 string",
    )
    return file_hashes_df.union(
        workbooks_df.filter(~is_file_backed).select(*FILE_KEY, sha2("content", 256))
    )


def _sha256(source: BinaryIO) -> str:
    digest = hashlib.sha256()
    while chunk := source.read(_HASH_BUFFER_BYTES):
        digest.update(chunk)
    return digest.hexdigest()


def _decode_workbook(
    with_values: bool,
    publisher_id: int,
    path: str,
    content: bytes | None,
    tree: str | None,
) -> Iterator[tuple]:
    size = sha256 = None
    with ExitStack() as stack:
        try:
            source = stack.enter_context(open_file(path, content, tree))
            size = source.seek(0, io.SEEK_END)
            source.seek(0)
            source = io.BytesIO(source.read()) if size <= FETCHED_BYTES else source
            sha256 = _sha256(source)
            sheet = read_active_sheet(source)
        except UnreadableFileError as error:
            yield publisher_id, path, size, *error.args, 0, None, None, True, [], [], sha256
            return
        file_fields = publisher_id, path, size, None, None
        sheet_fields = (
            sheet.declared_cols,
            sheet.from_1904,
            sheet.in_order and sheet.other_strings is None,
        )
        row_chunks, string_chunks = map(
            _iter_chunks,
            (sheet.rows, sheet.other_strings or ()) if with_values else ((), ()),
        )
        yield *file_fields, 0, *sheet_fields, next(row_chunks, []), [], sha256
        yield from (
            (*file_fields, chunk_idx, *sheet_fields, chunk, [], None)
            for chunk_idx, chunk in enumerate(row_chunks, 1)
        )
        yield from (
            (*file_fields, None, *sheet_fields, [], chunk, None)
            for chunk in string_chunks
        )


def _iter_chunks(items: Iterable) -> Iterator[list]:
    items = iter(items)
    while chunk := list(islice(items, ROWS_PER_CHUNK)):
        yield chunk


def has_complete_rows(decoded_df: DataFrame) -> bool:
    """Return whether all rows of these staged workbooks are already complete, so a join and a shuffle can be skipped."""
    return decoded_df.filter(~col("whole_rows")).isEmpty()


def to_typed_rows(
    decoded_df: DataFrame,
    columns: range,
    all_whole: bool = False,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return one row per sheet row of the decoded workbooks, with a typed `cell_<n>` for each index in `columns`.

    If a row has cells outside `columns`, `cells` holds all its cells as an array of `col_idx` and `cell`; otherwise it
    is null. Only sheets without `whole_rows` are shuffled for reassembly. Set `all_whole` if there are known to be none.
    """
    rows_df = _rows(decoded_df.filter("whole_rows"))
    if not all_whole:
        values = _resolve_shared_strings(decoded_df.filter(~col("whole_rows")), scratch)
        sorted_values = sort_array(collect_set(struct("place", "value")))["value"]
        rows_df = rows_df.unionByName(
            values.groupBy(*SHEET_ROW_KEY, "declared_cols", "from_1904").agg(
                sorted_values.alias("stored")
            )
        )
    values, cell_cols = _build_typing_expressions(columns)
    return rows_df.withColumns(values).select(
        *SHEET_ROW_KEY, "declared_cols", *cell_cols
    )


def to_typed_cells(
    decoded_df: DataFrame, all_whole: bool = False, scratch: Scratch | None = None
) -> DataFrame:
    """Convert decoded workbooks to the `sheet_cells` schema."""
    values_df = _values(decoded_df.filter("whole_rows"))
    if not all_whole:
        values_df = values_df.unionByName(
            _resolve_shared_strings(decoded_df.filter(~col("whole_rows")), scratch)
        )
    return values_df.select(
        *FILE_KEY,
        "declared_cols",
        "row_idx",
        "value.col_idx",
        _to_typed_cell(col("value")).alias("cell"),
    )


def _rows(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.select(*FILE_KEY, "declared_cols", "from_1904", inline("rows"))


def _values(decoded_df: DataFrame) -> DataFrame:
    """Explode to one row per raw `value`, with its position in the row fragment as `place`."""
    return (
        _rows(decoded_df)
        .select("*", posexplode("stored").alias("place", "value"))
        .drop("stored")
    )


def _resolve_shared_strings(
    decoded_df: DataFrame, scratch: Scratch | None
) -> DataFrame:
    """Return `_values` with shared string references resolved. The join avoids skew from frequently used strings."""
    strings_df = (scratch or Scratch(decoded_df.sparkSession)).stage(
        decoded_df.select(*FILE_KEY, inline("strings"))
    )
    values_df = _values(decoded_df)
    value = col("value")
    is_shared_string = value["stored_as"] == "shared"
    references_df = values_df.filter(is_shared_string).withColumn(
        "string_no", value["num"].try_cast("long")
    )
    resolved_df = skew_safe_join(
        references_df, strings_df, [*FILE_KEY, "string_no"], ["row_idx"]
    )
    resolved_value = value.withField("stored_as", lit("str")).withField(
        "text", col("text")
    )
    return values_df.filter(~is_shared_string).unionByName(
        resolved_df.withColumn("value", resolved_value).drop("string_no", "text")
    )


@cache
def _build_typing_expressions(columns: range) -> tuple[dict[str, Column], list[Column]]:
    positions = {
        f"cell_{col_idx}": array_position("stored.col_idx", col_idx).cast("int")
        for col_idx in columns
    }
    has_extra_cells = F.size("stored") > sum(
        col(name).isNotNull().cast("int") for name in positions
    )
    cells = transform(
        "stored",
        lambda value: struct(
            value["col_idx"].alias("col_idx"), _to_typed_cell(value).alias("cell")
        ),
    )
    typed_cols = [
        *(_to_typed_cell(col(name)).alias(name) for name in positions),
        when(has_extra_cells, cells).alias("cells"),
    ]
    return {
        name: get("stored", position - 1) for name, position in positions.items()
    }, typed_cols


def _to_typed_cell(value: Column) -> Column:
    """Build a typed cell. Date-formatted numbers become dates, or kind `other` if not a valid date (e.g. time-only)."""
    stored_as, num = value["stored_as"], value["num"]
    serial = num + when(col("from_1904"), _EPOCH_1904_SERIAL).when(
        num < _FAKE_LEAP_DAY_SERIAL, 1
    ).otherwise(0)
    date = when(
        (stored_as == "serial") & (num >= 1) & (serial < _YEAR_10000_SERIAL),
        date_add(lit("1899-12-30").cast("date"), serial.try_cast("int")),
    ).when(stored_as == "iso", value["text"].try_cast("date"))
    return struct(
        when(stored_as.isin("str", "num", "bool"), stored_as)
        .when(date.isNotNull(), "date")
        .otherwise("other")
        .alias("kind"),
        when(stored_as == "str", value["text"]).alias("text"),
        when(stored_as.isin("num", "bool"), num).alias("num"),
        date.alias("date"),
    )


def get_file_statuses(
    opened: DataFrame, file_kind: Column | str, *extra_cols: Column | str
) -> DataFrame:
    """Project decoded workbooks or extracted archives to the quarantine schema. `reason` is null for readable files."""
    return opened.select(
        *FILE_KEY,
        lit(file_kind).alias("file_kind"),
        "size_bytes",
        "reason",
        "detail",
        *extra_cols,
    )


def get_unreadable_files(
    opened: DataFrame, file_kind: Column | str, *extra_cols: Column | str
) -> DataFrame:
    """Return the quarantine rows for decoded workbooks or extracted archives."""
    return get_file_statuses(
        opened.filter(col("reason").isNotNull()), file_kind, *extra_cols
    )
