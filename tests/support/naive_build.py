"""Build the expected table independently of the library, using a naive reader and the parsing SQL.

Files are passed as a dict mapping (publisher, path) to content bytes.
"""

import io
import re
import zipfile
from functools import cache

import pyarrow as pa

from fieldpace.queries import catalog
from fieldpace.schemas import LOGICAL_KEY
from tests.support.comparison import run_sql
from tests.support.tables import make_arrow_table
from tests.support.workbooks import naive_cells

cached_naive_cells = cache(naive_cells)


def extract_archive_members(landed_files: dict) -> dict:
    members = {}
    for (publisher, path), content in landed_files.items():
        if re.fullmatch(r"\d{4}\.zip", path) and zipfile.is_zipfile(
            io.BytesIO(content)
        ):
            archive = zipfile.ZipFile(io.BytesIO(content))
            matches = (
                re.fullmatch(r"(?!__MACOSX)(?:.*/)?(.*\.(?i:xlsx))", name)
                for name in archive.namelist()
            )
            members |= {
                (publisher, f"{path[:4]}/{match[1]}"): archive.read(match[0])
                for match in matches
                if match
            }
    return members


def is_directly_in(year_pattern: str, path: str) -> bool:
    return bool(re.fullmatch(rf"(?i){year_pattern}/[^/]*\.xlsx", path))


def extract_members_for_missing_years(landed_files: dict) -> dict:
    existing_years = {
        (publisher, path[:4])
        for publisher, path in landed_files
        if is_directly_in(r"\d{4}", path)
    }
    return {
        key: content
        for key, content in extract_archive_members(landed_files).items()
        if (key[0], key[1][:4]) not in existing_years
    }


def workbooks(files: dict) -> dict:
    return {
        key: content
        for key, content in files.items()
        if re.search(r"(?i)(^|/)[^~./][^/]*\.xlsx$", key[1])
    }


def build_expected_cells(files: dict) -> pa.Table:
    cells = [
        cell | {"publisher_id": publisher, "path": path}
        for (publisher, path), content in workbooks(files).items()
        for cell in cached_naive_cells(content) or []
    ]
    return make_arrow_table(cells, "sheet_cells")


def build_expected_records(
    files: dict, data_dir: str, **vocabulary: pa.Table
) -> pa.Table:
    return run_sql(
        catalog.sql("build_records"),
        data_dir,
        sheet_cells=build_expected_cells(files),
        **vocabulary,
    )


def build_deduplicated_records(
    files: dict, data_dir: str, leading_sort_expr: str = "0", **vocabulary: pa.Table
) -> pa.Table:
    order_by = f"{leading_sort_expr}, split(path, '/'), row_idx"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(LOGICAL_KEY)} ORDER BY {order_by})"
    )
    statement = (
        f"SELECT * EXCLUDE (path, row_idx) FROM records QUALIFY {row_number_expr} = 1"
    )
    return run_sql(
        statement,
        data_dir,
        records=build_expected_records(files, data_dir, **vocabulary),
    )
