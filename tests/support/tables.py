"""Build small test tables and inject nulls and duplicates into the sample tables. All generated data is synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldpace.schemas import MEASURE_NAMES, SHEET_ROW_KEY, TABLE_SCHEMAS

BASE_DATE = date(2025, 11, 1)
BASE_TIMESTAMP = datetime(2025, 11, 3, 12, tzinfo=UTC)

_NULLABLE_COLUMNS = {
    "sheet_cells": ["declared_cols", "cell"],
    "parsed_records": [*MEASURE_NAMES, "state_code", "source_file"],
    "published_progress": MEASURE_NAMES,
    "listing_pages": ["html"],
}
# These tables allow duplicate rows. Rows that share a key must remain exact duplicates.
_UNIQUE_KEYS = {
    "sheet_cells": [*SHEET_ROW_KEY, "col_idx"],
    "parsed_records": SHEET_ROW_KEY,
    "listing_pages": ["listing_id", "page_no"],
    "downloads": ["download_id"],
}


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in random row order, nulling 2% of nullable values and duplicating 3% of rows where allowed."""
    rng = np.random.default_rng(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        row_indices = group_ids = np.arange(table.num_rows)
        if name in _UNIQUE_KEYS:
            group_ids = (
                table.select(_UNIQUE_KEYS[name])
                .to_pandas()
                .groupby(_UNIQUE_KEYS[name])
                .ngroup()
                .to_numpy()
            )
        for column in _NULLABLE_COLUMNS.get(name, []):
            masked_column = table[column].take(
                pa.array(
                    row_indices, mask=rng.random(len(row_indices))[group_ids] < 0.02
                )
            )
            table = table.set_column(
                table.schema.get_field_index(column), column, masked_column
            )
        if name in _UNIQUE_KEYS:
            row_indices = np.concatenate(
                [row_indices, rng.choice(row_indices, len(row_indices) * 3 // 100)]
            )
        pq.write_table(
            table.take(rng.permutation(row_indices)), target_dir / f"{name}.parquet"
        )


def make_arrow_table(rows: list[dict], table_name: str) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, rows: list[dict], table_name: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table_name))


def dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    values = [
        tuple(row.values()) for row in dicts(rows.select(*columns or rows.columns))
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def evaluate_column_function(
    spark: SparkSession, function, inputs: list, data_type: str = "string"
) -> list:
    """Apply a column function to each input and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(inputs)), f"place int, value {data_type}"
    ).coalesce(1)
    return [
        result
        for _, result in sorted(df.select("place", function(df["value"])).collect())
    ]


def make_record(**changes) -> dict:
    """Build a valid parsed or published record, with `changes` overriding the defaults."""
    report_date = changes.get("report_date", BASE_DATE)
    return {
        "publisher_id": 1,
        "path": "2025/a.xlsx",
        "row_idx": 7,
        "loaded_at": BASE_TIMESTAMP,
        "report_date": report_date,
        "week_start": report_date - timedelta(6),
        "week_end": report_date,
        "crop": "soybeans",
        "crop_season": "2025/26",
        "activity": "planting",
        "state": "Bahia",
        "state_code": "BA",
        "is_total": False,
        "progress_pct": 0.5,
        "source_file": "a.xlsx",
    } | changes


def make_weekly_series(
    values: list[float | None], start: date = BASE_DATE, **changes
) -> list[dict]:
    """Build a time series with one record per week."""
    return [
        make_record(
            report_date=start + timedelta(7 * week), progress_pct=value, **changes
        )
        for week, value in enumerate(values)
    ]


def cell(value) -> dict | None:
    """Convert a Python value to a typed cell struct."""
    if value is None or isinstance(value, dict):
        return value
    if isinstance(value, str):
        return {"kind": "str", "text": value}
    if isinstance(value, date):
        return {"kind": "date", "date": value}
    return {"kind": "bool" if isinstance(value, bool) else "num", "num": float(value)}


def make_sheet_cells(
    rows: list[list],
    path: str = "2025/a.xlsx",
    width: int | None = 6,
    first_column: int = 2,
) -> list[dict]:
    """Build the cell records for a sheet whose rows start at `first_column` (column B by default)."""
    return [
        {
            "publisher_id": 1,
            "path": path,
            "declared_cols": width,
            "row_idx": row_idx,
            "col_idx": col_idx,
            "cell": cell(value),
        }
        for row_idx, values in enumerate(rows, 1)
        for col_idx, value in enumerate(values, first_column)
        if value is not None
    ]


def make_block(
    progress_by_state: dict[str, float | str | None],
    report_date: date = BASE_DATE,
    crop: str = "Soja",
) -> list[list]:
    """Build the rows of one well-formed planting block."""
    header_rows = [
        [f"{crop} - Safra 2025/26"],
        ["Semeadura"],
        ["Estado"],
        [None, None, None, report_date],
    ]
    return header_rows + [
        [state, 0.1, 0.2, value] for state, value in progress_by_state.items()
    ]


def make_listing_page(
    listing_id: int, page_no: int, reports: str | None, **changes
) -> dict:
    """Build a listing page with one report link per character of `reports`, or a failed fetch if it is None."""
    links = reports and "".join(
        f'<a href="/2025/plantio-e-colheita-{name}">{name}</a>' for name in reports
    )
    defaults = {
        "publisher_id": 1,
        "url": "u",
        "fetched_at": BASE_TIMESTAMP,
        "html": links,
    }
    return {"listing_id": listing_id, "page_no": page_no} | defaults | changes
