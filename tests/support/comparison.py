"""Run DuckDB SQL on a directory of Parquet tables and compare results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldpace.schemas import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str | Path, **tables: pa.Table) -> pa.Table:
    """Execute `statement` and return its result. `tables` add to or override the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS.keys() - tables.keys():
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with floating-point columns last so rounding errors don't affect the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_values(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(left.type):
        is_close = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
        return is_close & (left.is_null().to_numpy() == right.is_null().to_numpy())
    # Fall back to comparing reprs, because a nested NaN isn't equal to itself.
    pairs = zip(left.to_pylist(), right.to_pylist())
    return np.array([a == b or repr(a) == repr(b) for a, b in pairs], dtype=bool)


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema} differs from {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"
    for actual_column, expected_column in zip(actual.columns, expected.columns):
        if not actual_column.equals(expected_column):
            mismatches = np.flatnonzero(
                ~_compare_values(actual_column, expected_column)
            )[:3]
            assert not len(
                mismatches
            ), f"got {actual.take(mismatches).to_pylist()}, expected {expected.take(mismatches).to_pylist()}"
