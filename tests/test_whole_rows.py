"""Tests for feature extraction from column-based and array-based rows. All workbooks are synthetic."""

import random

from fieldpace.operators.rows import TABLE_COLUMNS, extract_wide_row_features
from fieldpace.sources.workbooks import decode_workbooks, to_typed_rows
from fieldpace.storage import stage
from tests.support.tables import BASE_DATE, make_df, collect_tuples
from tests.support.workbooks import make_workbook


def test_column_and_array_rows_produce_same_features(spark):
    cell_values = [
        None,
        None,
        0.5,
        2024,
        2025,
        BASE_DATE,
        BASE_DATE.replace(day=8),
        "-",
        " ",
        " Bahia ",
        "5,5% *",
        "Média",
        "5 anos",
    ]
    rng = random.Random(0)
    rows = [
        row
        for _ in range(200)
        if any(row := rng.choices(cell_values, k=len(TABLE_COLUMNS)))
    ]
    # A cell beyond the sheet's declared width is never read, but forces its row into the array representation.
    sheets = {1: rows, 2: [[*row, "beyond"] for row in rows]}
    files = [
        {
            "publisher_id": publisher_id,
            "path": f"{last_column}.xlsx",
            "content": make_workbook(sheet, last_column),
        }
        for publisher_id, sheet in sheets.items()
        for last_column in "DG"
    ]
    typed_df = to_typed_rows(
        stage(decode_workbooks(make_df(spark, files, "raw_files"))),
        TABLE_COLUMNS,
        all_whole=True,
    )
    assert collect_tuples(
        typed_df.filter("cells IS NOT NULL").groupBy("publisher_id").count()
    ) == [(2, 2 * len(rows))]
    features = [row[1:] for row in collect_tuples(extract_wide_row_features(typed_df))]
    assert features[: 2 * len(rows)] == features[2 * len(rows) :]
