"""Tests that non-numeric text becomes null before casting, since each failed cast costs Spark an exception."""

import pytest
from pyspark.sql.functions import lit

from fieldpace.functions.cells import parse_percentage
from fieldpace.functions.paths import archive_year, folder_year
from tests.support.tables import evaluate_column_function


@pytest.mark.parametrize(
    ("function", "text", "number"),
    [
        (parse_percentage, "5,", 0.05),
        (archive_year, "2024.zip", 2024),
        (folder_year, "2025/a.xlsx", 2025),
    ],
)
def test_non_numeric_text_becomes_null_before_cast(
    spark, monkeypatch, function, text, number
):
    column_cls = type(lit(0))
    monkeypatch.setattr(column_cls, "try_cast", column_cls.cast)
    assert evaluate_column_function(spark, function, [text, "-", "", None]) == [
        number,
        None,
        None,
        None,
    ]
