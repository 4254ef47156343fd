"""Split very long sheets, such as multi-week digests, into sections that can be processed in parallel.

Sheets are split at fixed row intervals, regardless of content. `blocks.forward_fill_context` propagates
context across section boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, greatest, lit

from fieldpace.operators.groups import broadcast_if_small, skew_safe_join
from fieldpace.operators.rows import WHOLE_SHEET_SECTION, list_sheets
from fieldpace.schemas import FILE_KEY
from fieldpace.storage import stage

ROWS_PER_SECTION = 20_000


def split_long_sheets(
    cells: DataFrame, rows_per_section: int = ROWS_PER_SECTION
) -> DataFrame:
    """Add the `section` column that `get_sheet_widths` uses to partition a long sheet across tasks.

    Return the cells unchanged if no sheet needs splitting. Parquet statistics make this check cheap.
    """
    overflow_cells = cells.filter(col("row_idx") >= rows_per_section)
    if overflow_cells.isEmpty():
        return cells
    long_sheets = broadcast_if_small(stage(overflow_cells.select(*FILE_KEY).distinct()))
    widths = list_sheets(
        cells.join(long_sheets, FILE_KEY, "left_semi")
    ).withColumnRenamed("declared_cols", "sheet_cols")
    # Every section must use the declared width of the whole sheet.
    width = coalesce("sheet_cols", "declared_cols")
    return (
        with_sections(cells, stage(widths), rows_per_section)
        .withColumn("declared_cols", width)
        .drop("sheet_cols")
    )


def with_sections(
    rows: DataFrame, long_sheets: DataFrame, rows_per_section: int = ROWS_PER_SECTION
) -> DataFrame:
    """Left-join the materialised `long_sheets` and number their sections from 1.

    All other sheets get `WHOLE_SHEET_SECTION`.
    """
    joined = skew_safe_join(
        rows, long_sheets.withColumn("section", lit(1)), FILE_KEY, ["row_idx"], "left"
    )
    section_offset = floor(greatest("row_idx", lit(0)) / rows_per_section)
    return joined.withColumn(
        "section", coalesce(col("section") + section_offset, lit(WHOLE_SHEET_SECTION))
    )
