"""Data quality reports for sheet parsing. `rows` is always the result of `blocks.interpret_rows`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    row_number,
    when,
)

from fieldpace.functions.paths import get_top_level_folder
from fieldpace.operators.rows import MEASURE_COLUMNS
from fieldpace.schemas import FILE_KEY, LOGICAL_KEY, SHEET_ROW_KEY

_BLOCK_CONTEXT_COLUMNS = ["crop", "crop_season", "activity", "report_date"]


def misfiled_records(rows: DataFrame) -> DataFrame:
    """Return records that appear under an unknown crop heading and therefore inherit the preceding crop."""
    return rows.filter(col("is_record") & col("unknown_heading").isNotNull()).select(
        *SHEET_ROW_KEY,
        col("unknown_heading.row_idx").alias("header_row"),
        col("unknown_heading.crop_label").alias("header_label"),
        "report_date",
        "crop",
        "crop_season",
        "activity",
        "state",
        "progress_pct",
    )


def block_inventory(rows: DataFrame) -> DataFrame:
    """Return one row per block, with its row counts and whether it repeats an earlier block in the same sheet."""
    is_record = col("is_record")
    is_total = col("is_total")
    blocks = (
        rows.filter(col("block_row").isNotNull())
        .groupBy(*FILE_KEY, "block_row", *_BLOCK_CONTEXT_COLUMNS)
        .agg(
            min_by("has_average", "row_idx").alias("has_average"),
            count_if(is_record & ~is_total).alias("state_rows"),
            count_if(is_record & is_total).alias("total_rows"),
            F.max(when(is_record, col("row_idx"))).alias("last_row"),
        )
        .withColumnRenamed("block_row", "row_idx")
    )
    context_window = Window.partitionBy(*FILE_KEY, *_BLOCK_CONTEXT_COLUMNS).orderBy(
        "row_idx"
    )
    return blocks.withColumn("is_repeat", row_number().over(context_window) > 1)


def parse_coverage(records: DataFrame) -> DataFrame:
    """Return record counts before and after deduplication, publisher count and date range per crop and activity."""
    key_counts = records.groupBy(*LOGICAL_KEY).agg(count("*").alias("copies"))
    return key_counts.groupBy("crop", "activity").agg(
        F.sum("copies").alias("parsed"),
        count("*").alias("records"),
        count_distinct("publisher_id").alias("publishers"),
        F.min("report_date").alias("min_date"),
        F.max("report_date").alias("max_date"),
    )


def layout_drift(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Count `sheets` with an invalid declared width, averages or no records, per publisher and top-level folder."""
    sheet_stats = rows.groupBy(*FILE_KEY).agg(
        bool_or(col("is_table_heading") & col("announces_average")).alias(
            "has_average"
        ),
        count_if("is_record").alias("records"),
        count_if(col("is_record") & col("progress_is_text")).alias("text_values"),
    )
    width = col("declared_cols")
    return (
        sheets.join(sheet_stats, FILE_KEY, "left")
        .fillna(0, ["records", "text_values"])
        .groupBy("publisher_id", get_top_level_folder("path").alias("folder"))
        .agg(
            count("*").alias("sheets"),
            count_if(col("records") == 0).alias("unparsed"),
            count_if(width.isNull() | (width < MEASURE_COLUMNS["progress_pct"])).alias(
                "odd_width"
            ),
            count_if("has_average").alias("with_average"),
            F.sum("records").alias("records"),
            F.sum("text_values").alias("text_values"),
        )
    )


def frequent_unknown_labels(findings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return exact counts for unknown row labels that make up at least `min_share` of all unknown-label findings."""
    unknown_labels = findings.filter(col("reason") == "unknown_label")
    counts = unknown_labels.groupBy(col("value").alias("label")).agg(
        count("*").alias("occurrences")
    )
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.filter(col("occurrences") / total >= min_share)
