"""Queries for each parsing step from decoded cells to records, plus parse quality reports."""

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators import blocks, rows, sheet_reports
from fieldpace.operators.sections import split_long_sheets
from fieldpace.operators.similar_sheets import find_similar_sheets
from fieldpace.schemas import SHEET_ROW_KEY
from fieldpace.sources.formats import save
from fieldpace.sources.tables import read_table
from fieldpace.storage import resolve_output_dir
from fieldpace.vocabulary import Vocabulary


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.get_sheet_widths(split_long_sheets(_read_cells(spark, data_dir)))


def _load_classified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.classify_rows(
        _values(spark, data_dir), read_table(spark, data_dir, "crop_labels")
    )


def _load_interpreted_rows(
    spark: SparkSession, data_dir: str, measures: bool = True
) -> DataFrame:
    cell_values = _values(spark, data_dir)
    vocabulary = Vocabulary.read(spark, data_dir)
    return blocks.interpret_rows(
        cell_values if measures else rows.drop_plain_numbers(cell_values), vocabulary
    )


def _load_rows_without_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_interpreted_rows(spark, data_dir, measures=False)


def assemble_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble sparse cells into positional rows with their two labels."""
    return rows.assemble_rows(_values(spark, data_dir))


def classify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row as crop heading, activity, table header, year labels, dates or other."""
    return _load_classified_rows(spark, data_dir).select(*SHEET_ROW_KEY, "row_class")


def conform_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split crop headings into label and season, and translate the label."""
    return rows.extract_crop_headings(
        _values(spark, data_dir), read_table(spark, data_dir, "crop_labels")
    )


def detect_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each table header includes a five-year average."""
    return rows.extract_table_headers(_values(spark, data_dir))


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the report date and week boundaries from each date row."""
    return rows.extract_date_rows(_values(spark, data_dir))


def clean_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric and annotated text cells as fractions."""
    return rows.parse_cell_fractions(_read_cells(spark, data_dir))


def fill_block_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill crop, season, activity, report date and layout within each sheet."""
    context_cols = [
        "crop",
        "crop_season",
        "activity",
        "report_date",
        "has_average",
        "is_body",
    ]
    return blocks.forward_fill_context(_load_classified_rows(spark, data_dir)).select(
        *SHEET_ROW_KEY, *context_cols
    )


def build_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sheets into flat records with English labels, one per state or total row, without deduplicating."""
    return blocks.records_of(_load_interpreted_rows(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return parser rejections: unknown crops and labels, invalid values and short rows."""
    return save(
        blocks.findings_of(_load_rows_without_measures(spark, data_dir)),
        resolve_output_dir(spark, output_dir),
        "rejected_rows",
    )


def unknown_crop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records assigned to the wrong crop because their own crop heading is unknown."""
    return sheet_reports.misfiled_records(_load_interpreted_rows(spark, data_dir))


def block_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blocks in each sheet, with their size and a duplicate flag."""
    return sheet_reports.block_inventory(_load_rows_without_measures(spark, data_dir))


def sheet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw cells and return the record count, duplicate count and date range per crop and activity."""
    return sheet_reports.parse_coverage(
        blocks.records_of(_load_rows_without_measures(spark, data_dir))
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report layout drift by publisher and year folder, and count the sheets that produce no records."""
    return sheet_reports.layout_drift(
        rows.list_sheets(_read_cells(spark, data_dir)),
        _load_rows_without_measures(spark, data_dir),
    )


def frequent_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unknown row labels that cause the most rejected rows."""
    return sheet_reports.frequent_unknown_labels(
        blocks.findings_of(_load_rows_without_measures(spark, data_dir))
    )


def near_duplicate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-issued sheets that differ in only a few cells, regardless of file name."""
    return find_similar_sheets(_read_cells(spark, data_dir))
