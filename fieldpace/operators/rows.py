"""Group sparse sheet cells into rows and classify each row independently.

Cells are shuffled once, by sheet, so a publisher of any size is distributed across all tasks. The row
grouping here and all downstream windows and aggregations reuse that partitioning. A very long sheet
is also distributed if `sections.split_long_sheets` has split it into sections.

`values` is always the result of `get_sheet_widths`. Decoded workbooks are already grouped by row, so
`extract_wide_row_features` processes them without shuffling cells.
"""

from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    element_at,
    exists,
    get,
    lit,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fieldpace.functions.cells import (
    get_cell_date,
    fraction_of,
    get_cell_number,
    parse_percentage,
    get_cell_text,
)
from fieldpace.functions.dates import week_columns
from fieldpace.functions.text import strip_to_null, strip
from fieldpace.operators.groups import estimate_num_partitions
from fieldpace.operators.lookups import parse_activity, opens_block, with_crop
from fieldpace.schemas import FILE_KEY, SHEET_ROW_KEY
from fieldpace.vocabulary import AVERAGE_FRAGMENTS, CROP_HEADING, TABLE_HEADING

# Report table layout. Column indices are 1-based, so labels are in B and values in C to G.
LABEL_COLUMN = 2
VALUE_COLUMNS = range(3, 8)
TABLE_COLUMNS = range(LABEL_COLUMN, VALUE_COLUMNS.stop)
MEASURE_COLUMNS = {
    "prev_year_pct": 3,
    "prev_week_pct": 4,
    "progress_pct": 5,
    "five_year_avg_pct": 6,
}
# Some programs declare an incorrect range such as `A1`. Those sheets fall back to a default width.
MIN_DECLARED_WIDTH = 4
DEFAULT_WIDTH = 10
# Numbers in this range are year labels when a row has two or more of them.
YEAR_LABEL_RANGE = (2000, 2100)
# The `section` value for sheets that are not split.
WHOLE_SHEET_SECTION = 0


def get_partition_columns(rows: DataFrame) -> list[str]:
    """Return the key columns that identify a sheet, or a section if sheets have been split."""
    return [*FILE_KEY, "section"] if "section" in rows.columns else FILE_KEY


def _group_by_row(values: DataFrame) -> GroupedData:
    return values.groupBy(*get_partition_columns(values), "row_idx", "width")


def sheet_width(declared_cols: Column) -> Column:
    """Return the number of columns to read from a sheet."""
    return when(declared_cols >= MIN_DECLARED_WIDTH, declared_cols).otherwise(
        DEFAULT_WIDTH
    )


def _is_year(cell: Column) -> Column:
    return (cell["kind"] == "num") & cell["num"].between(*YEAR_LABEL_RANGE)


def list_sheets(cells: DataFrame) -> DataFrame:
    """Return one row per sheet with its maximum declared width."""
    return cells.groupBy(*FILE_KEY).agg(F.max("declared_cols").alias("declared_cols"))


def get_sheet_widths(cells: DataFrame) -> DataFrame:
    """Return the non-null cells within their sheet's `width`, partitioned by `get_partition_columns`.

    Each cell's value is unpacked into `text` (stripped, null if blank), `number` or `date`.
    """
    cell = col("cell")
    partition_columns = get_partition_columns(cells)
    values = cells.filter(cell.isNotNull()).withColumns(
        {
            "text": get_cell_text(cell),
            "number": get_cell_number(cell),
            "date": get_cell_date(cell),
            "is_year": _is_year(cell),
        }
    )
    widths = cells.groupBy(*partition_columns).agg(
        sheet_width(F.max("declared_cols")).alias("width")
    )
    joined = values.join(widths.hint("shuffle_hash"), partition_columns)
    in_bounds = joined.filter(col("col_idx").between(1, col("width")))
    return in_bounds.withColumns(
        {"is_text": col("text").isNotNull(), "text": strip_to_null("text")}
    )


def drop_plain_numbers(values: DataFrame) -> DataFrame:
    """Drop numeric cells other than years. They make up most cells but do not affect row classification.

    Spark pushes the filter down ahead of the shuffle. Use it for reports that need no measures.
    """
    return values.filter(col("number").isNull() | col("is_year"))


def _row_label_aggregates() -> list[Column]:
    text = col("text")
    text_column = when(text.isNotNull(), col("col_idx"))
    return [
        min_by(text, text_column).alias("first_text"),
        F.min(text_column).alias("first_text_col"),
        F.max(when(col("col_idx") == LABEL_COLUMN, text)).alias("label_b"),
    ]


def _mentions_average() -> Column:
    is_non_label = col("col_idx") != LABEL_COLUMN
    matches = (
        bool_or(is_non_label & col("text").rlike(f"(?i){fragment}"))
        for fragment in AVERAGE_FRAGMENTS
    )
    return reduce(and_, matches)


def assemble_rows(values: DataFrame) -> DataFrame:
    """Assemble each row into a dense array with nulls for missing cells, plus its leftmost text and column B label.

    The array ends at the row's last cell, so a sheet that declares 16,384 columns adds no overhead.
    """
    entries = collect_set(struct("col_idx", "cell")).alias("entries")
    rows = _group_by_row(values).agg(entries, *_row_label_aggregates())
    rows = rows.withColumn("filled", col("entries.col_idx"))
    dense_cells = transform(
        sequence(lit(1), array_max("filled")),
        lambda col_idx: get(
            "entries", array_position("filled", col_idx).cast("int") - 1
        )["cell"],
    )
    return rows.select(
        *SHEET_ROW_KEY, "width", dense_cells.alias("cells"), "first_text", "label_b"
    )


def extract_row_features(values: DataFrame) -> DataFrame:
    """Return one row per sheet row with the features needed for parsing.

    Every aggregate is a min or max, so duplicate cells need no separate deduplication step, and
    Spark prunes the aggregates that a query doesn't use.
    """
    column = col("col_idx")
    text = col("text")
    fraction = col("fraction")
    is_after_label = column > LABEL_COLUMN
    year_column = when(is_after_label & col("is_year"), column)
    date_column = when(is_after_label & col("date").isNotNull(), column)
    unparseable_text = when(fraction.isNull() & (text != "-"), text)

    def get_value_at(col_idx: int, value: Column) -> Column:
        return F.max(when(column == col_idx, value))

    parsed_values = values.withColumn(
        "fraction", when(is_after_label, coalesce("number", parse_percentage(text)))
    )
    return _group_by_row(parsed_values).agg(
        *_row_label_aggregates(),
        _mentions_average().alias("announces_average"),
        (F.min(year_column) < F.max(year_column)).alias("has_year_labels"),
        max_by("date", date_column).alias("last_date"),
        *(
            get_value_at(col_idx, fraction).alias(measure)
            for measure, col_idx in MEASURE_COLUMNS.items()
        ),
        array(
            *(get_value_at(col_idx, unparseable_text) for col_idx in VALUE_COLUMNS)
        ).alias("unreadable"),
        get_value_at(MEASURE_COLUMNS["progress_pct"], col("is_text")).alias(
            "progress_is_text"
        ),
    )


def extract_wide_row_features(rows: DataFrame) -> DataFrame:
    """Compute the `extract_row_features` columns needed to build records from wide-format rows.

    Input rows have a `cell_<n>` for each of the `TABLE_COLUMNS`. Rows with additional cells fall back to the full
    `cells` array, which is several times slower because Spark interprets higher-order array functions.
    """
    steps = _wide_row_feature_steps()
    return reduce(DataFrame.withColumns, steps, rows).select(
        *SHEET_ROW_KEY, "width", *steps[-1]
    )


@cache
def _wide_row_feature_steps() -> list[dict[str, Column]]:
    """Build the feature projections. Cached because building them takes longer than running them on a small batch."""
    unpacked_columns, fractions, column_features = _column_feature_steps()
    unpacked_array, filtered_arrays, helper_columns, array_features = (
        _array_feature_steps()
    )
    feature_struct = struct(
        *(value.alias(name) for name, value in column_features.items())
    )
    has_array = col("values").isNotNull()
    return [
        {"width": sheet_width(col("declared_cols"))},
        unpacked_columns | unpacked_array,
        fractions | filtered_arrays,
        {"described": feature_struct} | helper_columns,
        {
            name: when(has_array, value).otherwise(col("described")[name])
            for name, value in array_features.items()
        },
    ]


def _column_feature_steps() -> list[dict[str, Column]]:
    """Build the projections that extract row features from the `cell_<n>` columns.

    Only the first step reads the cell structs, because Spark would copy them in every step they pass through.
    """
    cells = {
        col_idx: when(col("width") >= col_idx, col(f"cell_{col_idx}"))
        for col_idx in TABLE_COLUMNS
    }
    texts = {col_idx: col(f"text_{col_idx}") for col_idx in TABLE_COLUMNS}
    fractions = {col_idx: col(f"fraction_{col_idx}") for col_idx in VALUE_COLUMNS}

    def contains_fragment(fragment: str) -> Column:
        return reduce(
            or_, (texts[col_idx].rlike(f"(?i){fragment}") for col_idx in VALUE_COLUMNS)
        ).eqNullSafe(True)

    def parse_fraction(col_idx: int) -> Column:
        return coalesce(f"number_{col_idx}", parse_percentage(texts[col_idx]))

    def get_unparseable_text(col_idx: int) -> Column:
        return when(
            fractions[col_idx].isNull() & (texts[col_idx] != "-"), texts[col_idx]
        )

    return [
        {
            **{
                f"text_{col_idx}": strip_to_null(get_cell_text(cell))
                for col_idx, cell in cells.items()
            },
            **{
                f"number_{col_idx}": get_cell_number(cells[col_idx])
                for col_idx in VALUE_COLUMNS
            },
            "year_labels": sum(
                when(_is_year(cells[col_idx]), 1).otherwise(0)
                for col_idx in VALUE_COLUMNS
            ),
            "rightmost_date": coalesce(
                *(get_cell_date(cells[col_idx]) for col_idx in reversed(VALUE_COLUMNS))
            ),
        },
        {f"fraction_{col_idx}": parse_fraction(col_idx) for col_idx in VALUE_COLUMNS},
        {
            "first_text": coalesce(*texts.values()),
            "first_text_col": coalesce(
                *(when(text.isNotNull(), col_idx) for col_idx, text in texts.items())
            ),
            "label_b": texts[LABEL_COLUMN],
            "announces_average": reduce(
                and_, map(contains_fragment, AVERAGE_FRAGMENTS)
            ),
            "has_year_labels": col("year_labels") > 1,
            "last_date": col("rightmost_date"),
            **{
                measure: fractions[col_idx]
                for measure, col_idx in MEASURE_COLUMNS.items()
            },
            "unreadable": array(*map(get_unparseable_text, VALUE_COLUMNS)),
        },
    ]


def _array_feature_steps() -> list[dict[str, Column]]:
    def unpack_cell(entry: Column) -> Column:
        cell = entry["cell"]
        fields = {
            "text": strip_to_null(get_cell_text(cell)),
            "number": get_cell_number(cell),
            "date": get_cell_date(cell),
        }
        fields = {"col_idx": entry["col_idx"], **fields, "is_year": _is_year(cell)}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def with_fraction(value: Column) -> Column:
        return value.withField(
            "fraction", coalesce(value["number"], parse_percentage(value["text"]))
        )

    def get_value_at(col_idx: int, array_name: str, field: str) -> Column:
        return array_max(
            F.filter(array_name, lambda value: value["col_idx"] == col_idx)[field]
        )

    def contains_fragment(fragment: str) -> Column:
        pattern = f"(?i){fragment}"
        return exists(
            "texts",
            lambda value: (value["col_idx"] != LABEL_COLUMN)
            & value["text"].rlike(pattern),
        )

    in_bounds = F.filter("cells", lambda entry: entry["col_idx"] <= col("width"))
    year_columns = F.filter("figures", lambda value: value["is_year"])["col_idx"]
    return [
        {"values": transform(in_bounds, unpack_cell)},
        {
            "texts": F.filter("values", lambda value: value["text"].isNotNull()),
            "figures": transform(
                F.filter("values", lambda value: value["col_idx"] > LABEL_COLUMN),
                with_fraction,
            ),
        },
        {
            "first": array_min("texts"),
            "unread": F.filter(
                "figures",
                lambda value: value["fraction"].isNull() & (value["text"] != "-"),
            ),
        },
        {
            "first_text": col("first.text"),
            "first_text_col": col("first.col_idx"),
            "label_b": get_value_at(LABEL_COLUMN, "texts", "text"),
            "announces_average": reduce(
                and_, map(contains_fragment, AVERAGE_FRAGMENTS)
            ),
            "has_year_labels": size(array_distinct(year_columns)) > 1,
            "last_date": array_max(
                F.filter("figures", lambda value: value["date"].isNotNull())
            )["date"],
            **{
                measure: get_value_at(col_idx, "figures", "fraction")
                for measure, col_idx in MEASURE_COLUMNS.items()
            },
            "unreadable": array(
                *(get_value_at(col_idx, "unread", "text") for col_idx in VALUE_COLUMNS)
            ),
        },
    ]


def _with_crop_heading(rows: DataFrame) -> DataFrame:
    """Split `Soja - Safra 2025/26` into `crop_label` and `crop_season`; both null on other rows."""
    text = col("first_text")
    is_heading = text.contains("-") & text.rlike(CROP_HEADING)
    label, season = (
        when(is_heading, strip(regexp_extract(text, CROP_HEADING, group)))
        for group in (1, 2)
    )
    return rows.withColumns({"crop_label": label, "crop_season": season})


def extract_crop_headings(values: DataFrame, crop_labels: DataFrame) -> DataFrame:
    """Return rows whose leftmost text is a crop heading, with the label, season and English crop key."""
    rows = _with_crop_heading(
        _group_by_row(values.filter("is_text")).agg(*_row_label_aggregates())
    )
    headings = with_crop(rows.filter(col("crop_label").isNotNull()), crop_labels)
    return headings.select(*SHEET_ROW_KEY, "crop_label", "crop_season", "crop")


def classify_rows(values: DataFrame, crop_labels: DataFrame) -> DataFrame:
    """Run `extract_row_features`, then add each row's `row_class` and any crop, season or activity it specifies."""
    return classify_row_features(extract_row_features(values), crop_labels)


def classify_row_features(row_features: DataFrame, crop_labels: DataFrame) -> DataFrame:
    """Classify rows whose features have already been extracted. See `classify_rows`."""
    label = col("label_b")
    rows = with_crop(_with_crop_heading(row_features), crop_labels).withColumns(
        {
            "activity": parse_activity(label),
            "is_table_heading": label.rlike(TABLE_HEADING),
        }
    )
    return rows.withColumn(
        "row_class",
        when(col("crop").isNotNull(), "crop")
        .when(col("crop_label").isNotNull(), "unknown_crop")
        .when(col("activity").isNotNull() & opens_block(label), "activity")
        .when(col("is_table_heading"), "header")
        .when(col("has_year_labels"), "years")
        .when(col("last_date").isNotNull(), "dates")
        .otherwise("other"),
    )


def extract_table_headers(values: DataFrame) -> DataFrame:
    """Return table header rows with their text and whether it mentions a five-year average."""
    # Other labels make up most of the text and can't be part of a header, so filter them out before grouping.
    text = col("text")
    text_cells = values.filter(
        when(col("col_idx") == LABEL_COLUMN, text.rlike(TABLE_HEADING)).otherwise(
            text.isNotNull()
        )
    )
    rows = _group_by_row(text_cells).agg(
        *_row_label_aggregates(),
        collect_set(struct("col_idx", "text")).alias("texts"),
        _mentions_average().alias("has_average"),
    )
    return rows.filter(col("label_b").isNotNull()).select(
        *SHEET_ROW_KEY,
        array_join(sort_array("texts")["text"], " ").alias("header_text"),
        "has_average",
    )


def extract_date_rows(values: DataFrame) -> DataFrame:
    """Return rows that contain dates, with the report week ending on the rightmost date."""
    date_cells = values.filter(
        (col("col_idx") > LABEL_COLUMN) & col("date").isNotNull()
    )
    dates_in_column_order = sort_array(collect_set(struct("col_idx", "date")))["date"]
    rows = (
        _group_by_row(date_cells)
        .agg(dates_in_column_order.alias("dates"))
        .select(*SHEET_ROW_KEY, "dates")
    )
    report_date = element_at("dates", -1)
    return rows.withColumns(
        {
            "report_date": report_date,
            **week_columns(report_date),
            "is_greatest": report_date == array_max("dates"),
        }
    )


def parse_cell_fractions(cells: DataFrame) -> DataFrame:
    """Parse every cell to the right of the label column as a fraction, or null if it can't be parsed.

    Nearly every cell is its own group, so repartition first. Otherwise partial aggregation would make each scan
    task buffer its entire input.
    """
    value_cells = cells.filter(
        (col("col_idx") > LABEL_COLUMN) & col("cell").isNotNull()
    )
    fractions = value_cells.select(
        *SHEET_ROW_KEY, "col_idx", fraction_of(col("cell")).alias("fraction")
    )
    by_cell = fractions.repartition(
        estimate_num_partitions(cells), *SHEET_ROW_KEY
    ).groupBy(*SHEET_ROW_KEY, "col_idx")
    return by_cell.agg(F.max("fraction").alias("fraction"))
