"""Parse the report blocks stacked in a sheet and convert their rows into records.

A block consists of a crop heading, an activity, a table header, optional year labels, a date row, and
then one row per state and a total. Any heading may be missing or repeated, so each row takes its context
from the nearest preceding ones. Window functions forward-fill this context without looping over rows.
"""

from functools import cache, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    last,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from fieldpace.functions.dates import week_columns
from fieldpace.functions.paths import base_name
from fieldpace.operators.groups import broadcast_if_small
from fieldpace.operators.lookups import with_state_code, with_state_name
from fieldpace.operators.rows import (
    LABEL_COLUMN,
    MEASURE_COLUMNS,
    VALUE_COLUMNS,
    WHOLE_SHEET_SECTION,
    classify_rows,
    get_partition_columns,
)
from fieldpace.schemas import FILE_KEY, RECORD_COLUMNS, SHEET_ROW_KEY
from fieldpace.storage import stage
from fieldpace.vocabulary import NOTE_LABELS, TOTAL_LABEL, Vocabulary

UnknownCropPolicy = Literal["carry", "skip"]


def forward_fill_context(
    classified: DataFrame, on_unknown_crop: UnknownCropPolicy = "carry"
) -> DataFrame:
    """Forward-fill crop, season, activity, report date and layout, including each row's own updates.

    `block_row` is the date row that opened the current block, `unknown_heading` is the unknown
    crop heading the row falls under, and `is_body` flags rows that may contain measures.

    After an unknown crop heading, `carry` keeps the previous crop, while `skip` ignores all
    rows up to the next known crop. Splitting sheets into sections does not affect the result.
    """
    if on_unknown_crop not in ("carry", "skip"):
        raise ValueError(
            f"on_unknown_crop must be 'carry' or 'skip', not {on_unknown_crop!r}."
        )
    partition_cols = tuple(get_partition_columns(classified))
    if "section" in partition_cols:
        start_context = stage(
            _compute_section_start_context(classified, on_unknown_crop)
        )
        classified = classified.join(
            broadcast_if_small(start_context), list(partition_cols), "left"
        )
    filled = reduce(
        DataFrame.withColumns,
        _forward_fill_steps(partition_cols, on_unknown_crop),
        classified,
    )
    return filled.drop(*_context_updates(on_unknown_crop), "_block", "_inherited")


@cache
def _context_updates(on_unknown_crop: UnknownCropPolicy) -> dict[str, Column]:
    """Return the context values that a row sets for subsequent rows, where null means no change.

    Nullable values are wrapped in a struct so that an explicit null still overrides earlier values.
    """
    row_class = col("row_class")
    resets_table = _resets_table_context(on_unknown_crop)
    is_header = row_class == "header"
    is_activity = row_class == "activity"
    return {
        "_crop": when(resets_table & ~is_activity, struct("crop", "crop_season")),
        "_activity": when(
            resets_table, struct(when(is_activity, col("activity")).alias("key"))
        ),
        "_average": when(resets_table, False).when(is_header, col("announces_average")),
        "_waiting": when(is_header, True).when(
            resets_table | (row_class == "dates"), False
        ),
        "_heading": when(
            row_class.isin("crop", "unknown_crop"),
            struct("row_idx", "crop_label", "crop"),
        ),
    }


def _resets_table_context(on_unknown_crop: UnknownCropPolicy) -> Column:
    return col("row_class").isin(
        "crop", "activity", *(["unknown_crop"] if on_unknown_crop == "skip" else [])
    )


def _block_context_update(
    on_unknown_crop: UnknownCropPolicy, expects_dates: Column
) -> Column:
    """Return the block update, the only one that depends on earlier rows: dates open a block only after a pending header."""
    opens_block = expects_dates & (col("row_class") == "dates")
    block_start = when(opens_block, struct("row_idx", "last_date")).alias("opening")
    return when(
        _resets_table_context(on_unknown_crop) | opens_block, struct(block_start)
    )


def _last_non_null(
    value: Column, window: WindowSpec, frame_end: int = Window.currentRow
) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


@cache
def _forward_fill_steps(
    unit: tuple[str, ...], on_unknown_crop: UnknownCropPolicy
) -> list[dict[str, Column]]:
    def forward_fill(name: str, update: Column) -> Column:
        local_value = _last_non_null(
            update,
            Window.partitionBy(*unit).orderBy("row_idx"),
            -1 if name == "_waiting" else 0,
        )
        return (
            coalesce(local_value, col("_inherited")[name])
            if "section" in unit
            else local_value
        )

    row_class = col("row_class")
    has_crop = col("_crop.crop").isNotNull()
    activity = when(has_crop, col("_activity.key"))
    block = when(activity.isNotNull(), col("_block.opening"))
    may_have_measures = (row_class == "other") | (
        row_class.isin("years", "dates") & ~col("_waiting")
    )
    return [
        {
            name: forward_fill(name, update)
            for name, update in _context_updates(on_unknown_crop).items()
        },
        {
            "_block": forward_fill(
                "_block", _block_context_update(on_unknown_crop, col("_waiting"))
            )
        },
        {
            "crop": col("_crop.crop"),
            "crop_season": when(has_crop, col("_crop.crop_season")),
            "activity": activity,
            "report_date": block["last_date"],
            "block_row": block["row_idx"],
            "has_average": activity.isNotNull() & col("_average"),
            "is_body": block.isNotNull() & may_have_measures,
            "unknown_heading": when(col("_heading.crop").isNull(), col("_heading")),
        },
    ]


def _compute_section_start_context(
    classified: DataFrame, on_unknown_crop: UnknownCropPolicy
) -> DataFrame:
    """Compute the context at the start of each section of a long sheet, using a segmented prefix scan.

    Each section is aggregated to one row holding its last context updates, and a window over these summaries
    propagates them to later sections. Which block a section leaves open can depend on whether a date row is
    expected at its start, so the summary covers both cases.
    """
    partition_cols = get_partition_columns(classified)
    updates = _context_updates(on_unknown_crop)
    rows = classified.filter(col("section") != WHOLE_SHEET_SECTION)
    expects_dates = _last_non_null(
        updates["_waiting"], Window.partitionBy(*partition_cols).orderBy("row_idx"), -1
    )
    block_updates = {
        name: _block_context_update(
            on_unknown_crop, coalesce("_waiting", lit(expects_dates_at_start))
        )
        for name, expects_dates_at_start in (("_if_waiting", True), ("_if_not", False))
    }
    last_updates = (
        max_by(update, when(update.isNotNull(), col("row_idx"))).alias(name)
        for name, update in (updates | block_updates).items()
    )
    summaries = (
        rows.withColumn("_waiting", expects_dates)
        .groupBy(*partition_cols)
        .agg(*last_updates)
    )

    sheet_window = Window.partitionBy(*FILE_KEY).orderBy("section")
    block = when(
        _last_non_null(col("_waiting"), sheet_window, -1), col("_if_waiting")
    ).otherwise(col("_if_not"))
    inherited_cols = (
        _last_non_null(col(name), sheet_window, -1).alias(name)
        for name in (*updates, "_block")
    )
    return summaries.withColumn("_block", block).select(
        *partition_cols, struct(*inherited_cols).alias("_inherited")
    )


def interpret_rows(
    values: DataFrame,
    vocabulary: Vocabulary,
    on_unknown_crop: UnknownCropPolicy = "carry",
) -> DataFrame:
    """Add context to every row of `rows.get_sheet_widths`, and resolve the state for rows in a block's body.

    `is_data` flags state and total rows, and `is_record` flags those whose sheet is wide enough to
    contain the current week's value. Records and all parse reports are derived from this table.
    """
    return interpret_classified_rows(
        classify_rows(values, vocabulary.crop_labels), vocabulary, on_unknown_crop
    )


def interpret_classified_rows(
    classified: DataFrame, vocabulary: Vocabulary, on_unknown_crop: UnknownCropPolicy
) -> DataFrame:
    """Interpret rows that are already classified. See `interpret_rows`."""
    rows = forward_fill_context(classified, on_unknown_crop)
    label = when(col("is_body"), col("label_b"))
    rows = rows.withColumn("is_total", coalesce(label.rlike(TOTAL_LABEL), lit(False)))
    rows = rows.withColumn("state_label", when(~col("is_total"), label))
    rows = with_state_name(
        with_state_code(rows, vocabulary.state_labels, "state_label"),
        vocabulary.state_codes,
    )
    is_total = col("is_total")
    is_data = is_total | col("state_code").isNotNull()
    return rows.withColumns(
        {
            "state": when(is_total, "Total").otherwise(col("state")),
            "state_code": when(is_total, "").otherwise(col("state_code")),
            "is_data": is_data,
            "is_record": is_data & (col("width") >= MEASURE_COLUMNS["progress_pct"]),
        }
    )


def records_of(rows: DataFrame) -> DataFrame:
    """Extract flat English records and their source positions from interpreted rows, without deduplicating."""
    records = rows.filter("is_record").withColumns(
        {
            **week_columns(col("report_date")),
            "five_year_avg_pct": when(col("has_average"), col("five_year_avg_pct")),
            "source_file": base_name("path"),
        }
    )
    return records.select(*SHEET_ROW_KEY, *RECORD_COLUMNS)


def findings_of(rows: DataFrame) -> DataFrame:
    """Return one row per cell that the parser skipped in the interpreted rows, with a `reason` and the cell text."""

    def build_finding(
        condition: Column, column: Column | int, reason: str, value: Column
    ) -> Column:
        return when(
            condition,
            struct(
                lit(column).alias("col_idx"),
                lit(reason).alias("reason"),
                value.alias("value"),
            ),
        )

    label = col("label_b")
    is_data = col("is_data")
    unreadable = {
        column: col("unreadable")[index] for index, column in enumerate(VALUE_COLUMNS)
    }
    findings = [
        build_finding(
            col("row_class") == "unknown_crop",
            col("first_text_col"),
            "unknown_crop",
            col("crop_label"),
        ),
        build_finding(
            col("is_body") & ~is_data & ~lower(label).isin(*NOTE_LABELS),
            LABEL_COLUMN,
            "unknown_label",
            label,
        ),
        build_finding(is_data & ~col("is_record"), LABEL_COLUMN, "short_row", label),
        *(
            build_finding(is_data & text.isNotNull(), column, "bad_percentage", text)
            for column, text in unreadable.items()
        ),
    ]
    return rows.select(*SHEET_ROW_KEY, inline(array(*findings))).filter(
        col("reason").isNotNull()
    )


def prune_for_reporting(rows: DataFrame) -> DataFrame:
    """Keep only the rows and columns that records, findings and `wording` need, so they can be stored for reuse."""
    context_cols = ["report_date", "crop", "crop_season", "activity", "has_average"]
    label_cols = ["label_b", "state", "state_code", "crop_label", "first_text_col"]
    classification_cols = ["row_class", "is_body", "is_total", "is_data", "is_record"]
    is_relevant = (col("is_body") & col("label_b").isNotNull()) | col(
        "crop_label"
    ).isNotNull()
    return rows.filter(is_relevant).select(
        *SHEET_ROW_KEY,
        *context_cols,
        *label_cols,
        *classification_cols,
        *MEASURE_COLUMNS,
        "unreadable",
    )
