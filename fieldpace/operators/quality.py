"""Data quality checks: the published table's validation rules and consistency across records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from fieldpace.functions.measures import is_in_range
from fieldpace.operators.groups import broadcast_if_small
from fieldpace.operators.lookups import with_state_name
from fieldpace.schemas import LOGICAL_KEY, RECORD_COLUMNS, REPORT_KEY, SHEET_ROW_KEY
from fieldpace.vocabulary import ACTIVITIES


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a record violates it."""
    return {
        "unknown_crop": col("_known_crop").isNull(),
        "unknown_activity": ~col("activity")
        .isin(*ACTIVITIES.values())
        .eqNullSafe(True),
        "progress_range": ~is_in_range("progress_pct"),
        "prev_week_range": ~is_in_range("prev_week_pct"),
        "prev_year_range": ~is_in_range("prev_year_pct"),
        "state_code_length": ~col("is_total") & ~length("state_code").eqNullSafe(2),
    }


def _with_rule_inputs(records: DataFrame, crop_labels: DataFrame) -> DataFrame:
    if missing := [name for name in RECORD_COLUMNS if name not in records.columns]:
        raise ValueError(f"The records lack these columns: {', '.join(missing)}.")
    known_crops = crop_labels.select(col("crop").alias("_known_crop")).distinct()
    return records.join(
        broadcast_if_small(known_crops), col("crop") == col("_known_crop"), "left"
    )


def with_rule_violations(records: DataFrame, crop_labels: DataFrame) -> DataFrame:
    """Add `broken_rules`, the comma-separated names of the rules a record violates, or an empty string if none."""
    violated_rules = concat_ws(
        ",",
        *(when(is_violated, name) for name, is_violated in _validation_rules().items()),
    )
    return _with_rule_inputs(records, crop_labels).select(
        *records.columns, violated_rules.alias("broken_rules")
    )


def count_violations(records: DataFrame, crop_labels: DataFrame) -> DataFrame:
    """Count the records that violate each rule in a single pass, returning one row per rule."""
    counts = array(
        *(
            struct(lit(name).alias("rule"), count_if(is_violated).alias("violations"))
            for name, is_violated in _validation_rules().items()
        )
    )
    totals = _with_rule_inputs(records, crop_labels).agg(
        counts.alias("counts"), count("*").alias("checked")
    )
    return totals.select(inline("counts"), "checked").withColumn(
        "passed", col("violations") == 0
    )


def state_code_mismatches(records: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Find the state records whose `state` doesn't match the canonical name for their code."""
    with_names = with_state_name(
        records.filter(~col("is_total")), state_codes, "code_name"
    )
    mismatched = with_names.filter(~col("code_name").eqNullSafe(col("state")))
    return mismatched.select(
        *SHEET_ROW_KEY, "state_code", "state", "code_name"
    ).distinct()


def compare_totals_to_states(published: DataFrame) -> DataFrame:
    """Compare each reported total with summary statistics of the states in the same report.

    A total is a weighted mean with unknown weights, so it is flagged only if it falls outside the states' range.
    """
    report_window = Window.partitionBy(*REPORT_KEY)
    state_pct = when(~col("is_total"), col("progress_pct"))
    total_pct = col("total_pct")
    with_stats = published.filter(is_in_range("progress_pct")).select(
        *LOGICAL_KEY,
        "is_total",
        col("progress_pct").alias("total_pct"),
        count(state_pct).over(report_window).alias("states"),
        F.min(state_pct).over(report_window).alias("min_pct"),
        F.max(state_pct).over(report_window).alias("max_pct"),
        avg(state_pct).over(report_window).alias("mean_pct"),
    )
    is_out_of_range = (col("states") > 0) & ~total_pct.between(
        col("min_pct"), col("max_pct")
    )
    return (
        with_stats.filter("is_total")
        .drop("is_total")
        .withColumn("outside", is_out_of_range)
    )
