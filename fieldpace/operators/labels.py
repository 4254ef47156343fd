"""Profile the labels in column B to help maintain the vocabulary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    levenshtein,
    sequence,
    struct,
)

from fieldpace.functions.cells import get_cell_text
from fieldpace.functions.text import match_key, strip
from fieldpace.operators.groups import broadcast_if_small
from fieldpace.operators.lookups import (
    parse_activity,
    opens_block,
    with_state_code,
    with_state_name,
)
from fieldpace.operators.rows import LABEL_COLUMN
from fieldpace.schemas import SHEET_ROW_KEY


def extract_label_cells(cells: DataFrame) -> DataFrame:
    """Return the distinct text cells of column B, with their raw text as `label`."""
    labels = cells.filter(col("col_idx") == LABEL_COLUMN).select(
        *SHEET_ROW_KEY, get_cell_text(col("cell")).alias("label")
    )
    return labels.filter(col("label").isNotNull()).distinct()


def count_label_spellings(cells: DataFrame) -> DataFrame:
    """Return each distinct label with its match key, cell count and the number of spellings sharing that key."""
    label_counts = (
        extract_label_cells(cells).groupBy("label").agg(count("*").alias("cells"))
    )
    normalized = label_counts.select(
        "label", match_key("label").alias("folded"), "cells"
    )
    return normalized.withColumn(
        "spellings", count("*").over(Window.partitionBy("folded"))
    )


def extract_activity_labels(cells: DataFrame) -> DataFrame:
    """Return the activity labels, flagging those that would start a block."""
    label = col("label")
    labels = extract_label_cells(cells).withColumns(
        {"activity": parse_activity(strip(label)), "opens_block": opens_block(label)}
    )
    return labels.filter(col("activity").isNotNull())


def resolve_state_labels(
    cells: DataFrame, state_labels: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Return every non-blank label, stripped, with the matching state code and canonical name, if any."""
    labels = (
        extract_label_cells(cells)
        .withColumn("label", strip("label"))
        .filter(col("label") != "")
    )
    return with_state_name(with_state_code(labels, state_labels), state_codes)


def suggest_states(
    cells: DataFrame,
    state_labels: DataFrame,
    max_distance: int = 2,
    min_length: int = 4,
) -> DataFrame:
    """Suggest the closest state for each unmatched label within `max_distance` edits of a known spelling.

    Such strings differ in length by at most `max_distance`, so candidate pairs come from an
    equi-join on length and long notes are never compared.
    """
    label_counts = (
        extract_label_cells(cells)
        .groupBy(strip("label").alias("label"))
        .agg(
            count("*").alias("cells"),
            count_distinct("publisher_id").alias("publishers"),
        )
    )
    unmatched = (
        with_state_code(label_counts, state_labels)
        .filter(col("state_code").isNull())
        .drop("state_code")
    )
    unmatched = unmatched.withColumn("folded", match_key("label")).withColumn(
        "length", F.length("folded")
    )
    length = F.length("spelling")
    spellings = state_labels.select(
        match_key("label").alias("spelling"), "state_code"
    ).withColumn(
        "length", explode(sequence(length - max_distance, length + max_distance))
    )
    return (
        unmatched.filter(col("length") >= min_length)
        .join(broadcast_if_small(spellings), "length")
        .withColumn("distance", levenshtein("folded", "spelling"))
        .filter(col("distance") <= max_distance)
        .groupBy("label", "cells", "publishers")
        .agg(F.min(struct("distance", "state_code")).alias("nearest"))
        .select(
            "label", "nearest.state_code", "nearest.distance", "cells", "publishers"
        )
    )
