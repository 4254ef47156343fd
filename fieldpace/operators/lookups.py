"""Map labels to canonical values by joining the vocabulary lookup tables.

Each lookup table is deduplicated on its join key first, so a lookup never fans out rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    rtrim,
    try_element_at,
    upper,
    when,
)

from fieldpace.functions.text import (
    WHITESPACE,
    collapse_whitespace,
    normalize_text,
    match_key,
)
from fieldpace.operators.groups import broadcast_if_small
from fieldpace.vocabulary import ACTIVITIES


def _look_up(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    lookup_key: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    # Vocabularies are hand-maintained and don't grow with the data. Coalescing to one partition avoids a shuffle.
    keyed = lookup.coalesce(1).select(lookup_key.alias("_key"), value_col)
    deduplicated = broadcast_if_small(
        keyed.groupBy("_key").agg(F.min(value_col).alias(output_col))
    )
    return (
        df.withColumn("_key", join_key).join(deduplicated, "_key", "left").drop("_key")
    )


def with_crop(
    df: DataFrame, crop_labels: DataFrame, label_col: str = "crop_label"
) -> DataFrame:
    """Add `crop`, the English key for the label, ignoring case, accents and whitespace. Null if unknown."""
    return _look_up(
        df, match_key(label_col), crop_labels, match_key("label"), "crop", "crop"
    )


def with_state_code(
    df: DataFrame, state_labels: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Add `state_code` for the stripped label. Null for unknown labels, including bare codes like `MT`.

    Tries an exact match, then falls back to collapsing whitespace, then to normalizing case and
    accents. The more expensive keys are computed only for labels that are still unmatched.
    """
    spelling = col("label")
    df = _look_up(
        df, col(label_col), state_labels, spelling, "state_code", "state_code"
    )
    for join_key, lookup_key in (
        (collapse_whitespace(label_col), spelling),
        (normalize_text(label_col), normalize_text(spelling)),
    ):
        fallback_key = when(col("state_code").isNull(), join_key)
        df = _look_up(df, fallback_key, state_labels, lookup_key, "state_code", "_code")
        df = df.withColumn("state_code", coalesce("state_code", "_code")).drop("_code")
    return df


def with_state_name(
    df: DataFrame, state_codes: DataFrame, output_col: str = "state"
) -> DataFrame:
    """Add the canonical name for `state_code` (case-insensitive), falling back to the code itself if unknown."""
    with_names = _look_up(
        df, upper("state_code"), state_codes, col("state_code"), "state", output_col
    )
    return with_names.withColumn(output_col, coalesce(output_col, "state_code"))


def parse_activity(label: Column) -> Column:
    """Map a stripped activity label to `planting` or `harvest`, ignoring case and trailing asterisks."""
    activity_map = create_map(
        *(
            lit(item)
            for spelling, key in ACTIVITIES.items()
            for item in (spelling.lower(), key)
        )
    )
    return try_element_at(activity_map, lower(rtrim(label, lit(WHITESPACE + "*"))))


def opens_block(label: Column) -> Column:
    """Check whether an activity label starts a block. Labels with two or more asterisks are footnotes."""
    return ~label.like("%*%*%")
