"""Track the labels each workbook uses and the values they resolved to.

A workbook's records depend on the vocabulary only through these mappings. After a vocabulary change, a workbook
needs reparsing if and only if one of its labels resolves differently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    lit,
    lower,
    struct,
    when,
)

from fieldpace.functions.dates import format_year_month
from fieldpace.operators.blocks import UnknownCropPolicy
from fieldpace.operators.groups import skew_safe_join
from fieldpace.operators.lookups import with_crop, with_state_code, with_state_name
from fieldpace.schemas import FILE_KEY
from fieldpace.storage import Scratch
from fieldpace.vocabulary import NOTE_LABELS, Vocabulary

_LABEL_USAGE_COLUMNS = ["kind", "label", "meaning"]


def summarise_workbook_contents(
    interpreted_rows: DataFrame, on_unknown_crop: UnknownCropPolicy
) -> DataFrame:
    """Aggregate interpreted rows into each workbook's record `months`, `known_labels` and `unknown_labels`."""
    is_crop = col("crop_label").isNotNull()
    is_known = when(is_crop, col("row_class") == "crop").otherwise(col("is_data"))
    usage = struct(
        when(is_crop, "crop").otherwise("state").alias("kind"),
        coalesce("crop_label", "label_b").alias("label"),
        _encode_label_meaning(
            is_crop, when(is_known, col("crop")), on_unknown_crop
        ).alias("meaning"),
    )
    return interpreted_rows.groupBy(*FILE_KEY).agg(
        collect_set(when(col("is_record"), format_year_month("report_date"))).alias(
            "months"
        ),
        collect_set(when(is_known & ~col("is_total"), usage)).alias("known_labels"),
        collect_set(when(~is_known, usage)).alias("unknown_labels"),
    )


def find_workbooks_to_reparse(
    workbooks: DataFrame,
    vocabulary: Vocabulary,
    on_unknown_crop: UnknownCropPolicy,
    scratch: Scratch,
) -> DataFrame:
    """Return the opened workbooks, with their `origin`, in which a label resolves differently under these settings."""
    usages = workbooks.select(
        *FILE_KEY, "origin", inline(concat("known_labels", "unknown_labels"))
    )
    labels = with_crop(
        usages.select(*_LABEL_USAGE_COLUMNS).distinct(), vocabulary.crop_labels, "label"
    )
    labels = with_state_name(
        with_state_code(labels, vocabulary.state_labels), vocabulary.state_codes
    )
    changed = labels.filter(
        col("meaning")
        != _encode_label_meaning(col("kind") == "crop", col("crop"), on_unknown_crop)
    )
    return (
        skew_safe_join(
            usages,
            scratch.stage(changed.select(*_LABEL_USAGE_COLUMNS)),
            _LABEL_USAGE_COLUMNS,
            FILE_KEY,
        )
        .select(*FILE_KEY, "origin")
        .distinct()
    )


def count_unknown_labels(workbooks: DataFrame) -> DataFrame:
    """Count the opened `workbooks` that use each crop or state `label` missing from the vocabulary."""
    usages = workbooks.select(inline("unknown_labels"))
    unknown_labels = usages.filter(
        (col("kind") == "crop") | ~lower("label").isin(*NOTE_LABELS)
    )
    return unknown_labels.groupBy("kind", "label").agg(count("*").alias("workbooks"))


def _encode_label_meaning(
    is_crop: Column, crop: Column, on_unknown_crop: UnknownCropPolicy
) -> Column:
    """Encode everything a label contributes to records as a string. Unknown crops encode as their handling policy."""
    encoded_crop = coalesce(concat(lit("="), crop), lit(on_unknown_crop))
    encoded_state = coalesce(concat("state_code", lit("="), "state"), lit(""))
    return when(is_crop, encoded_crop).otherwise(encoded_state)
