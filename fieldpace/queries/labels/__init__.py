"""Row label queries for maintaining the vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators import labels
from fieldpace.sources.tables import read_table


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def fold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row label spellings that normalise to the same match key."""
    return labels.count_label_spellings(_read_cells(spark, data_dir))


def conform_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate activity labels and flag those that fail to start a block."""
    return labels.extract_activity_labels(_read_cells(spark, data_dir))


def conform_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map state names and abbreviations to codes and canonical names."""
    state_labels, state_codes = (
        read_table(spark, data_dir, name) for name in ("state_labels", "state_codes")
    )
    return labels.resolve_state_labels(
        _read_cells(spark, data_dir), state_labels, state_codes
    )


def suggest_state_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching state for each misspelt label."""
    return labels.suggest_states(
        _read_cells(spark, data_dir), read_table(spark, data_dir, "state_labels")
    )
