"""Summaries and other views of the full published table."""

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators import consensus, quality, summaries, weights
from fieldpace.operators.ranking import with_global_row_number
from fieldpace.schemas import OUTPUT_ORDER
from fieldpace.sources.formats import save
from fieldpace.sources.tables import read_table
from fieldpace.storage import resolve_output_dir


def _read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_progress")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each publisher's table: size, dates, crops, activities, states and source files."""
    return summaries.dataset_summary(_read_published(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and date range per publisher, crop and activity."""
    return summaries.coverage_summary(_read_published(spark, data_dir))


def state_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the table to wide format, with one progress column per state and one for the total."""
    return summaries.pivot_states(_read_published(spark, data_dir))


def total_vs_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reported total against the state values in the same report."""
    return quality.compare_totals_to_states(_read_published(spark, data_dir))


def implied_state_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's share of a crop from the reported totals, to quantify the impact of its delays."""
    return weights.implied_state_weights(_read_published(spark, data_dir))


def publisher_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and range of progress across publishers for each state and date."""
    return consensus.topic_consensus(_read_published(spark, data_dir))


def publisher_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's bias relative to the other publishers."""
    return consensus.publisher_bias(_read_published(spark, data_dir))


def progress_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal range of progress for each week of the year."""
    return consensus.weekly_bands(_read_published(spark, data_dir))


def sort_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add global row numbers in output order and write the table so that its file names sort in that order."""
    return save(
        with_global_row_number(_read_published(spark, data_dir), OUTPUT_ORDER),
        resolve_output_dir(spark, output_dir),
        "ordered_progress",
    )
