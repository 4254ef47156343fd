"""Season-level comparisons across states, crops and years."""

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators import analogs, seasons
from fieldpace.sources.tables import read_table


def _read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_progress")


def season_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each planting or harvest passed 10, 25, 50, 75 and 90 percent."""
    return seasons.compute_milestones(_read_published(spark, data_dir))


def peak_harvest_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's peak harvest week per crop and season."""
    return seasons.peak_harvest_weeks(_read_published(spark, data_dir))


def state_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical lead or lag in days between states' harvest peaks."""
    return seasons.state_lead_lag(_read_published(spark, data_dir))


def fieldwork_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping fieldwork periods, when two crops in a state compete for machinery, trucks and storage."""
    return seasons.fieldwork_overlaps(_read_published(spark, data_dir))


def late_planting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag seasons in which a state planted abnormally late relative to its own history."""
    return seasons.late_plantings(_read_published(spark, data_dir))


def planting_window_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trend in planting dates across years."""
    return seasons.planting_trends(_read_published(spark, data_dir))


def new_growing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states first reported for a crop after the publisher began covering that crop."""
    return seasons.new_growing_states(_read_published(spark, data_dir))


def analog_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar prior seasons for each completed planting or harvest."""
    return analogs.analog_seasons(_read_published(spark, data_dir))
