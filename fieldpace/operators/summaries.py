"""Summary aggregations over a table of records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldpace.schemas import FILE_KEY, LOGICAL_KEY, REPORT_KEY
from fieldpace.vocabulary import STATES

# 2**15 buckets give a distinct count a standard error of about 0.6%.
_SKETCH_BITS = 15

MONTHLY_PARTIALS_SCHEMA = (
    "publisher_id bigint, crop string, crop_season string, activity string, "
    "records bigint, min_date date, max_date date, states array<string>, source_files array<string>"
)


def _count_and_date_aggregates() -> list[Column]:
    return [
        count("*").alias("records"),
        F.min("report_date").alias("min_date"),
        F.max("report_date").alias("max_date"),
    ]


def _merged_count_and_date_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    ]


def _crop_and_activity_aggregates() -> list[Column]:
    columns_by_alias = {"crops": "crop", "activities": "activity"}
    return [
        sort_array(collect_set(column)).alias(name)
        for name, column in columns_by_alias.items()
    ]


def dataset_summary(published: DataFrame) -> DataFrame:
    """Return each publisher's record count, date range, crops, activities, and distinct state and source file counts."""
    partials = published.groupBy("publisher_id", "crop", "activity", "state").agg(
        *_count_and_date_aggregates()
    )
    summary = partials.groupBy("publisher_id").agg(
        *_merged_count_and_date_aggregates(),
        *_crop_and_activity_aggregates(),
        count_distinct("state").alias("states"),
    )
    file_counts = published.groupBy("publisher_id").agg(
        count_distinct("source_file").alias("source_files")
    )
    return summary.join(file_counts, "publisher_id")


def coverage_summary(published: DataFrame) -> DataFrame:
    """Return the record count and date range per publisher, crop and activity."""
    return published.groupBy("publisher_id", "crop", "activity").agg(
        *_count_and_date_aggregates()
    )


def compute_monthly_partials(published: DataFrame) -> DataFrame:
    """Compute partial aggregates (`MONTHLY_PARTIALS_SCHEMA`) by the input's `month` that merge exactly into both summaries.

    Each covers one crop, season and activity, so its set sizes are bounded by days per month times the number of
    states. Min, max and distinct aggregates don't support retraction, so deleting rows requires recomputing their
    month's partials.
    """
    set_aggregates = (
        collect_set(column).alias(f"{column}s") for column in ("state", "source_file")
    )
    grouped = published.groupBy(
        "month", "publisher_id", "crop", "crop_season", "activity"
    )
    return grouped.agg(*_count_and_date_aggregates(), *set_aggregates).hint(
        "rebalance", "month"
    )


def merge_summary_partials(partials: DataFrame) -> DataFrame:
    """Merge `compute_monthly_partials` output into a `dataset_summary`. Files spanning months are counted once."""
    set_columns = ("states", "source_files")
    named_sets = array(
        *(
            struct(lit(name).alias("name"), col(name).alias("values"))
            for name in set_columns
        )
    )
    exploded = partials.select("publisher_id", inline(named_sets)).select(
        "publisher_id", "name", explode("values")
    )
    counts = (
        exploded.distinct()
        .groupBy("publisher_id")
        .agg(*(count_if(col("name") == n).alias(n) for n in set_columns))
    )
    summary = partials.groupBy("publisher_id").agg(
        *_merged_count_and_date_aggregates(), *_crop_and_activity_aggregates()
    )
    return summary.join(counts, "publisher_id")


def merge_coverage_partials(partials: DataFrame) -> DataFrame:
    """Merge `compute_monthly_partials` output into a `coverage_summary`."""
    return partials.groupBy("publisher_id", "crop", "activity").agg(
        *_merged_count_and_date_aggregates()
    )


def approximate_coverage(records: DataFrame) -> DataFrame:
    """Estimate distinct records, files and publishers per crop and activity, plus a grand total (both keys null).

    Only fixed-size HyperLogLog sketches are shuffled, and the grand total is computed from their union.
    """
    keys_by_metric = {
        "records": LOGICAL_KEY,
        "files": FILE_KEY,
        "publishers": ["publisher_id"],
    }
    sketches = records.groupBy("crop", "activity").agg(
        count("*").alias("rows_seen"),
        *(
            hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
            for name, columns in keys_by_metric.items()
        ),
    )
    total_aggregates = [
        coalesce(F.sum("rows_seen"), lit(0)).alias("rows_seen"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in keys_by_metric
        ),
    ]
    estimates = sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in keys_by_metric}
    )
    return estimates.unionByName(
        sketches.agg(*total_aggregates), allowMissingColumns=True
    )


def pivot_states(published: DataFrame) -> DataFrame:
    """Pivot to one row per report, with a `pct_<code>` column for each state and `pct_total`."""
    codes = sorted(code.lower() for code in STATES)
    is_total = col("is_total")
    progress = col("progress_pct")
    indexed = published.withColumn(
        "place", when(~is_total, array_position(lit(codes), lower("state_code")))
    )
    return indexed.groupBy(*REPORT_KEY).agg(
        *(
            F.max(when(col("place") == idx, progress)).alias(f"pct_{code}")
            for idx, code in enumerate(codes, 1)
        ),
        F.max(when(is_total, progress)).alias("pct_total"),
    )
