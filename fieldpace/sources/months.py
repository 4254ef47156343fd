"""Tables partitioned by month, in directories such as `month=2025-11`.

Readers are given explicit partition paths, so Spark never lists or opens files in other partitions.
"""

from collections.abc import Collection, Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from fieldpace.functions.dates import format_year_month
from fieldpace.sources.formats import create_empty_df, create_writer
from fieldpace.storage import default_setting, list_names

_PARTITION_PREFIX = "month="


def collect_months(rows: DataFrame) -> list[str]:
    """Collect the distinct months of `report_date` in sorted order (at most twelve values per year)."""
    return sorted(
        month
        for (month,) in rows.select(format_year_month("report_date"))
        .distinct()
        .collect()
    )


def list_month_partitions(spark: SparkSession, table: str) -> list[str]:
    """List the months that have a partition directory in the table."""
    return [
        name.removeprefix(_PARTITION_PREFIX)
        for name in list_names(spark, table)
        if name.startswith(_PARTITION_PREFIX)
    ]


def month_partition_path(table: str, month: str) -> str:
    """Return the path of a table's partition for the given month."""
    return f"{table}/{_PARTITION_PREFIX}{month}"


def read_months(
    spark: SparkSession,
    table_paths: list[str],
    schema: str,
    months: Collection[str] | None,
    layer_paths: Iterable[str] = (),
) -> DataFrame:
    """Read the given month partitions from Parquet tables, or all partitions if `months` is None.

    `layer_paths` are additional tables that overlay each other: each month is read only from the last one that has it.
    """
    latest_layer_by_month = {
        month: table
        for table in layer_paths
        for month in list_month_partitions(spark, table)
    }
    partitions = [
        *latest_layer_by_month.items(),
        *(
            (month, table)
            for table in table_paths
            for month in list_month_partitions(spark, table)
        ),
    ]
    paths = [
        month_partition_path(table, month)
        for month, table in partitions
        if months is None or month in months
    ]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def repartition_by_month(rows: DataFrame) -> DataFrame:
    """Add a `month` column and rebalance on it, so a small month yields one file and a large one is split by size."""
    return rows.withColumn("month", format_year_month("report_date")).hint(
        "rebalance", "month"
    )


def configure_monthly_writes(spark: SparkSession) -> AbstractContextManager:
    """Prevent AQE from coalescing a small table into a single task that would write every partition sequentially."""
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", 1 << 12
    )


def replace_months(
    rows: DataFrame,
    table: str,
    file_format: str,
    emptied: Collection[str],
    others_stay: bool,
) -> None:
    """Overwrite the `month` partitions present in `rows` and truncate those listed in `emptied`."""
    overwrite_mode = "dynamic" if others_stay else "static"
    create_writer(rows, file_format).option(
        "partitionOverwriteMode", overwrite_mode
    ).save(table, None, "overwrite", "month")
    for month in emptied:
        create_writer(rows.drop("month").limit(0), file_format).save(
            month_partition_path(table, month), mode="overwrite"
        )
