"""Read input tables, each stored as a `<name>.parquet` file or directory under the data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fieldpace.schemas import TABLE_SCHEMAS
from fieldpace.storage import is_file

# Spark's file stream skips files much older than the newest it has seen. Late files must never be dropped here.
_UNLIMITED_FILE_AGE = "36500d"
FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids reading file footers for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def ensure_min_partitions(scan_df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Ensure a file scan has at least one partition per core ahead of CPU-heavy work.

    A large table already has more splits than there are cores, and isn't shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores, *partition_cols)
        if scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files in bounded micro-batches, processing each file once."""
    if is_file(spark, path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        parent_dir, name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + name + "}")
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
