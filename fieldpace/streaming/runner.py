"""Run streaming queries to completion with the `availableNow` trigger."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fieldpace.sources.stored import MergeOnReadTable
from fieldpace.storage import is_single_machine

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_stream_start_lock = Lock()


@contextmanager
def _configure_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a query starts, without overriding session settings."""
    # State never expires, so store it on disk rather than on the executor heap.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_single_machine(spark):
        # Each partition has its own RocksDB instance, and Spark never coalesces the default 200 partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock:
        missing_settings = [
            name for name in settings if spark.conf.get(name, None) is None
        ]
        try:
            for name in missing_settings:
                spark.conf.set(name, settings[name])
            yield
        finally:
            for name in missing_settings:
                spark.conf.unset(name)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str
) -> None:
    """Process all available data, checkpointing to `<job_dir>/checkpoint`."""
    with _configure_state_store(spark):
        query = (
            writer.option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def maintain_table(agg_df: DataFrame, key_cols: list[str], job_dir: str) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into `<job_dir>/table`, and return that table."""
    spark = agg_df.sparkSession
    table = MergeOnReadTable(spark, f"{job_dir}/table", agg_df.schema, key_cols)
    run_available_now(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        job_dir,
    )
    return table.read()
