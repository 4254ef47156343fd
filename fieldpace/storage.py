"""Shared storage utilities: the cluster's scratch directory and Hadoop FileSystem path helpers."""

import logging
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def warn_if_machine_local(spark: SparkSession, path: str) -> None:
    """Warn about a `file:` path on a cluster, where it only works if every node mounts the same directory."""
    if str(path).startswith("file:") and not is_single_machine(spark):
        logging.getLogger("fieldpace").warning(
            "%s must be a folder that all executors have mounted.", path
        )


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_single_machine(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        if configured_dir:
            warn_if_machine_local(spark, configured_dir)
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fieldpace-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a new path in the scratch directory."""
    return output_dir or new_scratch_path(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the scratch directory, preserving partitioning and row order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a `with` block, preserving row order. Lost partitions are recomputed."""
    # Without this setting, AQE doesn't size the partitions of a cached plan by data volume.
    with default_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        True,
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a Parquet table in the scratch directory.

    Unlike a checkpoint, the table has size statistics for join planning and supports column pruning
    and predicate pushdown. Its directory is created here and deleted when the application exits.
    """
    return Scratch(rows.sparkSession).stage(rows)


class Scratch:
    """Context manager that stages intermediate tables in the scratch directory and deletes them on exit.

    Only paths allocated by this instance are deleted. Results used after the block must not depend on them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.clear()

    def folder(self, prefix: str) -> str:
        """Allocate a unique scratch path that `clear` will delete."""
        path = new_scratch_path(self.spark, prefix)
        self._folders.append(path)
        return path

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a Parquet table and read it back."""
        path = self.folder("stage")
        with enable_shuffle_cleanup(rows.sparkSession):
            rows.write.parquet(path, compression="zstd")
        _free_broadcasts(self.spark)
        file_system, hadoop_path = _resolve(self.spark, path)
        file_system.deleteOnExit(hadoop_path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def clear(self) -> None:
        """Delete all data staged by this instance."""
        while self._folders:
            file_system, hadoop_path = _resolve(self.spark, self._folders.pop())
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def _free_broadcasts(spark: SparkSession) -> None:
    """On a cluster, trigger a driver GC when storage memory usage is high.

    Spark only releases unused broadcasts after a GC, so a long pipeline can exhaust a small heap.
    """
    if not spark.sparkContext._jsc.isLocal():
        memory_manager = spark._jvm.org.apache.spark.SparkEnv.get().memoryManager()
        if (
            memory_manager.storageMemoryUsed()
            > memory_manager.maxOnHeapStorageMemory() / 4
        ):
            spark._jvm.System.gc()


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which a write's shuffle files are deleted on completion instead of at a later GC."""
    return default_setting(spark, _SHUFFLE_CLEANUP_SETTING, True)


@contextmanager
def in_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily split scans and shuffles into at least `tasks` partitions. Spark still coalesces small ones."""
    num_partitions = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with (
        default_setting(spark, "spark.sql.files.minPartitionNum", tasks),
        default_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            num_partitions,
        ),
    ):
        yield


@contextmanager
def default_setting(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Temporarily set a Spark config unless it is already set. Only for configs that don't affect results."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the canonical form of `path`, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve(spark, path)
    qualified_path = file_system.makeQualified(hadoop_path)
    uri = qualified_path.toUri()
    return (
        os.path.realpath(uri.getPath())
        if uri.getScheme() == "file"
        else qualified_path.toString()
    )
