"""Incrementally update the published table. The cost scales with the files that landed since the last run."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fieldpace.operators.blocks import UnknownCropPolicy
from fieldpace.operators.groups import broadcast_if_small
from fieldpace.plans.intake import Ingestor
from fieldpace.plans.parsing import reading_of
from fieldpace.plans.publishing import publish
from fieldpace.schemas import FILE_KEY, TABLE_SCHEMAS
from fieldpace.sources.dataset import Dataset
from fieldpace.sources.stored import FULL
from fieldpace.sources.tables import (
    FILES_PER_BATCH,
    ensure_min_partitions,
    stream_parquet,
)
from fieldpace.sources.trees import is_table, landed_files
from fieldpace.storage import canonicalize_path, stage
from fieldpace.streaming.runner import run_available_now
from fieldpace.vocabulary import Vocabulary


def update(
    spark: SparkSession,
    raw: str,
    output_dir: str,
    *,
    force: bool = False,
    vocabulary: Vocabulary | None = None,
    on_unknown_crop: UnknownCropPolicy = "carry",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge new workbooks and archives from `raw` into the table in `output_dir`, and return the table.

    Parse results from backfills and earlier updates are reused, so an update right after a backfill is a no-op.
    A late-arriving file that sorts earlier still takes precedence, and a redelivered file retracts the records of its
    previous version. A new archive's members are ingested unless its year directory already contained a workbook
    when it landed; a later standalone file replaces only the member with the same path. Rows from merges and
    corrections are preserved. The result is independent of arrival order, batching and restarts.

    Files that couldn't be opened are retried on every run; corrupt files are not. If the vocabulary or
    `on_unknown_crop` has changed, only the affected workbooks are reparsed, including those in archives.

    A table of landed files is read as a stream; directories are diffed against known files by path and timestamp.
    With `force`, every file is re-read, archive members replace standalone files, and deleted files are retracted.
    A workbook keeps its records if its SHA-256 and the parse settings are unchanged.
    Parse reports for each batch are written to `<output_dir>/update/reports`.
    """
    dataset, vocabulary = Dataset(spark, output_dir), vocabulary or Vocabulary.builtin(
        spark
    )
    ingestor = Ingestor(dataset, vocabulary, on_unknown_crop)
    parse_config = reading_of(vocabulary, on_unknown_crop)
    stored_configs = dataset.readings()
    files = landed_files(spark, raw)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        batch_dataset = Dataset(batch_df.sparkSession, output_dir)
        Ingestor(batch_dataset, vocabulary, on_unknown_crop).absorb(
            ensure_min_partitions(batch_df, FILE_KEY)
        )

    if force or not is_table(raw):
        ingestor.absorb(files, force, retry=True)
    else:
        # The stream never redelivers a file, so read the files to retry directly from the table.
        if not ingestor.unopened().isEmpty():
            ingestor.absorb(
                files.join(
                    broadcast_if_small(stage(ingestor.unopened())),
                    FILE_KEY,
                    "left_semi",
                ),
                retry=True,
            )
        file_stream = stream_parquet(
            spark, str(raw), TABLE_SCHEMAS["raw_files"], files_per_batch
        )
        run_available_now(
            spark,
            file_stream.writeStream.foreachBatch(ingest_batch),
            _get_stream_dir(dataset, raw),
        )
    if (
        stored_configs is None
        or parse_config in stored_configs
        or ingestor.reinterpret(files)
    ):
        dataset.note_reading(parse_config)
    return publish(dataset)


def _get_stream_dir(dataset: Dataset, raw: str) -> str:
    """Return the stream directory for this source and the latest backfill.

    A backfill may drop tracked files, so each one starts a new checkpoint. Files that are still tracked are skipped.
    """
    backfills = [
        version.name for version in dataset.versions.history() if version.kind == FULL
    ]
    stream_key = " ".join([canonicalize_path(dataset.spark, raw), *backfills[-1:]])
    return f"{dataset.output_dir}/update/stream-{hashlib.sha256(stream_key.encode()).hexdigest()[:16]}"
