"""Exact substring deduplication: remove every occurrence of long passages that are repeated in the corpus.

The suffix index detects duplicate windows as each batch is added. The removal step only applies those results.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldpace.llm.arrays import iter_rows
from fieldpace.llm.suffix_index import SuffixIndex
from fieldpace.llm.text import DOCUMENT_KEY, document_key, text_or_empty
from fieldpace.storage import Scratch, stage

# Bytes of text per suffix-sorting task.
SHARD_BYTES = 128 << 20
# Spark's limit on the number of buckets per table.
_MAX_SHARDS = 100_000
_MIN_BATCHES = 4
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": _SPANS_TYPE,
        "kept": pa.binary(),
    }
)
_RESULT_BATCH_ROWS = 1_000


def remove_repeats(
    documents: DataFrame, length: int = 200, batches: int | None = None
) -> DataFrame:
    """Remove repeated substrings from each document's UTF-8 text.

    Returns `doc_id`, `n_bytes`, the removed `spans` (`start`, `end`) and the `kept` bytes for each input row.

    A byte is removed if it is part of a `length`-byte substring that also occurs elsewhere, in the same document or
    another. All occurrences are removed, and matches never cross document boundaries. A span can split a multi-byte
    character, so `kept` is binary. Documents are added to a temporary index in `batches` batches, by default chosen
    by `choose_index_shape`. The batch count does not affect the result.

    Only `doc_id` and `text` are read, and texts are not truncated. Null text is treated as empty, and null ids are
    passed through. Identical rows count as duplicates of each other, and each produces an output row. Empty input
    returns an empty DataFrame.
    """
    spark = documents.sparkSession
    (text_bytes,) = documents.agg(F.sum(octet_length("text"))).first()
    n_shards, default_batches = choose_index_shape(
        text_bytes or 0, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    batches = batches or default_batches
    with Scratch(spark) as scratch:
        index = SuffixIndex(spark, scratch.folder("suffixes"), length, n_shards)
        for batch_id in range(batches):
            index.add(
                documents.where(pmod(xxhash64("doc_id"), lit(batches)) == batch_id)
            )
        return remove_indexed_repeats(documents, index)


def choose_index_shape(text_bytes: int, fewest_shards: int) -> tuple[int, int]:
    """Choose shard and batch counts so that each task sorts the suffixes of at most `SHARD_BYTES` of text.

    Every batch scans all index levels, so the shard count scales first and the batch count only once it is capped.
    """
    n_shards = min(max(math.ceil(text_bytes / SHARD_BYTES), fewest_shards), _MAX_SHARDS)
    return n_shards, max(math.ceil(text_bytes / (n_shards * SHARD_BYTES)), _MIN_BATCHES)


def remove_indexed_repeats(documents: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return the `remove_repeats` result for any documents in a persistent index, matched against the whole index."""
    window_runs = collect_list(struct("start", "windows", "weight")).alias("stretches")
    runs_by_document = stage(index.findings().groupBy(*DOCUMENT_KEY).agg(window_runs))
    text = text_or_empty().cast("binary").alias("text")
    texts = documents.select(col("doc_id").cast("long"), *document_key(), text)
    joined = texts.join(runs_by_document, DOCUMENT_KEY, "left")
    joined = joined.select(
        "doc_id", "text", "stretches.start", "stretches.windows", "stretches.weight"
    )
    length = index.length
    return joined.mapInArrow(
        lambda batches: _remove_spans(batches, length),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _RESULT_BATCH_ROWS):
            results = []
            for doc_id, text, *run_fields in iter_rows(
                [batch.slice(offset, _RESULT_BATCH_ROWS)]
            ):
                spans = _find_covered_spans(
                    *(values or [] for values in run_fields), length
                )
                boundaries = [
                    0,
                    *(boundary for span in spans for boundary in span),
                    len(text),
                ]
                kept_bytes = b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
                results.append((doc_id, len(text), spans, kept_bytes))
            yield pa.RecordBatch.from_struct_array(
                pa.array(results, pa.struct(_RESULT_SCHEMA))
            )


def _find_covered_spans(
    starts: list[int], window_counts: list[int], weights: list[int], length: int
) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by windows with a positive total weight."""
    events = []
    for start, count, weight in zip(starts, window_counts, weights):
        events += (start, weight), (start + count, -weight)
    spans, total_weight, prev_position = [], 0, 0
    for position, delta in sorted(events):
        if total_weight > 0 and position > prev_position:
            start = (
                spans.pop()[0]
                if spans and spans[-1][1] >= prev_position
                else prev_position
            )
            spans.append((start, position + length - 1))
        total_weight = total_weight + delta
        prev_position = position
    return spans
