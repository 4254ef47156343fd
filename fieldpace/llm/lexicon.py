"""Lexical text-quality features from hashed word unigrams and bigrams, counted in good and bad texts.

The count table has a fixed size regardless of the corpus. A text's features are the mean log-count ratio of its
n-grams (Wang and Manning, 2012) and their mean log count in good texts, which exposes out-of-vocabulary words.
"""

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fieldpace.llm.arrays import iter_rows

# Unigrams and bigrams each use this many hash bits, giving a 4 MB table.
_HASH_BITS = 18
_TABLE_SIZE = 2 << _HASH_BITS
N_FEATURES = 4
# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PUNCTUATION = string.punctuation.encode()


def hash_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of the text's unigrams and bigrams, ignoring case and ASCII punctuation."""
    words = text.lower().encode().translate(None, _PUNCTUATION).split()
    checksums = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    keys = checksums, checksums[:-1] << 32 | checksums[1:]
    unigrams, bigrams = (
        np.unique((key * _HASH_MULTIPLIER >> 64 - _HASH_BITS).astype(np.int32))
        for key in keys
    )
    return unigrams, bigrams + (1 << _HASH_BITS)


def count_ngrams_by_label(labelled_df: DataFrame) -> np.ndarray:
    """Compute each bucket's good and bad document frequencies from rows with a `text` and a `label` from 0 to 1."""
    partial_counts_df = labelled_df.select("text", "label").mapInArrow(
        _count_partition_ngrams, "entry long, good double, bad double"
    )
    totals = (
        partial_counts_df.groupBy("entry").agg(F.sum("good"), F.sum("bad")).toArrow()
    )
    buckets, *sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((_TABLE_SIZE, 2), np.float32)
    counts[buckets] = np.column_stack(sums)
    return counts


def compute_features(
    text: str, counts: np.ndarray, training_label: float | None = None
) -> list[float]:
    """Return the mean good-text log count and log-count ratio for unigrams, then bigrams; zeros if there are none.

    If the text was counted under `training_label`, its contribution is subtracted (leave-one-out) so that it is
    scored like an unseen text.
    """
    contribution = np.float32(
        [0, 0] if training_label is None else [training_label, 1 - training_label]
    )
    features = []
    for buckets in hash_ngrams(text):
        good, bad = np.log1p(counts[buckets] - contribution).sum(
            axis=0, dtype=float
        ) / max(len(buckets), 1)
        features += good, good - bad
    return features


def lexical_features(
    spark: SparkSession, counts: np.ndarray, text: Column, training_label: Column
) -> Column:
    """Apply `compute_features` to a non-null text column and return an array column."""
    broadcast_counts = spark.sparkContext.broadcast(counts)

    def compute_batch_features(texts: pa.Array, labels: pa.Array) -> pa.Array:
        features = [
            compute_features(value.as_py(), broadcast_counts.value, label.as_py())
            for value, label in zip(texts, labels)
        ]
        return pa.array(features, pa.list_(pa.float64()))

    return arrow_udf(compute_batch_features, "array<double>")(text, training_label)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    good, bad = np.zeros((2, _TABLE_SIZE))
    for text, label in iter_rows(batches):
        buckets = np.concatenate(hash_ngrams(text))
        good[buckets] += label
        bad[buckets] += 1 - label
    seen_buckets = np.flatnonzero(good + bad)
    yield pa.record_batch(
        [seen_buckets, good[seen_buckets], bad[seen_buckets]], ["entry", "good", "bad"]
    )
