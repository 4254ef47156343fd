"""Cluster near-duplicate documents with HyperMinHash.

A single pass computes a 512-byte sketch per text, and documents with identical shingle sets are collapsed. LSH
banding of the compressed registers generates candidate pairs, which are prefiltered by their collision-corrected
Jaccard estimate and then verified on the full shingle sets. `linking` keeps this cheap for large duplicate clusters.
"""

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    translate,
)

from fieldpace.llm.arrays import get_values_and_offsets
from fieldpace.llm.hyperminhash import (
    BUCKETS,
    compute_band_keys,
    choose_rows_per_band,
    estimate_jaccard,
    mix_hash,
    compute_registers,
)
from fieldpace.llm.linking import (
    JaccardSimilarity,
    cluster_similar_items,
    join_pair_attributes,
)
from fieldpace.llm.text import (
    DOCUMENT_KEY,
    to_distinct_keyed_rows,
    document_key,
    index_range,
    let,
    text_or_empty,
    split_words,
)
from fieldpace.operators.groups import broadcast_if_small, skew_safe_join
from fieldpace.storage import Scratch, stage

SHINGLE_WORDS = 5
# A pair is dropped without exact verification only if its estimate is this many standard errors below the threshold.
_PREFILTER_STD_ERRORS = 6
_SKETCH_SCHEMA = (
    "doc_id long, doc_key long, text_key long, n_shingles long, fingerprint binary, registers binary, "
    "buckets array<long>"
)


def find_near_duplicates(
    documents: DataFrame, percent: int = 80, false_negative_rate: float = 1e-5
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` for each input row.

    Each text is represented by its distinct five-word shingles, with ASCII letters lowercased; a shorter text is a
    single shingle. Documents are linked if their Jaccard similarity is at least `percent` percent. LSH misses a pair
    at the threshold with probability below `false_negative_rate`. Each component keeps its minimum id.

    Only `doc_id` and `text` are read, and texts are not truncated. Null, empty and blank texts are never linked.
    Null ids sort last, and ties between different texts with the same id go to the lowest text hash. Duplicate rows
    get the same result. Empty input returns an empty DataFrame.
    """
    return _find_connected_components(documents, percent, false_negative_rate).drop(
        *DOCUMENT_KEY
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, false_negative_rate: float = 1e-5
) -> DataFrame:
    """Keep one row, with all columns, per `find_near_duplicates` component. Identical rows are also deduplicated."""
    components = _find_connected_components(documents, percent, false_negative_rate)
    duplicate_keys = stage(components.filter(~col("kept")).select(*DOCUMENT_KEY))
    return (
        to_distinct_keyed_rows(documents)
        .join(broadcast_if_small(duplicate_keys), DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def shingle_set(text: Column) -> Column:
    """Return the distinct shingles of `text`, which must contain at least one word."""

    def build_shingles(words: Column) -> Column:
        starts = index_range(greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts,
            lambda i: concat_ws(
                " ", *(get(words, i + k) for k in range(SHINGLE_WORDS))
            ),
        )

    return array_distinct(
        let(
            split_words(translate(text, ascii_uppercase, ascii_lowercase)),
            build_shingles,
        )
    )


def compute_shingle_hashes(text: bytes) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes of `text`. On bytes, `lower` and `split` are ASCII-only."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - SHINGLE_WORDS + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(SHINGLE_WORDS, len(word_hashes))):
        hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(mix_hash(hashes))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _find_connected_components(
    documents: DataFrame, percent: int, false_negative_rate: float
) -> DataFrame:
    rows_per_band = choose_rows_per_band(percent / 100, false_negative_rate)
    texts = documents.select(
        col("doc_id").cast("long"), *document_key(), text_or_empty().alias("text")
    )
    with Scratch(documents.sparkSession) as scratch:
        encoded = texts.withColumn("text", col("text").cast("binary"))
        sketches = scratch.stage(
            encoded.mapInArrow(
                lambda batches: _sketch_batches(batches, rows_per_band), _SKETCH_SCHEMA
            )
        )
        canonical = F.min(
            struct(*DOCUMENT_KEY, "doc_id", "n_shingles", "registers", "buckets")
        ).alias("first")
        unique_sets = (
            sketches.filter(col("n_shingles") > 0)
            .groupBy("fingerprint")
            .agg(canonical, count("*").alias("copies"))
        )
        item_id = monotonically_increasing_id().alias("item")
        unique_sets = scratch.stage(
            unique_sets.select(item_id, "fingerprint", "copies", "first.*")
        )

        def fetch_texts(items: DataFrame) -> DataFrame:
            item_keys = scratch.stage(
                unique_sets.select("item", *DOCUMENT_KEY).join(
                    broadcast_if_small(items), "item"
                )
            )
            return (
                texts.join(broadcast_if_small(item_keys), DOCUMENT_KEY)
                .select("item", "text")
                .dropDuplicates(["item"])
            )

        similarity = JaccardSimilarity(
            percent,
            fetch_texts,
            shingle_set,
            lambda pairs: _prefilter_pairs(pairs, unique_sets, percent / 100),
        )
        bands = unique_sets.select("item", "copies", explode("buckets").alias("bucket"))
        roots = cluster_similar_items(bands, similarity, scratch)

        clustered = unique_sets.join(
            broadcast_if_small(roots), "item", "left"
        ).withColumn("root", coalesce("root", "item"))
        document = struct(*DOCUMENT_KEY, "doc_id")
        canonical_by_root = scratch.stage(
            clustered.groupBy("root").agg(F.min(document).alias("first"))
        )
        canonical_by_set = skew_safe_join(
            clustered.select("fingerprint", "root"),
            canonical_by_root,
            ["root"],
            ["fingerprint"],
        ).drop("root")
        members = sketches.select("doc_id", *DOCUMENT_KEY, "n_shingles", "fingerprint")
        assignments = skew_safe_join(
            members,
            scratch.stage(canonical_by_set),
            ["fingerprint"],
            DOCUMENT_KEY,
            "left",
        )
        canonical = coalesce("first", document)
        result_columns = [
            canonical["doc_id"].alias("component_id"),
            (canonical == document).alias("kept"),
        ]
        return stage(
            assignments.select("doc_id", "n_shingles", *result_columns, *DOCUMENT_KEY)
        )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], rows_per_band: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, fingerprints, registers = (
            [],
            [],
            np.zeros((len(batch), BUCKETS), np.uint16),
        )
        for i, text in enumerate(batch["text"]):
            hashes = compute_shingle_hashes(text.as_py())
            sizes.append(len(hashes))
            fingerprints.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            registers[i] = compute_registers(hashes)
        keys = {name: batch[name] for name in ("doc_id", *DOCUMENT_KEY)}
        sketches = {
            "n_shingles": sizes,
            "fingerprint": fingerprints,
            "registers": [row.tobytes() for row in registers],
        }
        yield pa.record_batch(
            keys
            | sketches
            | {"buckets": list(compute_band_keys(registers, rows_per_band))}
        )


def _prefilter_pairs(
    pairs: DataFrame, unique_sets: DataFrame, threshold: float
) -> DataFrame:
    """Drop candidate pairs whose estimated Jaccard similarity is well below `threshold`."""
    min_estimate = (
        threshold
        - _PREFILTER_STD_ERRORS * math.sqrt(threshold * (1 - threshold) / BUCKETS)
        - 1 / BUCKETS
    )
    columns = pairs.columns

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = (
                get_values_and_offsets(batch[name])[0]
                for name in ("registers", "other_registers")
            )
            sizes = (
                batch[name].to_numpy() for name in ("n_shingles", "other_n_shingles")
            )
            estimates = estimate_jaccard(
                *(sketch.view(np.uint16).reshape(-1, BUCKETS) for sketch in sketches),
                *sizes
            )
            yield batch.select(columns).filter(estimates >= min_estimate)

    return join_pair_attributes(
        pairs, unique_sets.select("item", "n_shingles", "registers")
    ).mapInArrow(filter_batches, pairs.schema)
