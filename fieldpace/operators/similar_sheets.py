"""Find near-duplicate sheets using MinHash and locality-sensitive hashing (LSH)."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from fieldpace.operators.groups import skew_safe_join, with_group_size_and_min
from fieldpace.operators.sections import ROWS_PER_SECTION
from fieldpace.schemas import FILE_KEY
from fieldpace.storage import stage

MIN_SIMILARITY = 0.8
# Probability of missing a pair at exactly MIN_SIMILARITY. It drops steeply for more similar pairs.
_LSH_FALSE_NEGATIVE_RATE = 0.0002
# Approximate upper bound on the similarity of unrelated sheets, which share headings and state names.
_BACKGROUND_SIMILARITY = 0.2
# Skewed LSH buckets are salted into slices, each joining about this many sheets against the whole bucket.
SHEETS_PER_SLICE = 256

_PAIR_KEY = ["publisher_id", "original_a", "original_b"]


def find_similar_sheets(
    cells: DataFrame,
    rows_per_piece: int = ROWS_PER_SECTION,
    sheets_per_slice: int = SHEETS_PER_SLICE,
) -> DataFrame:
    """Return pairs of sheets from the same publisher with a Jaccard similarity of at least `MIN_SIMILARITY`.

    Identical sheets are deduplicated to one canonical sheet, so a large group of duplicates is compared once
    and expanded only in the output. Exact similarity is computed only for canonical sheets that share an LSH band.
    """
    chunks = stage(_tokenize_sheets(cells, rows_per_piece))
    sheets = stage(_with_canonical_sheet(chunks))
    canonical_sheets = sheets.filter(col("path") == col("original"))
    candidate_pairs = _count_shared_cells(
        stage(_find_candidate_pairs(chunks, canonical_sheets, sheets_per_slice)), chunks
    )
    self_pairs = canonical_sheets.filter(col("copies") > 1).select(
        "publisher_id", "original", "original", "size"
    )

    pairs = candidate_pairs.union(self_pairs)
    for side in "ab":
        sizes = canonical_sheets.select(*FILE_KEY, "size").toDF(
            "publisher_id", f"original_{side}", f"size_{side}"
        )
        pairs = pairs.join(sizes, ["publisher_id", f"original_{side}"])
    similarity = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return _expand_to_duplicates(
        pairs.withColumn("similarity", similarity).filter(similarity >= MIN_SIMILARITY),
        sheets,
    )


def _tokenize_sheets(cells: DataFrame, rows_per_piece: int) -> DataFrame:
    """Hash each non-null cell to 64 bits and collect a set of `tokens` per chunk of `rows_per_piece` rows.

    Only very long sheets have multiple chunks. Two sheets are never more similar than their most similar
    pair of chunks, so applying LSH to chunks instead of whole sheets does not reduce recall.
    """
    tokens = sort_array(collect_set(xxhash64("row_idx", "col_idx", "cell")))
    chunk_idx = floor(col("row_idx") / rows_per_piece).alias("piece")
    return (
        cells.filter(col("cell").isNotNull())
        .groupBy(*FILE_KEY, chunk_idx)
        .agg(tokens.alias("tokens"))
    )


def _with_canonical_sheet(chunks: DataFrame) -> DataFrame:
    """Return each sheet's `size`, plus the minimum path (`original`) and count (`copies`) of its duplicate group."""
    digests = {
        f"digest_{seed}": bit_xor(xxhash64(lit(seed), "tokens")) for seed in (1, 2)
    }
    sheets = chunks.groupBy(*FILE_KEY).agg(
        F.sum(size("tokens")).alias("size"),
        *(digest.alias(name) for name, digest in digests.items()),
    )
    grouped = with_group_size_and_min(sheets, ["publisher_id", *digests], "path")
    return grouped.select(
        *FILE_KEY,
        "size",
        col("group_least").alias("original"),
        col("group_size").alias("copies"),
    )


def choose_lsh_params(sheets: int) -> tuple[int, int]:
    """Return the number of bands and hashes per band for a publisher with the given sheet count.

    Two sheets of similarity s collide on a band of n hashes with probability s**n. Band length increases with
    the sheet count, so that false-positive candidates grow linearly rather than quadratically.
    """
    hashes = max(5, math.ceil(math.log(max(sheets, 1), 1 / _BACKGROUND_SIMILARITY)))
    return (
        math.ceil(math.log(_LSH_FALSE_NEGATIVE_RATE, 1 - MIN_SIMILARITY**hashes)),
        hashes,
    )


def _find_candidate_pairs(
    chunks: DataFrame, canonical_sheets: DataFrame, sheets_per_slice: int
) -> DataFrame:
    """Return pairs of canonical sheets that share a band and are close enough in size to reach `MIN_SIMILARITY`."""
    sheet_counts = stage(
        canonical_sheets.groupBy("publisher_id").agg(count("*").alias("sheets"))
    )
    chunks_with_counts = skew_safe_join(
        chunks, sheet_counts, ["publisher_id"], ["path"]
    )
    band_keys = arrow_udf(_band_keys_by_publisher, "array<bigint>")("tokens", "sheets")
    signatures = stage(
        chunks_with_counts.select(*FILE_KEY, band_keys.alias("bands"))
    ).join(canonical_sheets, FILE_KEY)
    bands = signatures.select(*FILE_KEY, "size", explode("bands").alias("band"))

    bucket_key = ["publisher_id", "band"]
    bucket_members = bands.join(
        bands.groupBy(*bucket_key).count().filter(col("count") > 1), bucket_key
    )
    num_slices = ceil(col("count") / sheets_per_slice)
    salted = bucket_members.select(
        *bucket_key, pmod(xxhash64("path"), num_slices), "path", "size"
    )
    replicated = bucket_members.select(
        *bucket_key, explode(sequence(lit(0), num_slices - 1)), "path", "size"
    )
    return (
        salted.toDF(*bucket_key, "slice", "original_a", "size_a")
        .join(
            replicated.toDF(*bucket_key, "slice", "original_b", "size_b"),
            [*bucket_key, "slice"],
        )
        .filter(col("original_a") < col("original_b"))
        .filter(
            least("size_a", "size_b") / greatest("size_a", "size_b") >= MIN_SIMILARITY
        )
        .select(*_PAIR_KEY)
        .distinct()
    )


def _count_shared_cells(pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count the cells that each pair of sheets has in common."""
    return (
        pairs.join(
            chunks.toDF("publisher_id", "original_a", "piece", "tokens_a"),
            ["publisher_id", "original_a"],
        )
        .join(
            chunks.toDF("publisher_id", "original_b", "piece", "tokens_b"),
            ["publisher_id", "original_b", "piece"],
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.sum(size(array_intersect("tokens_a", "tokens_b"))).alias("shared"))
    )


def _expand_to_duplicates(pairs: DataFrame, sheets: DataFrame) -> DataFrame:
    """Expand canonical pairs to all their duplicates, repartitioning between the joins to spread the fan-out."""
    left_path = col("one")
    right_path = col("other")
    duplicates = sheets.select("publisher_id", "original", "path")
    return (
        pairs.join(
            duplicates.toDF("publisher_id", "original_a", "one"),
            ["publisher_id", "original_a"],
        )
        .repartition("publisher_id", left_path)
        .join(
            duplicates.toDF("publisher_id", "original_b", "other"),
            ["publisher_id", "original_b"],
        )
        .filter((col("original_a") != col("original_b")) | (left_path < right_path))
        .withColumns(
            {
                "path_a": least(left_path, right_path),
                "path_b": greatest(left_path, right_path),
            }
        )
        .select("publisher_id", "path_a", "path_b", "similarity")
    )


def _band_keys_by_publisher(token_lists: pa.Array, sheets: pa.Array) -> pa.Array:
    """Apply `_band_keys` to each token list, using `choose_lsh_params` for its publisher's sheet count."""
    indices_by_params = defaultdict(list)
    for idx, sheet_count in enumerate(sheets.to_pylist()):
        indices_by_params[choose_lsh_params(sheet_count)].append(idx)
    keys = pa.concat_arrays(
        [
            _band_keys(token_lists.take(indices), *params)
            for params, indices in indices_by_params.items()
        ]
    )
    return keys.take(np.argsort(np.concatenate(list(indices_by_params.values()))))


def _band_keys(token_lists: pa.Array, bands: int, hashes: int) -> pa.Array:
    """Compute one key per band for each token list by combining the band's MinHash values."""
    tokens = token_lists.flatten().to_numpy().view(np.uint64)
    lengths = token_lists.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    # Tokens are already hashed, so multiplying by an odd number is a sufficient permutation.
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (bands, hashes), dtype=np.uint64
    ) | np.uint64(1)
    keys = np.zeros((len(lengths), bands), dtype=np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        for multiplier in band_multipliers:
            keys[:, band] = (
                keys[:, band] + np.minimum.reduceat(tokens * multiplier, starts)
            ) * multiplier
    offsets = np.arange(len(lengths) + 1, dtype=np.int32) * bands
    return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))
