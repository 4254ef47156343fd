"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, 1998).

The approximation file quantizes each component to a one-byte cell index. Blocks of queries scan its shards to
compute lower and upper score bounds, pruning most vectors without reading them. The remaining candidates are
joined to their exact vectors in descending order of upper bound, until none can enter the top k.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    try_add,
    try_multiply,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegralType

from fieldpace.llm.arrays import to_padded_matrix
from fieldpace.operators.groups import first_per_group, skew_safe_join
from fieldpace.storage import Scratch, stage

BLOCK_ROWS = 8_192
# Number of queries whose bounds against one shard are held in memory at once.
_QUERY_BATCH_SIZE = 128
_TASKS_PER_CORE = 16
# Maximum shard group size, which limits the work lost when a task fails.
_SHARDS_PER_GROUP = 256
_APPROXIMATION_SCHEMA = "shard long, vec_ids array<long>, dimensions int, cells binary, lows binary, highs binary"
_BOUNDS_SCHEMA = "query_id long, vec_id long, best_case double"


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bits: int = 8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches the vector with its
    own id, and ties go to the smaller id. Scores are longs if both sides hold integers, and doubles otherwise.
    `bits` per component and `block_rows` affect only performance, not the result.

    Rows are dropped if their id, vector or any component is null or non-finite. An error is raised if a required
    integer score overflows a long. Shorter and empty vectors are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Empty input produces an empty result.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits from 1 to 8.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    score_order = [desc("score"), "vec_id"]
    with Scratch(vectors.sparkSession) as scratch:
        queries = scratch.stage(
            _prepare_vectors(queries, score_type).toDF("query_id", "query")
        )
        # Identical vectors tie, so keep only the first k, plus one in case the query's own id is among them.
        vectors = scratch.stage(
            first_per_group(
                _prepare_vectors(vectors, score_type), ["embedding"], ["vec_id"], k + 1
            )
        )
        shards = max(1, math.ceil(vectors.count() / block_rows))
        approximations = scratch.stage(build_approximation_file(vectors, shards, bits))
        candidates = scratch.stage(
            scan_bounds(queries, approximations, shards, k, block_rows)
        )

        score = _inner_product(score_type).alias("score")
        upper_bound = col("best_case")
        kth_score = col("kth.score")
        may_beat_kth = (upper_bound > kth_score) | (
            (upper_bound == kth_score) & (col("vec_id") < col("kth.vec_id"))
        )
        kth_result = F.min(struct("score", bitwise_not("vec_id"), "vec_id")).alias(
            "kth"
        )
        top_results, batch_size = None, 2 * k
        while top_results is None or not candidates.isEmpty():
            batch = scratch.stage(
                first_per_group(
                    candidates, ["query_id"], [desc("best_case"), "vec_id"], batch_size
                )
            )
            with_vectors = skew_safe_join(
                batch, vectors, ["vec_id"], ["query_id"]
            ).join(queries, "query_id")
            scored = with_vectors.select("query_id", "vec_id", score)
            scored = scored if top_results is None else scored.unionByName(top_results)
            top_results = scratch.stage(
                first_per_group(scored, ["query_id"], score_order, k)
            )
            thresholds = scratch.stage(top_results.groupBy("query_id").agg(kth_result))
            eligible = skew_safe_join(
                candidates, thresholds, ["query_id"], ["vec_id"]
            ).filter(may_beat_kth)
            candidates = scratch.stage(
                eligible.drop("kth").join(batch, ["query_id", "vec_id"], "left_anti")
            )
            batch_size *= 4
        rank = row_number().over(Window.partitionBy("query_id").orderBy(*score_order))
        return stage(
            top_results.select("query_id", rank.alias("rank"), "vec_id", "score")
        )


def build_approximation_file(vectors: DataFrame, shards: int, bits: int) -> DataFrame:
    """Quantize vectors into one row per shard: `vec_ids`, their `cells`, and the cell bounds `lows` and `highs`.

    Each dimension is split into equal-frequency cells, computed independently for each shard.
    """

    def quantize_shard(shard: pa.Table) -> pa.Table:
        values = to_padded_matrix(shard["embedding"].combine_chunks())
        cells = np.zeros(values.shape, np.uint8)
        lows, highs = np.zeros((2, 2**bits, values.shape[1]))
        for dimension, column in enumerate(values.T):
            ordered = np.sort(column)
            splits = np.unique(ordered[np.arange(2**bits) * len(ordered) >> bits])
            cells[:, dimension] = np.searchsorted(splits, column, "right") - 1
            lows[: len(splits), dimension] = splits
            highs[: len(splits), dimension] = ordered[
                np.append(np.searchsorted(ordered, splits[1:]), len(ordered)) - 1
            ]
        row = {
            "shard": shard["shard"][0].as_py(),
            "vec_ids": shard["vec_id"].to_pylist(),
        }
        row |= {"dimensions": np.int32(values.shape[1])}
        row |= {
            "cells": cells.tobytes(),
            "lows": lows.tobytes(),
            "highs": highs.tobytes(),
        }
        return pa.Table.from_pylist([row])

    sharded = vectors.withColumn("shard", pmod(xxhash64("vec_id"), lit(shards)))
    return sharded.groupBy("shard").applyInArrow(quantize_shard, _APPROXIMATION_SCHEMA)


def scan_bounds(
    queries: DataFrame, approximations: DataFrame, shards: int, k: int, block_rows: int
) -> DataFrame:
    """Return candidate pairs as `query_id`, `vec_id` and `best_case`, the upper bound on their score.

    A pair is pruned if `k` vectors scanned so far are guaranteed to outrank it. Shards are assigned round-robin to
    enough groups (the `lane` column) to saturate the cluster. Each query block scans a group shard by shard and
    carries its bounds forward, so the number of candidates grows logarithmically with the group size.
    """
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    target_tasks = (
        _TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    )
    num_groups = min(
        shards, math.ceil(max(target_tasks / num_blocks, shards / _SHARDS_PER_GROUP))
    )
    join_keys = ["block", "lane"]

    def explode_range(count: int):
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (tile for batch in batches for tile in batch.to_struct_array())
        for _, group in groupby(
            tiles, lambda tile: [tile[key].as_py() for key in join_keys]
        ):
            top_lower_bounds = {}
            for tile in group:
                yield from _scan_tile(tile, k, top_lower_bounds)

    block = pmod(xxhash64("query_id"), lit(num_blocks)).alias("block")
    query_blocks = queries.groupBy(block).agg(
        collect_list(struct("query_id", "query")).alias("queries")
    )
    shard_groups = approximations.withColumn("lane", col("shard") % num_groups)
    replicated = [
        query_blocks.withColumn("lane", explode_range(num_groups)),
        shard_groups.withColumn("block", explode_range(num_blocks)),
    ]
    query_df, shard_df = (
        df.repartition(num_blocks * num_groups, *join_keys) for df in replicated
    )
    # A sort-merge join streams its left side, so only one query block is buffered, not the whole shard group.
    return shard_df.join(query_df.hint("merge"), join_keys).mapInArrow(
        scan_partition, _BOUNDS_SCHEMA
    )


def _scan_tile(
    tile: pa.StructScalar, k: int, top_lower_bounds: dict[int, tuple]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs for one query block and one shard.

    `top_lower_bounds` holds each query's `k` highest lower bounds so far and their vector ids, keyed by the query
    batch's offset in the block. It is updated in place.
    """
    vec_ids = tile["vec_ids"].values.to_numpy()
    dimensions = tile["dimensions"].as_py()
    cells = np.frombuffer(tile["cells"].as_py(), np.uint8).reshape(-1, dimensions)
    cell_bounds = (
        np.frombuffer(tile[name].as_py()).reshape(-1, dimensions)
        for name in ("lows", "highs")
    )
    lows, highs = (np.take_along_axis(bounds, cells, 0) for bounds in cell_bounds)
    # Pad the radius by more than the total floating-point rounding error of an inner product.
    centres = (lows + highs) / 2
    radii = (highs - lows) / 2 + (np.abs(lows) + np.abs(highs)) * (
        dimensions * 2.0**-50
    )

    for offset in range(0, len(tile["queries"]), _QUERY_BATCH_SIZE):
        query_ids, embeddings = (
            tile["queries"].values.slice(offset, _QUERY_BATCH_SIZE).flatten()
        )
        query_ids = query_ids.to_numpy()
        queries = to_padded_matrix(embeddings, dimensions)[:, :dimensions]
        with np.errstate(over="ignore", invalid="ignore"):
            estimate, margin = queries @ centres.T, np.abs(queries) @ radii.T
            upper_bound, lower_bound = np.fmin(estimate + margin, np.inf), np.fmax(
                estimate - margin, -np.inf
            )
        if pa.types.is_integer(embeddings.type.value_type):
            upper_bound = np.floor(upper_bound)
            lower_bound = np.ceil(lower_bound)
        is_candidate = query_ids[:, None] != vec_ids
        new_bounds = np.where(is_candidate, lower_bound, -np.inf), np.where(
            is_candidate, vec_ids, np.iinfo(np.int64).max
        )
        scores, ids = (
            map(np.hstack, zip(top_lower_bounds[offset], new_bounds))
            if offset in top_lower_bounds
            else new_bounds
        )
        if scores.shape[1] >= k:
            scores, ids = _top_k_per_row(scores, ids, k)
            is_candidate &= (upper_bound > scores[:, -1:]) | (
                (upper_bound == scores[:, -1:]) & (vec_ids <= ids[:, -1:])
            )
        top_lower_bounds[offset] = scores, ids
        rows, columns = np.nonzero(is_candidate)
        pairs = {"query_id": query_ids[rows], "vec_id": vec_ids[columns]}
        yield pa.record_batch(pairs | {"best_case": upper_bound[is_candidate]})


def _top_k_per_row(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `k` highest scores and their ids, highest first. Ties go to the smaller id."""
    rows, columns = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    scores = scores[rows, columns]
    ids = ids[rows, columns]
    top_indices = np.lexsort((ids, -scores, rows))[
        np.flatnonzero(np.diff(rows, prepend=-1))[:, None] + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]


def _inner_product(number: str) -> Column:
    def multiply(a: Column, b: Column) -> Column:
        return try_multiply(coalesce(a, lit(0)), coalesce(b, lit(0)))

    total = aggregate(
        zip_with("query", "embedding", multiply),
        lit(0).cast(number),
        lambda acc, x: try_add(acc, x),
    )
    return coalesce(
        total,
        raise_error("An inner product doesn't fit a long. Scale the vectors down."),
    )


def _prepare_vectors(vectors: DataFrame, number: str) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite)
    embedding = col("embedding").cast(f"array<{number}>")
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(embedding).alias("embedding")
    )
