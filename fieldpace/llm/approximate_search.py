"""Approximate top-k inner product search using collision-counting LSH (see `collision_counting`).

The index is a table of shards, each holding vectors of similar norm. Each block of queries scans a group of shards
(a "lane") in descending norm order while maintaining a running top-k. After the first shard in a group, a query needs
only one round of search windows per shard, and skips shards whose norms are too small to improve its results.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from fieldpace.llm.arrays import to_padded_matrix
from fieldpace.llm.collision_counting import (
    LSHConfig,
    TopKAccumulator,
    Shard,
    build_sorted_projections,
)
from fieldpace.storage import Scratch, stage

SHARD_ROWS = 8_192
# Maximum number of vector components in a query block.
BLOCK_VALUES = 1 << 21
# Maximum shard group size, which bounds the work lost when a task fails.
_SHARDS_PER_GROUP = 64
# Number of queries whose candidates from one shard are held in memory at once.
_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def approximate_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: LSHConfig = LSHConfig(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return up to `k` matches per query, ranked by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Every vector is indexed, and scores are
    exact in double precision. The false negative rate is below `hashing.miss_rate`, and an exact copy of the query
    is never missed. A query never matches the vector with its own id, and ties are broken by the smaller id. The
    result is independent of input partitioning and cluster size.

    Rows are excluded if the id, the vector or any component is null or non-finite, or if the vector is empty or all
    zeros. Shorter vectors are zero-padded. Duplicate ids keep the lexicographically smallest vector. Scores that
    overflow a double are infinite, and undefined scores rank last. Empty input produces empty output.
    """
    with Scratch(vectors.sparkSession) as scratch:
        return search(
            scratch.stage(build_index(vectors, scratch, hashing, shard_rows)),
            queries,
            k,
            hashing,
        )


def build_index(
    vectors: DataFrame,
    scratch: Scratch,
    hashing: LSHConfig = LSHConfig(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build one row per `shard`, with its `vec_ids`, `vectors`, and the `orders` and page `fences` of its projections.

    The result reads from `scratch`. Once written to Parquet, it can be reused for any search with the same `hashing`.
    """
    if not 1 <= shard_rows <= 2**15:
        raise ValueError("shard_rows must be from 1 to 32768.")
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    scale = F.round(log2(least(greatest(squared_norm, lit(1e-300)), lit(1e300)))).cast(
        "int"
    )
    valid_df = scratch.stage(_prepare_vectors(vectors).withColumn("scale", scale))
    # Safe to collect: there are at most 2,000 scales, regardless of the number of vectors.
    rows_per_scale = dict(
        sorted(valid_df.groupBy("scale").count().collect(), reverse=True)
    )
    shard_counts = [
        math.ceil(row_count / shard_rows) for row_count in rows_per_scale.values()
    ]

    def lookup_by_scale(values: list[int]) -> Column:
        scales, values = (
            lit(list(items)).cast("array<long>") for items in (rows_per_scale, values)
        )
        return get(values, (array_position(scales, col("scale")) - 1).cast("int"))

    def index_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, embeddings = (
            table[name].combine_chunks() for name in ("vec_id", "embedding")
        )
        orders, fences = build_sorted_projections(to_padded_matrix(embeddings), hashing)
        list_arrays = (
            pa.ListArray.from_arrays([0, len(ids)], values)
            for values in (ids, embeddings)
        )
        columns = [
            table["shard"][:1],
            *list_arrays,
            [orders.tobytes()],
            [fences.tobytes()],
        ]
        return pa.table(columns, ["shard", "vec_ids", "vectors", "orders", "fences"])

    shard_id = lookup_by_scale(accumulate(shard_counts, initial=0)) + pmod(
        xxhash64("vec_id"), lookup_by_scale(shard_counts)
    )
    embedding_type = dict(valid_df.dtypes)["embedding"]
    schema = f"shard long, vec_ids array<long>, vectors array<{embedding_type}>, orders binary, fences binary"
    return (
        valid_df.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(index_shard, schema)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, hashing: LSHConfig = LSHConfig()
) -> DataFrame:
    """Run `approximate_top_k` against a prebuilt index.

    The index is replicated for every query block, so blocks run in waves just large enough to saturate the cluster.
    Each wave's results are materialized and its replicas released before the next starts. Disk usage therefore doesn't
    scale with queries times vectors, and losing an executor doesn't force completed waves to be recomputed.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = index.sparkSession
    with Scratch(spark) as scratch:
        queries, num_shards = scratch.stage(_prepare_vectors(queries)), index.count()
        num_queries, max_dim = queries.agg(count("*"), F.max(size("embedding"))).first()
        lanes = max(
            math.isqrt(num_shards), math.ceil(num_shards / _SHARDS_PER_GROUP), 1
        )
        blocks = math.ceil(spark.sparkContext.defaultParallelism / lanes)
        num_waves = max(
            math.ceil(num_queries * (max_dim or 0) / (blocks * BLOCK_VALUES)), 1
        )
        wave_id = pmod(xxhash64("vec_id", lit("wave")), lit(num_waves))
        wave_results = (
            _search_wave(index, queries.filter(wave_id == i), blocks, lanes, k, hashing)
            for i in range(num_waves)
        )
        return reduce(DataFrame.union, map(stage, wave_results))


def _search_wave(
    index: DataFrame,
    queries: DataFrame,
    blocks: int,
    lanes: int,
    k: int,
    hashing: LSHConfig,
) -> DataFrame:
    """Search one wave of queries, with one task per (query block, shard group) pair."""

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n - 1)))

    block_id = pmod(xxhash64("vec_id", lit("block")), lit(blocks)).alias("block")
    query_blocks = queries.groupBy(block_id).agg(
        collect_list(struct("vec_id", "embedding")).alias("queries")
    )
    replicated_index = index.withColumn("lane", col("shard") % lanes).withColumn(
        "block", explode_range(blocks)
    )
    # Query block rows have a null `shard`, so they sort before the shards in their partition.
    task_inputs = query_blocks.withColumn("lane", explode_range(lanes)).unionByName(
        replicated_index, allowMissingColumns=True
    )
    task_inputs = task_inputs.repartitionById(
        blocks * lanes, (col("block") * lanes + col("lane")).cast("int")
    )
    candidates = task_inputs.sortWithinPartitions("shard").mapInArrow(
        lambda batches: _search_shard_group(batches, k, hashing), _RESULT_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard_group(
    batches: Iterator[pa.RecordBatch], k: int, hashing: LSHConfig
) -> Iterator[pa.RecordBatch]:
    """Search one partition, which holds a query block (omitted if empty) followed by the shards of one group."""
    query_batches = []
    for row in (row for batch in batches for row in batch.to_struct_array()):
        if row["queries"].is_valid:
            for offset in range(0, len(row["queries"]), _QUERY_BATCH_SIZE):
                ids, queries = (
                    row["queries"].values.slice(offset, _QUERY_BATCH_SIZE).flatten()
                )
                query_batches.append(
                    (ids.to_numpy(), queries, TopKAccumulator(len(ids), k))
                )
        elif query_batches:
            orders = np.frombuffer(row["orders"].as_buffer(), np.uint16).reshape(
                hashing.lines, -1
            )
            fences = np.frombuffer(row["fences"].as_py()).reshape(hashing.lines, -1)
            vectors = to_padded_matrix(row["vectors"].values)
            shard = Shard(
                row["vec_ids"].values.to_numpy(), vectors, orders, fences, hashing
            )
            dim = vectors.shape[1]
            for ids, queries, top_k in query_batches:
                shard.search(ids, to_padded_matrix(queries, dim)[:, :dim], top_k)
    for ids, _, top_k in query_batches:
        yield pa.record_batch(
            {"query_id": ids[top_k.query], "vec_id": top_k.vec_id, "score": top_k.score}
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. Floats are not widened, which halves storage and shuffle size."""
    embedding = col("embedding")
    if dict(vectors.select("embedding").dtypes)["embedding"] != "array<float>":
        embedding = embedding.cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(embedding).alias("embedding")
    )
