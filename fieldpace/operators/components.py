"""Connected components of linked files, using iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from fieldpace.schemas import FILE_KEY
from fieldpace.storage import stage

LINKS_PER_TASK = 100_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each file in `edges` (`publisher_id`, `path`, `other`) with `least`, the minimum path in its component.

    Each task contracts a bounded partition of the edges. Files that span partitions connect their local
    components, forming the edges of the next, smaller level. Edges are range-partitioned by a per-level
    hash of their endpoints. This co-locates a fixed fraction of adjacent edges, so even a long chain
    needs only logarithmically many levels, and it spreads a high-degree vertex over many tasks.
    """
    edges = stage(edges.select(*FILE_KEY, "other"))
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    endpoint_hashes = [xxhash64(lit(level), endpoint) for endpoint in ("path", "other")]
    partitioned = edges.repartitionByRange(
        num_partitions,
        "publisher_id",
        least(*endpoint_hashes),
        greatest(*endpoint_hashes),
    )
    contracted = stage(
        partitioned.mapInArrow(
            _contract_edges, "publisher_id bigint, path string, least string"
        )
    )
    if num_partitions == 1:
        return contracted

    # A file has at most one row per edge partition here, so this window is small.
    contracted = contracted.withColumn(
        "parent", F.min("least").over(Window.partitionBy(*FILE_KEY))
    )
    cross_edges = (
        contracted.filter(col("least") != col("parent"))
        .select("publisher_id", "least", "parent")
        .distinct()
    )
    parent_components = find_connected_components(
        cross_edges.toDF(*FILE_KEY, "other"), links_per_task, level + 1
    ).withColumnRenamed("path", "parent")
    resolved = (
        contracted.select(*FILE_KEY, "parent")
        .distinct()
        .join(parent_components, ["publisher_id", "parent"], "left")
    )
    return stage(resolved.select(*FILE_KEY, coalesce("least", "parent").alias("least")))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find on one partition of edges, with files encoded as integer IDs in sorted order."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    files = pa.concat_tables(
        [
            edges.select(["publisher_id", endpoint]).rename_columns(FILE_KEY)
            for endpoint in ("path", "other")
        ]
    )
    publisher_ranks, path_ranks = (
        pc.rank(column, tiebreaker="dense").to_numpy() for column in files.columns
    )
    _, first_indices, vertex_ids = np.unique(
        publisher_ranks << 32 | path_ranks, return_index=True, return_inverse=True
    )
    roots = np.arange(len(first_indices))
    endpoints = vertex_ids.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield from files.take(first_indices).append_column(
        "least", files["path"].take(first_indices[roots])
    ).to_batches()
