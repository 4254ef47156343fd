"""Union-find on DataFrames: attach each tree to its smallest neighbour, then compress paths by pointer jumping.

Nodes can be of any orderable type. An `item`-to-`root` mapping omits nodes that are their own root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from fieldpace.operators.groups import skew_safe_join
from fieldpace.storage import Scratch


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `item` to `root`, the smallest node in its component, given `edges` between `item` and `other`.

    Every two iterations at least halve the number of trees that still have an edge. The edges of a high-degree
    node are only grouped in a `min` aggregation, which avoids skew.
    """
    endpoints = [
        greatest("item", "other").alias("item"),
        least("item", "other").alias("other"),
    ]
    not_self_loop = col("item") != col("other")
    edges = scratch.stage(edges.filter(not_self_loop).select(*endpoints))
    roots = None
    while roots is None or not edges.isEmpty():
        new_roots = find_roots(
            edges.groupBy("item").agg(F.min("other").alias("root")), scratch
        )
        roots = (
            new_roots
            if roots is None
            else scratch.stage(
                with_root(roots, new_roots, "root", "root").union(new_roots)
            )
        )
        contracted = with_root(
            with_root(edges, new_roots, "item", "item"), new_roots, "other", "other"
        )
        edges = scratch.stage(contracted.filter(not_self_loop).select(*endpoints))
    return roots


def find_roots(forest: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each parent pointer, `root`, to its tree's root. Each iteration halves the paths, which must be acyclic."""
    forest = scratch.stage(forest.select("item", "root"))
    while True:
        with_grandparents = with_root(forest, forest, "root", "further")
        if with_grandparents.filter(col("further") != col("root")).isEmpty():
            return forest
        forest = scratch.stage(
            with_grandparents.select("item", col("further").alias("root"))
        )


def with_root(
    df: DataFrame, roots: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the root of the node in `input_col`."""
    joined = skew_safe_join(
        df,
        roots.select("item", "root").toDF(input_col, "_root"),
        [input_col],
        df.columns,
        "left",
    )
    return (
        joined.select(*df.columns, "_root")
        .withColumn(output_col, coalesce("_root", input_col))
        .drop("_root")
    )
