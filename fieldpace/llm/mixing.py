"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

A source with a sampling rate of 1.3 contributes each document once, and a second time with probability
0.3. Independent sampling would miss the target by many documents. Instead, pairs of documents with fractional
copy counts exchange expected words until one count is an integer. This preserves every inclusion probability and
the total. Each node of a tree rounds a bounded set and passes its one remaining fractional document to the next level.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fieldpace.llm.text import (
    DOCUMENT_KEY,
    document_key,
    to_keyed_rows,
    text_or_empty,
    split_words,
)
from fieldpace.operators.groups import broadcast_if_small, skew_safe_join
from fieldpace.operators.ranking import with_global_row_number
from fieldpace.storage import Scratch, stage

FAN_IN = 4_096
# `origin` wraps the source in a struct to make joins on it null-safe.
_SAMPLING_KEY = [*DOCUMENT_KEY, "origin"]


def assign_cyclic_weights(documents: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to the sources in code point order, nulls last."""
    sources = with_global_row_number(
        documents.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return `doc_id`, `size` in words, `source_size`, the source's `target`, `taken`, `source` and `copies` per row.

    `budget` times the total word count is allocated to sources by `weights` (`source`, `weight`). Each target is capped
    at `max_copies` times the source's size, and the excess is redistributed. A source's sampled word count differs from
    its target by less than one document. The result depends on the rows and `seed`, not on row order or partitioning.

    Only `doc_id`, `text` and `source` are read. Null is a valid source; a source without a weight is not sampled.
    A null or empty text has size 0 and is sampled like any other; long texts are counted in full. Null ids are
    preserved. Duplicate rows all count and are sampled together as one document. Documents of equal size are paired
    in hash order. Empty input produces empty output.
    """
    row_sizes, copy_counts = _sample_copy_counts(
        documents, weights, budget, max_copies, seed, fan_in
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = row_sizes.join(broadcast_if_small(copy_counts), _SAMPLING_KEY)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "origin.source",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Build the mix described by `plan_mix`, repeating each row `copies` times with all columns and its original id."""
    _, copy_counts = _sample_copy_counts(
        documents, weights, budget, max_copies, seed, fan_in
    )
    rows = to_keyed_rows(documents).withColumn("origin", struct("row.source"))
    sampled_rows = rows.join(
        broadcast_if_small(copy_counts).filter(col("copies") > 0), _SAMPLING_KEY
    )
    return sampled_rows.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def with_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add a `target` word count to each source, based on its `source_size` and `weight`.

    Uses water-filling: words per unit of weight increase until no more sources hit their cap, one aggregation per step.
    """
    weight = col("weight")
    cap = max_copies * col("source_size")
    level = 0.0
    while True:
        is_within_cap = weight * level <= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_within_cap, 0).otherwise(cap)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(is_within_cap, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(weight * level, cap.cast("double"))
            )
        level = next_level


def _sample_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of each row, and the `copies`, `source_size` and `target` of each distinct document."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    source_key = struct("source").alias("origin")
    word_count = F.size(split_words(text_or_empty())).cast("long")
    row_sizes = stage(
        documents.select(
            "doc_id", *document_key(), source_key, word_count.alias("size")
        )
    )
    with Scratch(documents.sparkSession) as scratch:
        source_totals = row_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("source_rows")
        )
        source_weights = weights.groupBy(source_key).agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = scratch.stage(
            source_totals.join(source_weights, "origin", "left").fillna({"weight": 0.0})
        )
        (max_source_rows,) = sources.agg(F.max("source_rows")).first()

        distinct_documents = row_sizes.groupBy(*_SAMPLING_KEY).agg(
            F.sum("size").alias("words")
        )
        expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
        pending = skew_safe_join(
            distinct_documents,
            with_source_targets(sources, budget, max_copies),
            ["origin"],
            DOCUMENT_KEY,
        ).select(
            *_SAMPLING_KEY,
            "source_size",
            "target",
            "words",
            expected_copies.alias("copies"),
            xxhash64(lit(seed), *_SAMPLING_KEY).alias("lot"),
            col("source_rows").alias("nodes"),
        )
        finalized, max_nodes = [], max_source_rows or 1
        is_integer = col("copies") == floor("copies")
        while not finalized or max_nodes > 1:
            max_nodes = math.ceil(max_nodes / fan_in)
            tree_level = pending.withColumns(
                {"nodes": ceil(col("nodes") / fan_in), "lot": xxhash64("lot")}
            )
            tree_level = tree_level.withColumn("node", pmod("lot", "nodes"))
            rounded = scratch.stage(
                tree_level.groupBy("origin", "node").applyInArrow(
                    _round_node, tree_level.schema
                )
            )
            finalized.append(rounded.filter(is_integer))
            pending = rounded.filter(~is_integer)
        copy_counts = reduce(DataFrame.unionByName, finalized)
        return row_sizes, stage(
            copy_counts.select(
                *_SAMPLING_KEY, "source_size", "target", col("copies").cast("int")
            )
        )


def _round_node(node: pa.Table) -> pa.Table:
    """Round a node's `copies`, longest document first, so the leftover document and final error tend to be small."""
    node = node.sort_by([("words", "descending"), ("lot", "ascending")])
    rng = np.random.default_rng(node["lot"][0].as_py() % 2**64)
    is_root = node["nodes"][0].as_py() == 1
    copies = pivotal_round(
        node["copies"].to_numpy(), node["words"].to_numpy(), rng, is_root
    )
    copies_index = node.schema.get_field_index("copies")
    return node.set_column(
        copies_index, node.schema.field(copies_index), pa.array(copies)
    )


def pivotal_round(
    expected: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, finish: bool
) -> np.ndarray:
    """Round all but at most one value, preserving their expectations and their sum weighted by `sizes`.

    If `finish` is true, the remaining fractional value is also rounded, using an independent draw.
    """
    rounded = np.floor(expected)
    pivot, pivot_size, pivot_mass = None, 0, 0.0
    for i, (probability, size, draw) in enumerate(
        zip(expected - rounded, sizes.tolist(), rng.random(len(sizes)))
    ):
        if not probability or not size:
            rounded[i] += draw < probability
        elif pivot is None:
            pivot = i
            pivot_size = size
            pivot_mass = probability * size
        else:
            total_mass = pivot_mass + probability * size
            min_mass = max(0.0, total_mass - size)
            max_mass = min(pivot_size, total_mass)
            pair = [(pivot, pivot_size), (i, size)]
            (winner, winner_size), loser = (
                pair
                if draw * (max_mass - min_mass) < pivot_mass - min_mass
                else pair[::-1]
            )
            if total_mass >= winner_size:
                rounded[winner] += 1
                (pivot, pivot_size), pivot_mass = loser, total_mass - winner_size
            else:
                pivot = winner
                pivot_size = winner_size
                pivot_mass = total_mass
    if pivot is not None:
        probability = min(pivot_mass / pivot_size, 1.0)
        rounded[pivot] += rng.random() < probability if finish else probability
    return rounded
