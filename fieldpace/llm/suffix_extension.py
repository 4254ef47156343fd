"""Extend suffixes that share a 32-byte prefix into long matches.

A suffix's context is the text covered by all of its windows. Contexts are sorted by the bytes to the right and to the
left of their anchors, and the longest common prefix (LCP) lengths in the two orders identify equal windows. All
comparisons use raw bytes, so the result is exact.

Results are `WINDOW_RUN_SCHEMA` rows with additive weights: a window is a duplicate if its total is positive. A matched
suffix adds +1 to all its windows. A window that proves unique is retracted with -1, and gets +1 again if a duplicate
arrives later. Results are therefore append-only, and copies of a passage are counted without being collected together.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from fieldpace.llm.arrays import find_true_runs
from fieldpace.llm.suffix_sampling import PREFIX_BYTES
from fieldpace.llm.text import DOCUMENT_KEY, index_range
from fieldpace.operators.groups import skew_safe_join
from fieldpace.storage import Scratch

# Contexts sorted per task. A prefix with more is treated as a hot key and resolved per window in a shuffle.
GROUP_CONTEXTS = 20_000
CONTEXT_SCHEMA = "context binary, lead int, copies long, doc_key long, text_key long, start int, anchor long"
WINDOW_RUN_SCHEMA = "doc_key long, text_key long, start int, windows int, weight int"
_POSITION_KEY = [*DOCUMENT_KEY, "start"]


def extract_contexts(matches: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Return the distinct contexts of the documents' matched `suffixes` as `CONTEXT_SCHEMA` rows.

    The position columns are only meaningful when `copies` is 1.
    """
    suffixes = texts.join(matches, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "text", inline("suffixes")
    )
    context = substring("text", col("start") + 1, col("windows") + length - 1).alias(
        "context"
    )
    grouped = suffixes.filter(col("lead").isNotNull()).groupBy(context, "lead")
    contexts = grouped.agg(
        count("*").alias("copies"), *(F.min(name).alias(name) for name in _POSITION_KEY)
    )
    return contexts.withColumn(
        "anchor", xxhash64(substring("context", col("lead") + 1, PREFIX_BYTES))
    )


def resolve_matches(
    matches: DataFrame,
    new_contexts: DataFrame,
    existing_contexts: DataFrame,
    length: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the `WINDOW_RUN_SCHEMA` rows to append for new `matches`, whose contexts are `new_contexts`.

    Only the `existing_contexts` that share an anchor with a new context are compared.
    """
    contexts = new_contexts.withColumn("fresh", lit(True)).unionByName(
        existing_contexts.withColumn("fresh", lit(False))
    )
    anchors = contexts.groupBy("anchor").agg(
        count("*").alias("rivals"), bool_or("fresh").alias("touched")
    )
    anchors = scratch.stage(anchors.filter("touched").drop("touched"))
    n_groups = (
        math.ceil((anchors.agg(F.sum("rivals")).first()[0] or 0) / GROUP_CONTEXTS) + 1
    )
    contexts = skew_safe_join(contexts, anchors, ["anchor"], ["context"])

    is_hot_key = col("rivals") > GROUP_CONTEXTS
    small_groups = contexts.filter(~is_hot_key).withColumn(
        "group", pmod("anchor", lit(n_groups))
    )
    corrections = small_groups.groupBy("group").applyInArrow(
        lambda group: _resolve_by_sorting(group, length), WINDOW_RUN_SCHEMA
    )
    candidate_runs = matches.select(*DOCUMENT_KEY, inline("suffixes")).select(
        *_POSITION_KEY, "windows", lit(1).alias("weight")
    )
    return candidate_runs.union(corrections).union(
        _resolve_by_counting(contexts.filter(is_hot_key), length)
    )


def _resolve_by_counting(contexts: DataFrame, length: int) -> DataFrame:
    windows = contexts.withColumn(
        "shift", explode(index_range(F.length("context") - length + 1))
    )
    windows = windows.withColumn("start", col("start") + col("shift"))
    is_existing = ~col("fresh")
    occurrence_counts = windows.groupBy(
        substring("context", col("shift") + 1, length)
    ).agg(
        F.sum(when(is_existing, col("copies")).otherwise(0)).alias("before"),
        F.sum("copies").alias("now"),
        *(
            coalesce(F.min(when(is_existing, col(name))), F.min(name)).alias(name)
            for name in _POSITION_KEY
        ),
    )
    changed = occurrence_counts.filter((col("before") == 1) != (col("now") == 1))
    return changed.select(
        *_POSITION_KEY, lit(1), when(col("now") == 1, -1).otherwise(1)
    )


def _resolve_by_sorting(group: pa.Table, length: int) -> pa.Table:
    """Return runs of new windows that are unique (weight -1) and existing ones that just became duplicates (+1)."""
    contexts = group["context"].to_pylist()
    anchor_offsets = group["lead"].to_numpy()
    is_new = group["fresh"].to_numpy()
    window_counts = np.array([len(context) - length + 1 for context in contexts])
    classify_right = _build_prefix_classifier(
        [context[offset:] for context, offset in zip(contexts, anchor_offsets)], length
    )
    classify_left = _build_prefix_classifier(
        [context[:offset][::-1] for context, offset in zip(contexts, anchor_offsets)],
        length,
    )
    # The last column is a false sentinel that stops runs from crossing rows when the mask is flattened.
    changed = np.zeros((len(contexts), window_counts.max() + 1), bool)
    for left_length in range(anchor_offsets.max() + 1):
        rows = np.flatnonzero(
            (left_length <= anchor_offsets)
            & (anchor_offsets - left_length < window_counts)
        )
        window_keys = (
            classify_left(left_length)[rows] * len(contexts)
            + classify_right(length - left_length)[rows]
        )
        _, class_ids, class_sizes = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        is_unique = class_sizes[class_ids] == 1
        was_unique = (
            np.bincount(class_ids[~is_new[rows]], minlength=len(class_sizes))[class_ids]
            == 1
        )
        changed_rows = rows[np.where(is_new[rows], is_unique, was_unique & ~is_unique)]
        changed[changed_rows, anchor_offsets[changed_rows] - left_length] = True
    changed[group["copies"].to_numpy() > 1] = False

    run_starts, run_ends = find_true_runs(changed.ravel())
    rows, window_offsets = np.divmod(run_starts, changed.shape[1])
    starts = group["start"].to_numpy()[rows] + window_offsets
    weights = np.where(is_new[rows], -1, 1)
    runs = {"start": starts, "windows": run_ends - run_starts, "weight": weights}
    keys = {name: group[name].take(rows) for name in DOCUMENT_KEY}
    return pa.table(
        keys | {name: values.astype(np.int32) for name, values in runs.items()}
    )


def _build_prefix_classifier(
    strings: list[bytes], width: int
) -> Callable[[int], np.ndarray]:
    """Return a function mapping a prefix length to a class id per string. Strings with equal prefixes share an id."""
    padded = np.array(strings, f"S{width}")
    order = np.argsort(padded)
    sorted_bytes = padded[order].view(np.uint8).reshape(-1, width)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    lcp = np.append(
        width, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    )
    ranks = np.argsort(order)
    return lambda prefix_length: np.cumsum(lcp < prefix_length)[ranks]
