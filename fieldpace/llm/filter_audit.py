"""Audit how document filters interact: what each removes in every ordering, and what no other filter would catch.

Texts are scanned once, by `byte_transducer`, and never shuffled. The audit depends only on the set of filters that
each document fails, so the corpus is aggregated to a few counts per part before any ordering is evaluated.
"""

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    instr,
    least,
    lit,
    sequence,
    sha2,
    split,
    substr,
    unhex,
    when,
)

from fieldpace.llm.byte_transducer import COUNT_COLUMNS, with_byte_counts
from fieldpace.llm.text import document_key, text_or_empty
from fieldpace.storage import stage

# Each filter's failure condition, as a SQL predicate over a document's byte counts and `is_copy`.
FILTERS = {
    "A": "words < 50",
    "B": "100 * distinct_words < 65 * words",
    "C": "100 * capitals > 5 * code_points",
    "D": "symbols > 0",
    "E": "is_copy",
}
# Seven filters have 5,040 permutations.
MAX_FILTERS = 7


def audit_filters(
    documents_df: DataFrame,
    labels_df: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    part: str = "source",
) -> DataFrame:
    """Return document counts for each `part`, `filter_order` and `step`, including rows with zero counts.

    - `kept`: remaining after this step
    - `removed`: dropped by this step; of these, `good_lost` have the label `quality` 1 and `toxic_lost` have `toxic` 1
    - `redundant`: fail this step's filter, but were removed earlier
    - `unique_fails`: fail this filter and no other
    - `shapley`: this filter's `removed` summed over all orderings, i.e. its Shapley value times the number of orderings

    Texts are read in full, and a null text or part is treated as empty. Among identical texts across the whole table,
    all rows except those with the lowest `doc_id` are duplicates; null IDs sort last. Repeated rows are each counted
    and aren't duplicates of one another. A document has a label if any row of `labels_df` assigns it. Other columns
    are ignored, and empty input produces empty output.
    """
    results_df = evaluate_filters(documents_df, filters, part)
    label_flags = (
        bool_or(col(label).cast("int") == 1).alias(label)
        for label in ("quality", "toxic")
    )
    labelled_df = results_df.join(
        labels_df.groupBy("doc_id").agg(*label_flags), "doc_id", "left"
    )
    totals = {
        "documents": count("*"),
        "good": count_if("quality"),
        "toxic": count_if("toxic"),
    }
    failure_counts_df = labelled_df.groupBy("part", "failed").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return _audit_permutations(failure_counts_df, "".join(filters))


def evaluate_filters(
    documents_df: DataFrame, filters: Mapping[str, str] = FILTERS, part: str = "source"
) -> DataFrame:
    """Return each row's `doc_id`, `part`, byte counts, `is_copy`, and the IDs of the filters that it `failed`.

    Texts are compared by SHA-256 digest. A condition that evaluates to null doesn't count as a failure.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(
        len(filter_id) != 1 for filter_id in filters
    ):
        raise ValueError(f"Name each of 1 to {MAX_FILTERS} filters with one character.")
    part_col = coalesce(col(part).cast("string"), lit("")).alias("part")
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    counts_df = stage(
        with_byte_counts(documents_df, "doc_id", document_key()[0], part_col, digest)
    )
    # Include the original's ID in the join key so that a large group of duplicates doesn't become a hot key.
    originals_df = counts_df.groupBy("digest").agg(
        F.min("doc_key").alias("doc_key"), lit(False).alias("is_copy")
    )
    flagged_df = counts_df.join(originals_df, ["digest", "doc_key"], "left").fillna(
        {"is_copy": True}
    )
    failed = concat_ws(
        "",
        *(when(expr(condition), filter_id) for filter_id, condition in filters.items()),
    )
    return flagged_df.select(
        "doc_id", "part", *COUNT_COLUMNS, "is_copy", failed.alias("failed")
    )


def _audit_permutations(failure_counts_df: DataFrame, filter_ids: str) -> DataFrame:
    """Audit every ordering from the `documents`, `good` and `toxic` counts per `part` and set of `failed` filters."""
    order = col("filter_order")
    step = col("step")
    failed = col("failed")
    orders = split(lit("\0".join(map("".join, permutations(filter_ids)))), "\0")
    failing_steps = (
        when(failed.contains(filter_id), instr(order, filter_id))
        for filter_id in filter_ids
    )
    steps_df = (
        failure_counts_df.repartition("part")
        .withColumn("filter_order", explode(orders))
        .withColumn("removed_at", least(lit(len(filter_ids) + 1), *failing_steps))
        .withColumn("step", explode(sequence(lit(1), lit(len(filter_ids)))))
    )
    step_filter = substr(order, step, lit(1))
    removed_at = col("removed_at")

    def sum_if(name: str, condition: Column, count_col: str = "documents") -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)

    audit_df = steps_df.groupBy("part", "filter_order", "step").agg(
        sum_if("kept", removed_at > step),
        sum_if("removed", removed_at == step),
        sum_if("redundant", failed.contains(step_filter) & (removed_at < step)),
        sum_if("unique_fails", failed == step_filter),
        sum_if("good_lost", removed_at == step, "good"),
        sum_if("toxic_lost", removed_at == step, "toxic"),
    )
    return audit_df.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", step_filter))
    )
