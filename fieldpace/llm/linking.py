"""Cluster similar texts from MinHash buckets, without losing links or enumerating all pairs in a bucket.

Two items that share a bucket end up in the same cluster whenever their shingle sets meet the similarity threshold.

1. Star clustering. Each item is verified against one pivot, the central item it shares the most buckets with. This
   links a cluster of near-duplicates of any size with one comparison per member.
2. Hub pruning. Buckets that still span several clusters are grouped by a hub item, and each member is reduced to its
   set difference from the hub. Shingles absent from the hub group's other clusters can't contribute to a new link,
   which prunes members such as filled-in copies of one template, again in linear time.
3. Borderline pairs. Only the remaining members are compared with the rest of their hub group, in slices of bounded
   size, using bitmaps that give a lower bound on their distance. Only this step has pairwise cost: borderline
   members times the members of their hub group. The surviving candidates are verified, closest first.

All steps use the DataFrame API only.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldpace.llm.text import index_range
from fieldpace.llm.union_find import find_connected_components, find_roots, with_root
from fieldpace.operators.groups import (
    broadcast_if_small,
    first_per_group,
    is_small,
    skew_safe_join,
)
from fieldpace.sources.tables import ensure_min_partitions
from fieldpace.storage import Scratch

SLICE_MEMBERS = 1_024
_BITMAP_COLUMNS = [f"bits_{i}" for i in range(32)]
_PAIR_KEY = ["item", "other"]
# Texts take many times their stored size in memory, so above this size the pairs are broadcast instead of the texts.
_TINY_TABLE_BYTES = 1 << 20


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats two items as similar if the Jaccard similarity of their shingle sets is at least `percent`.

    `texts_of` returns `item` and `text` for a table of distinct items. `shingles` returns a text's set as an array.
    `screen` is an optional prefilter that discards (`item`, `other`) pairs before their texts are read.
    """

    percent: int
    texts_of: Callable[[DataFrame], DataFrame]
    shingles: Callable[[Column], Column]
    screen: Callable[[DataFrame], DataFrame] | None = None

    def reached(self, shared: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their intersection size `shared` and summed `total_size`.

        `shared` is referenced only once, because Spark re-evaluates it for every reference in a join condition.
        """
        return (100 + self.percent) * shared.cast(
            "long"
        ) >= self.percent * total_size.cast("long")


def cluster_similar_items(
    bands: DataFrame, similarity: JaccardSimilarity, scratch: Scratch
) -> DataFrame:
    """Return `item` and `root` (see `union_find`) from staged `bands` rows of `item` (long), `copies` and `bucket`."""
    shared_buckets = scratch.stage(
        bands.groupBy("bucket").count().filter(col("count") > 1)
    )
    # Items in larger buckets are more central to their cluster, so they rank first. Ties are broken by copy count,
    # since the most duplicated item is most likely the original that the others were derived from.
    total_bucket_size = F.sum("count").over(Window.partitionBy("item"))
    rank = struct(
        (-total_bucket_size).alias("emptiness"),
        (-col("copies")).alias("rarity"),
        "item",
    )
    members = skew_safe_join(bands, shared_buckets, ["bucket"], ["item"])
    members = scratch.stage(members.select("item", "bucket", rank.alias("rank")))
    item_pivots = scratch.stage(_choose_pivots(members, scratch))
    verifier = _PairVerifier(
        similarity,
        scratch.stage(similarity.texts_of(item_pivots.select("item"))),
        scratch,
    )

    pivot_comparisons = verifier.compare(
        verifier.screen(item_pivots.filter(col("other").isNotNull()))
    )
    roots = find_roots(
        pivot_comparisons.filter("similar").withColumnRenamed("other", "root"), scratch
    )

    members_with_leader = members.select("item", "bucket").join(
        broadcast_if_small(item_pivots.select("item", "leader")), "item"
    )
    bucket_aggs = [
        F.min("item").alias("item"),
        F.max("item").alias("other"),
        count("*").alias("count"),
    ]
    spans_clusters = (F.min("side") != F.max("side")).alias("mixed")
    buckets = (
        with_root(members_with_leader, roots, "item", "side")
        .groupBy("bucket")
        .agg(F.min("leader").alias("hub"), spans_clusters, *bucket_aggs)
    )
    buckets = scratch.stage(buckets.filter("mixed").withColumn("hub", col("hub.item")))
    hubs = buckets.filter(col("count") > 2).select("bucket", col("hub").alias("other"))
    hub_pairs = scratch.stage(
        skew_safe_join(members, hubs, ["bucket"], ["item"])
        .select(*_PAIR_KEY)
        .distinct()
    )
    new_comparisons = verifier.compare(
        scratch.stage(_anti_join(hub_pairs, pivot_comparisons, _PAIR_KEY))
    )
    hub_comparisons = pivot_comparisons.join(
        broadcast_if_small(hub_pairs), _PAIR_KEY, "left_semi"
    ).unionByName(new_comparisons)

    checked_pairs = item_pivots.select(
        least(*_PAIR_KEY).alias("item"), greatest(*_PAIR_KEY).alias("other")
    )
    bucket_pairs = _anti_join(
        buckets.filter(col("count") == 2).select(*_PAIR_KEY), checked_pairs, _PAIR_KEY
    ).withColumn("gap", lit(0))
    candidate_pairs = scratch.stage(
        _find_borderline_pairs(hub_comparisons, roots, similarity, scratch).unionByName(
            bucket_pairs
        )
    )
    edges = roots.toDF(*_PAIR_KEY).union(
        new_comparisons.filter("similar").select(*_PAIR_KEY)
    )
    return find_connected_components(
        edges.union(verifier.join_sides(candidate_pairs, roots)), scratch
    )


def _choose_pivots(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each item's most frequent pivot besides itself as `other` (null if none), and its top-ranked as `leader`.

    A pivot always ranks before the items assigned to it, so the assignments form a forest.
    """
    pivots = scratch.stage(members.groupBy("bucket").agg(F.min("rank").alias("pivot")))
    members_with_pivot = skew_safe_join(
        members.select("item", "bucket"), pivots, ["bucket"], ["item"]
    )
    pivot_counts = (
        members_with_pivot.repartition("item").groupBy("item", "pivot").count()
    )
    sort_key = when(
        col("pivot.item") != col("item"),
        struct((-col("count")).alias("votes"), "pivot"),
    )
    return pivot_counts.groupBy("item").agg(
        F.min(sort_key)["pivot"]["item"].alias("other"), F.min("pivot").alias("leader")
    )


def _find_borderline_pairs(
    hub_comparisons: DataFrame,
    roots: DataFrame,
    similarity: JaccardSimilarity,
    scratch: Scratch,
) -> DataFrame:
    """Return candidate new links within each hub group as `item`, `other` and `gap`, a lower bound on their distance."""
    member_key = ["hub", "item"]
    hub_comparisons = hub_comparisons.withColumnRenamed("other", "hub")
    member_clusters = with_root(
        with_root(
            hub_comparisons.select(*member_key, "similar"), roots, "item", "side"
        ),
        roots,
        "hub",
        "inside",
    )
    cluster_id = when(col("similar"), col("inside")).otherwise(col("side"))
    member_clusters = scratch.stage(
        member_clusters.select(
            *member_key,
            cluster_id.alias("side"),
            (cluster_id != col("inside")).alias("outside"),
        )
    )
    hub_comparisons = hub_comparisons.join(
        broadcast_if_small(member_clusters), member_key
    )

    # `reach` is an upper bound on the shingles a member can share with a member of another cluster (`side`).
    extra_shingles = hub_comparisons.select(
        *member_key, "side", explode("extra").alias("shingle")
    )
    cross_cluster_shingles = (
        extra_shingles.groupBy("shingle")
        .agg((F.min("side") != F.max("side")).alias("crosses"))
        .filter("crosses")
    )
    cross_cluster_counts = (
        skew_safe_join(
            extra_shingles.drop("side"),
            scratch.stage(cross_cluster_shingles),
            ["shingle"],
            ["item"],
        )
        .groupBy(*member_key)
        .count()
    )
    max_overlap = col("shared") + coalesce("count", lit(0))
    candidates = hub_comparisons.join(
        broadcast_if_small(scratch.stage(cross_cluster_counts)), member_key, "left"
    ).withColumn("reach", max_overlap)
    candidates = candidates.filter(
        similarity.reached(col("reach"), col("size") + col("reach"))
    )

    # Each shingle in which a member differs from the hub flips one bit. The Hamming distance between two bitmaps
    # is then a lower bound on the number of shingles in which the members differ.
    differences = candidates.withColumn(
        "change", explode_outer(concat("extra", "missing"))
    )
    differences = differences.withColumns(
        {
            "word": pmod(shiftright("change", 6), lit(len(_BITMAP_COLUMNS))),
            "bit": expr("shiftleft(1L, int(change & 63))"),
        }
    )
    bitmap_words = (
        when(col("word") == i, col("bit")).otherwise(0)
        for i in range(len(_BITMAP_COLUMNS))
    )
    bitmap = [
        bit_xor(word).alias(name) for word, name in zip(bitmap_words, _BITMAP_COLUMNS)
    ]
    candidates = scratch.stage(
        differences.groupBy(*member_key, "side", "outside", "size", "reach").agg(
            *bitmap
        )
    )

    num_slices = ceil(count("*") / SLICE_MEMBERS).cast("int").alias("slices")
    hub_stats = scratch.stage(
        candidates.groupBy("hub").agg(num_slices, F.min("size").alias("least_size"))
    )
    # Bitmap words are never null. Marking them non-nullable avoids a null check per word for every pair.
    candidates = candidates.withColumns(
        {name: coalesce(name, lit(0)) for name in _BITMAP_COLUMNS}
    )
    candidates = skew_safe_join(candidates, hub_stats, ["hub"], ["item"])
    candidates = candidates.filter(
        similarity.reached(col("reach"), col("size") + col("least_size"))
    )
    probes = (
        candidates.filter("outside")
        .withColumn("slice", explode(index_range(col("slices"))))
        .alias("a")
    )
    salted_candidates = candidates.withColumn(
        "slice", pmod(F.hash("item"), "slices")
    ).alias("b")
    total_size = col("a.size") + col("b.size")
    hamming_distance = expr(
        " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _BITMAP_COLUMNS)
    )
    is_candidate_pair = (
        (col("a.side") != col("b.side"))
        & (~col("b.outside") | (col("a.item") < col("b.item")))
        & similarity.reached(least("a.reach", "b.reach"), total_size)
        & similarity.reached(total_size - hamming_distance, 2 * total_size)
    )
    pairs = probes.join(salted_candidates.hint("merge"), ["hub", "slice"]).filter(
        is_candidate_pair
    )
    return pairs.select(
        "a.item", col("b.item").alias("other"), hamming_distance.alias("gap")
    )


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies staged candidate pairs by comparing their full shingle sets."""

    similarity: JaccardSimilarity
    texts: DataFrame
    scratch: Scratch

    def screen(self, pairs: DataFrame) -> DataFrame:
        """Apply the optional prefilter to discard pairs before their texts are read."""
        prefilter = self.similarity.screen
        return pairs if prefilter is None else self.scratch.stage(prefilter(pairs))

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Return each pair's `similar` flag, item `size`, `shared` count, and `extra` and `missing` shingle hashes."""

        def hash_shingles(shingles: Column) -> Column:
            return transform(shingles, lambda shingle: xxhash64("other", shingle))

        differences = self._with_sets(pairs.select(*_PAIR_KEY)).select(
            *_PAIR_KEY,
            size("own").cast("long").alias("size"),
            array_except("own", "theirs").alias("extra"),
            array_except("theirs", "own").alias("missing"),
        )
        shared = col("size") - size("extra")
        is_similar = self.similarity.reached(
            shared, col("size") + shared + size("missing")
        )
        result_columns = {
            "shared": shared,
            "similar": is_similar,
            "extra": hash_shingles("extra"),
            "missing": hash_shingles("missing"),
        }
        return self.scratch.stage(differences.withColumns(result_columns))

    def join_sides(self, pairs: DataFrame, roots: DataFrame) -> DataFrame:
        """Return edges between roots. One match merges two clusters, so other pairs are read only if the closest fails."""
        pairs = with_root(
            with_root(pairs, roots, "item", "side"), roots, "other", "other_side"
        )
        root_pair = sort_array(array("side", "other_side")).alias("sides")
        ordered_pair = [
            least(*_PAIR_KEY).alias("item"),
            greatest(*_PAIR_KEY).alias("other"),
        ]
        pairs = (
            pairs.filter(col("side") != col("other_side"))
            .groupBy(*ordered_pair, root_pair)
            .agg(F.max("gap").alias("gap"))
        )
        pairs = self.screen(self.scratch.stage(pairs))
        closest_pairs = self._verdicts(
            first_per_group(pairs, ["sides"], ["gap", *_PAIR_KEY])
        )
        remaining_pairs = self._verdicts(
            _anti_join(
                _anti_join(pairs, closest_pairs.filter("similar"), ["sides"]),
                closest_pairs,
                _PAIR_KEY,
            )
        )
        return (
            closest_pairs.union(remaining_pairs)
            .filter("similar")
            .select(col("sides")[0], col("sides")[1])
        )

    def _verdicts(self, pairs: DataFrame) -> DataFrame:
        shingle_sets = self._with_sets(self.scratch.stage(pairs))
        shared = size(array_intersect("own", "theirs")).cast("long").alias("shared")
        overlap_counts = shingle_sets.select(
            *_PAIR_KEY, "sides", shared, (size("own") + size("theirs")).alias("sizes")
        )
        is_similar = self.similarity.reached(col("shared"), col("sizes"))
        return self.scratch.stage(overlap_counts.withColumn("similar", is_similar))

    def _with_sets(self, pairs: DataFrame) -> DataFrame:
        pair_texts = join_pair_attributes(pairs, self.texts)
        item_shingles, other_shingles = (
            self.similarity.shingles(col(name)) for name in ("text", "other_text")
        )
        return pair_texts.select(
            *pairs.columns, item_shingles.alias("own"), other_shingles.alias("theirs")
        )


def join_pair_attributes(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join staged pairs to a stored table on both `item` and `other`, prefixing the latter's columns with `other_`.

    If either input is small, at most the table rows referenced by the pairs are shuffled.
    """
    other_attributes = table.toDF(
        *("other" if name == "item" else f"other_{name}" for name in table.columns)
    )
    if is_small(table, _TINY_TABLE_BYTES) or not is_small(pairs):
        return skew_safe_join(
            ensure_min_partitions(pairs, _PAIR_KEY),
            other_attributes,
            ["other"],
            ["item"],
        ).join(broadcast_if_small(table), "item")
    item_attributes = table.join(broadcast(pairs.select("item")), "item", "left_semi")
    return (
        broadcast(pairs).join(other_attributes, "other").join(item_attributes, "item")
    )


def _anti_join(df: DataFrame, excluded: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(broadcast_if_small(excluded.select(*keys)), keys, "left_anti")
