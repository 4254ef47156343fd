"""Remove exact and near-duplicate lines across the corpus, using DataFrame functions only.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature of its character shingles, and lines
that share an LSH bucket are verified by exact Jaccard similarity and clustered by union-find (see `linking`).
"""

import math
import random
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    encode,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fieldpace.llm.linking import JaccardSimilarity, cluster_similar_items
from fieldpace.llm.text import (
    DOCUMENT_KEY,
    to_distinct_keyed_rows,
    index_range,
    let,
    unpack_rows_with_text,
)
from fieldpace.operators.groups import broadcast_if_small, first_per_group
from fieldpace.storage import Scratch, default_setting, stage

# Long enough that unrelated lines in the same language share almost no shingles.
SHINGLE_CHARS = 8
BAND_ROWS = 4
_NUM_BINS = 2 * BAND_ROWS
_WHITESPACE = " \t\n\x0b\x0c\r"
# Lines are sliced as fixed-width UTF-32 for constant-time access to the nth character.
_CHAR_BYTES = 4
# Log2 of the number of groups in Spark's fast aggregation hash map. A task has eight groups per line.
_FAST_HASH_MAP_CONFIG_KEY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_FINGERPRINT_COLUMNS = ["high", "low"]
_LINE_KEY = [*DOCUMENT_KEY, "line_no"]


def dedup_lines(
    documents: DataFrame, percent: int = 80, miss_rate: float = 0.002
) -> DataFrame:
    """Deduplicate lines and return `doc_id`, `n_lines`, `n_removed` and the remaining `text` for each document.

    Lines are split on line feeds, trimmed and compared in full. Two lines are linked if the Jaccard similarity of
    their 8-character shingles is at least `percent`; a shorter line is a single shingle. The first line of each
    connected component is kept, ordered by `doc_id` (nulls last) and then position, so duplicates within a document
    are removed too. The LSH false negative rate is about `miss_rate` for pairs at the threshold, up to three times
    that for lines of around 30 characters, and far lower for more similar pairs.

    Only `doc_id` and `text` are read. Blank lines are always kept and aren't counted. Null and empty texts are
    returned unchanged. Duplicate rows count as one document and produce one row. Empty input produces empty output.
    """
    cleaned = _remove_duplicate_lines(
        documents.select("doc_id", "text"), percent, miss_rate
    )
    return cleaned.select(
        "row.doc_id",
        "n_lines",
        (col("n_lines") - col("n_kept")).alias("n_removed"),
        "text",
    )


def clean_documents(
    documents: DataFrame, percent: int = 80, miss_rate: float = 0.002
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, keeping all columns and dropping documents that lose every line."""
    cleaned = _remove_duplicate_lines(documents, percent, miss_rate)
    return unpack_rows_with_text(
        cleaned.filter((col("n_kept") > 0) | (col("n_lines") == 0)), "text"
    )


def find_first_occurrences(
    texts: DataFrame, percent: int, miss_rate: float
) -> DataFrame:
    """Return `DOCUMENT_KEY` and the zero-based numbers of the lines that occur first in their cluster.

    `texts` must have one `text` per `DOCUMENT_KEY`, because clustering expects one text per line.
    """
    with Scratch(texts.sparkSession) as scratch:
        lines = texts.select(
            *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        lines = lines.filter(~_is_blank(col("line"))).withColumn(
            "line", _trim_line(col("line"))
        )
        lines = lines.withColumns(
            {name: xxhash64(lit(name), "line") for name in _FINGERPRINT_COLUMNS}
        )
        first = F.min(struct(*_LINE_KEY, "line")).alias("first")
        distinct_lines = lines.groupBy(*_FINGERPRINT_COLUMNS).agg(
            first, count("*").alias("copies")
        )
        signatures = _with_lsh_buckets(
            distinct_lines.select("*", "first.*"), compute_num_bands(percent, miss_rate)
        )
        with default_setting(texts.sparkSession, _FAST_HASH_MAP_CONFIG_KEY, 19):
            signatures = scratch.stage(
                signatures.withColumn("item", monotonically_increasing_id())
            )
        line_keys = signatures.select("item", *_LINE_KEY)

        def lookup_texts(items: DataFrame) -> DataFrame:
            requested_lines = line_keys.join(broadcast_if_small(items), "item").groupBy(
                *DOCUMENT_KEY
            )
            requested_lines = scratch.stage(
                requested_lines.agg(
                    collect_list(struct("item", "line_no")).alias("wanted")
                )
            )
            matched_texts = texts.join(
                broadcast_if_small(requested_lines), DOCUMENT_KEY
            ).withColumn("lines", split("text", "\n"))
            line = _trim_line(get("lines", col("line_no")))
            return matched_texts.select("lines", inline("wanted")).select(
                "item", line.alias("text")
            )

        bands = signatures.select("item", "copies", explode("buckets").alias("bucket"))
        roots = cluster_similar_items(
            bands, JaccardSimilarity(percent, lookup_texts, _shingle_set), scratch
        )
        cluster_members = scratch.stage(
            roots.union(roots.select("root", "root").distinct())
        )
        representatives = first_per_group(
            line_keys.join(broadcast_if_small(cluster_members), "item"),
            ["root"],
            _LINE_KEY,
        )
        first_occurrences = line_keys.join(
            broadcast_if_small(cluster_members), "item", "left_anti"
        ).unionByName(representatives.drop("root"))
        return stage(
            first_occurrences.groupBy(*DOCUMENT_KEY).agg(
                collect_list("line_no").alias("firsts")
            )
        )


def compute_num_bands(percent: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most `miss_rate` at the threshold."""
    return (
        1
        if percent == 100
        else math.ceil(
            math.log(miss_rate) / math.log1p(-((percent / 100) ** BAND_ROWS))
        )
    )


def _remove_duplicate_lines(
    documents: DataFrame, percent: int, miss_rate: float
) -> DataFrame:
    rows = to_distinct_keyed_rows(documents)
    first_occurrences = find_first_occurrences(
        rows.select(*DOCUMENT_KEY, "row.text"), percent, miss_rate
    )
    # Use a shuffle hash join, since a sort-merge join would sort all texts.
    rows = rows.join(first_occurrences.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    lines = col("lines")
    kept_indices = coalesce("firsts", array().cast("array<int>"))
    rows = rows.withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
    rows = rows.withColumn(
        "blanks", F.filter(index_range(size(lines)), lambda i: _is_blank(lines[i]))
    )
    n_lines = size(lines) - size("blanks")
    deduplicated_text = concat_ws(
        "\n", transform(sort_array(concat(kept_indices, "blanks")), lambda i: lines[i])
    )
    return rows.select(
        "row",
        n_lines.cast("long").alias("n_lines"),
        size(kept_indices).alias("n_kept"),
        when(size(kept_indices) < n_lines, deduplicated_text)
        .otherwise(col("row.text"))
        .alias("text"),
    )


def _with_lsh_buckets(lines: DataFrame, num_bands: int) -> DataFrame:
    """Return each line's key and LSH `buckets`. Lines are already partitioned by fingerprint, so no shingle is shuffled.

    As in one-permutation hashing, shingles are assigned to bins by hash, and each bin has a few MinHashes of its own.
    A shingle therefore costs an eighth of a full signature. Each hash function yields two bands, each built from the
    MinHashes of half the bins. The split varies by hash function, and a half with no shingles produces no bucket.

    Every shingle requires a bin lookup, so the grouping key must be narrow. The line key is carried in an extra bin.
    """
    metadata_columns = [*_LINE_KEY, "copies"]
    is_shingle = col("start") > 0
    encoded = lines.withColumn("coded", encode("line", "UTF-32"))
    starts = encoded.withColumn(
        "start", explode(_shingle_starts(col("coded"), first=1 - _CHAR_BYTES))
    )
    hashes = starts.withColumn("hash", _shingle_hash(col("coded"), col("start")))
    # Multiplying by an odd number permutes the 32-bit hashes.
    multipliers = random.Random(0).sample(
        range(2**30 + 1, 2**31, 2), math.ceil(num_bands / 2)
    )
    permuted = (
        (shiftright("hash", 32) * multiplier).bitwiseAND(2**32 - 1)
        for multiplier in multipliers
    )
    slots = enumerate(
        zip_longest(permuted, map(col, metadata_columns), fillvalue=lit(0))
    )
    min_exprs = [
        F.min(when(is_shingle, value).otherwise(field)).alias(f"least_{i}")
        for i, (value, field) in slots
    ]
    bin_id = (
        when(is_shingle, col("hash").bitwiseAND(_NUM_BINS - 1))
        .otherwise(_NUM_BINS)
        .alias("bin")
    )
    bins = hashes.groupBy(*_FINGERPRINT_COLUMNS, bin_id).agg(*min_exprs)
    is_metadata_bin = col("bin") == _NUM_BINS

    def compute_band_key(band: int) -> Column:
        hash_index, half = divmod(band, 2)
        is_in_half = (
            bit_count(
                col("bin").bitwiseAND(hash_index % (_NUM_BINS - 1) + 1)
            ).bitwiseAND(1)
            == half
        )
        return bit_xor(
            when(
                is_in_half & ~is_metadata_bin,
                xxhash64(lit(band), f"least_{hash_index}"),
            ).otherwise(0)
        )

    metadata_exprs = (
        F.max(when(is_metadata_bin, col(f"least_{i}"))).alias(name)
        for i, name in enumerate(metadata_columns)
    )
    signatures = bins.groupBy(*_FINGERPRINT_COLUMNS).agg(
        *metadata_exprs,
        array(*map(compute_band_key, range(num_bands))).alias("buckets"),
    )
    signatures = signatures.withColumn("line_no", col("line_no").cast("int"))
    # Empty halves use zero instead of null, since `array_compact` would disable codegen for the aggregate.
    return signatures.select(
        *metadata_columns, array_remove("buckets", 0).alias("buckets")
    )


def _shingle_set(line: Column) -> Column:
    """Return the line's distinct shingles as 64-bit hashes."""

    def hash_shingles(encoded: Column) -> Column:
        return transform(
            _shingle_starts(encoded), lambda start: _shingle_hash(encoded, start)
        )

    return array_distinct(let(encode(line, "UTF-32"), hash_shingles))


def _shingle_starts(encoded: Column, first: int = 1) -> Column:
    last = greatest(length(encoded) - _CHAR_BYTES * SHINGLE_CHARS + 1, lit(1))
    return sequence(lit(first), last, lit(_CHAR_BYTES))


def _shingle_hash(encoded: Column, start: Column) -> Column:
    return xxhash64(substring(encoded, start, _CHAR_BYTES * SHINGLE_CHARS))


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(_WHITESPACE)) == ""


def _trim_line(line: Column) -> Column:
    """Trim whitespace from both ends, checking the last byte first because Spark's `rtrim` indexes every character."""
    may_end_in_space = substring(line.cast("binary"), -1, 1) <= lit(b" ")
    return ltrim(
        when(may_end_in_space, rtrim(line, lit(_WHITESPACE))).otherwise(line),
        lit(_WHITESPACE),
    )
