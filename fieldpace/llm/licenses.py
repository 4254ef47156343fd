"""Detect license notices anywhere in a text using MinHash LSH for candidates and shingle containment for verification.

A notice is a small part of its document, so signatures are computed over overlapping windows instead of whole
texts, and over pieces of at most half a window instead of whole notices. Pieces are only used to locate candidates:
containment is then computed over all of the notice's shingles.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fieldpace.llm.license_notices import load_common_notices
from fieldpace.llm.text import index_range, let, text_or_empty
from fieldpace.operators.groups import skew_safe_join
from fieldpace.storage import stage

SHINGLE_WORDS = 3
# Sliding windows start every STRIDE shingles and are 2 * STRIDE shingles long.
STRIDE = 16
# The id is wrapped in a struct to make joins on it null-safe.
_DOCUMENT_KEY = ["document", "text_key"]
_NOTICE_KEY = ["family", "license", "notice"]


def scan_licenses(
    documents: DataFrame,
    notices: DataFrame | None = None,
    min_percent: int = 80,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return `doc_id`, `license`, `containment` and zero-based `first_word` per document, license and match location.

    `notices` has `family`, `license` and a `notice` of at least three words, and defaults to `load_common_notices`.
    A notice can be a full license text, as returned by `read_license_texts`.
    Words are case-insensitive runs of letters and digits. A notice matches where `min_percent` of its shingles fall
    within one span: twice its length, rounded up to whole windows. `containment` is the fraction found there; a match
    that meets the threshold excludes shingles from a later copy of the notice. Licenses in a family differ by only a
    few words, so among a family's overlapping matches only the best is reported, including ties. Matches at separate
    locations are reported separately, even for the same license. The LSH false negative rate is below `miss_rate`.

    Only `doc_id` and `text` are read, and texts are scanned in full. Null and empty texts match nothing, null
    ids are preserved, and duplicate rows are reported once. Empty input produces empty output.
    """
    notice_shingles = stage(
        _build_notice_shingles(
            load_common_notices(documents.sparkSession) if notices is None else notices
        )
    )
    pieces = stage(split_notices(notice_shingles, min_percent))
    piece_sizes = (
        pieces.select(F.size("piece_shingles"), "n_windows").distinct().collect()
    )
    num_bands = max(
        (
            compute_num_bands(size, min_percent, miss_rate, n_windows)
            for size, n_windows in piece_sizes
        ),
        default=1,
    )

    known_shingles = stage(_filter_known_shingles(documents, pieces))
    hits = stage(
        _with_passage_ids(
            _find_shingle_hits(
                known_shingles,
                notice_shingles,
                _find_candidate_blocks(
                    _build_windows(known_shingles), pieces, num_bands
                ),
            )
        )
    )
    matches = _score_spans(
        _collect_span_hits(_starts(hits, min_percent), hits), min_percent
    )
    # First drop matches that include shingles from an adjacent notice, so that they can't displace a true match.
    return _deduplicate_overlapping_matches(
        _drop_dominated_matches(
            _drop_dominated_matches(matches, "is_one_passage"), "containment"
        )
    )


def compute_num_bands(
    piece_size: int, min_percent: int, miss_rate: float, n_windows: int = 1
) -> int:
    """Return the number of single-MinHash bands needed to retrieve a piece matched across `n_windows` full windows."""
    min_shared = math.ceil(piece_size * min_percent / (100 * n_windows))
    min_similarity = min_shared / (2 * STRIDE + piece_size - min_shared)
    return math.ceil(math.log(miss_rate) / math.log1p(-min_similarity))


def split_notices(notice_shingles: DataFrame, min_percent: int) -> DataFrame:
    """Split each notice's distinct shingles evenly into pieces, each with the shingle count `needed` in one window.

    A span that contains `min_percent` of a notice contains that fraction of at least one piece, and `n_windows` cover
    the span. Every match therefore has a window with at least `needed` shingles of some piece.
    """
    notice_window = Window.partitionBy("notice_key").orderBy("offset")
    size = col("notice_size")
    numbered = notice_shingles.withColumn(
        "number",
        floor((row_number().over(notice_window) - 1) * ceil(size / STRIDE) / size),
    )
    pieces = numbered.groupBy("notice_key", "span", "number").agg(
        collect_set("shingle").alias("piece_shingles")
    )
    n_windows = ceil(col("span") / (2 * STRIDE)) + 1
    min_shingles = ceil(F.size("piece_shingles") * min_percent / (100 * n_windows))
    return pieces.withColumns({"n_windows": n_windows, "needed": min_shingles}).drop(
        "number"
    )


def _build_notice_shingles(notices: DataFrame) -> DataFrame:
    """Return each notice's distinct shingles with their first `offset`, `last_offset`, `notice_size` and `span`."""
    keys = ["family", "license", "notice_key"]
    keyed = (
        notices.select(*_NOTICE_KEY)
        .distinct()
        .withColumn("notice_key", xxhash64(*_NOTICE_KEY))
    )
    shingles = _explode_shingles(keyed, keys, col("notice")).groupBy(*keys, "shingle")
    shingles = shingles.agg(
        F.min("position").alias("offset"), F.max("position").alias("last_offset")
    )
    notice_window = Window.partitionBy("notice_key")
    span = 2 * STRIDE * ceil((F.max("last_offset").over(notice_window) + 1) / STRIDE)
    return shingles.withColumns(
        {"notice_size": count("*").over(notice_window), "span": span}
    )


def _explode_shingles(df: DataFrame, keys: list[str], text: Column) -> DataFrame:
    """Explode `text` into one row per lowercase word shingle, with `keys`, `position` and `shingle`."""
    tokenized = df.select(
        *keys, regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0).alias("words")
    )
    starts = tokenized.withColumn(
        "position", explode(index_range(F.size("words") - SHINGLE_WORDS + 1))
    )
    words = [get("words", col("position") + offset) for offset in range(SHINGLE_WORDS)]
    return starts.select(
        *keys, "position", lower(concat_ws(" ", *words)).alias("shingle")
    )


def _filter_known_shingles(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return document shingles that occur in a notice, each with the minimum `needed` of the pieces containing it.

    Other shingles can't contribute to containment. Dropping them can only increase a window's similarity to a piece,
    and avoids computing a signature and shuffling for most windows.
    """
    shingle_thresholds = pieces.select(
        explode("piece_shingles").alias("shingle"), "needed"
    )
    shingle_thresholds = stage(
        shingle_thresholds.groupBy("shingle").agg(F.min("needed").alias("needed"))
    )
    keyed = documents.select(
        struct("doc_id").alias("document"), xxhash64("text").alias("text_key"), "text"
    )
    return skew_safe_join(
        _explode_shingles(keyed, _DOCUMENT_KEY, text_or_empty()),
        shingle_thresholds,
        ["shingle"],
        _DOCUMENT_KEY,
    )


def _build_windows(known_shingles: DataFrame) -> DataFrame:
    """Return the sliding windows with enough shingles to match a piece, collecting those shingles in `found`."""
    last_window = floor(col("position") / STRIDE)
    windows = known_shingles.withColumn(
        "window", explode(array(last_window - 1, last_window))
    ).groupBy(*_DOCUMENT_KEY, "window")
    window_shingles = windows.agg(
        collect_set("shingle").alias("found"), F.min("needed").alias("needed")
    )
    return window_shingles.filter(F.size("found") >= col("needed")).drop("needed")


def _find_candidate_blocks(
    windows: DataFrame, pieces: DataFrame, num_bands: int
) -> DataFrame:
    """Return, per notice, the span-length blocks within one span of a window that shares a band key with a piece."""
    band_key = explode(_compute_band_keys(col("piece_shingles"), num_bands)).alias(
        "band_key"
    )
    index = stage(pieces.select("notice_key", "span", band_key))
    probes = windows.select(
        *_DOCUMENT_KEY,
        "window",
        explode(_compute_band_keys(col("found"), num_bands)).alias("band_key"),
    )
    first_block, last_block = (
        floor((col("window") * STRIDE + offset) / col("span"))
        for offset in (0, 2 * STRIDE - 1)
    )
    block = explode(sequence(first_block - 1, last_block + 1)).alias("block")
    candidates = (
        skew_safe_join(probes, index, ["band_key"], _DOCUMENT_KEY)
        .drop("band_key")
        .distinct()
    )
    return candidates.select(*_DOCUMENT_KEY, "notice_key", "span", block).distinct()


def _find_shingle_hits(
    known_shingles: DataFrame, notice_shingles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return every `position` in a notice's candidate blocks where one of its shingles occurs.

    Blocks are split into window-sized tiles, so that text is joined to notice shingles only in LSH candidate regions.
    """
    tiles_per_block = floor(col("span") / (2 * STRIDE))
    tile = explode(
        sequence(
            col("block") * tiles_per_block, (col("block") + 1) * tiles_per_block - 1
        )
    ).alias("tile")
    tiled = (
        known_shingles.drop("needed")
        .withColumn("tile", floor(col("position") / (2 * STRIDE)))
        .distinct()
    )
    candidate_shingles = tiled.join(
        candidates.select(*_DOCUMENT_KEY, "notice_key", tile), [*_DOCUMENT_KEY, "tile"]
    ).drop("tile")
    return skew_safe_join(
        candidate_shingles, notice_shingles, ["notice_key", "shingle"], _DOCUMENT_KEY
    ).drop("shingle")


def _with_passage_ids(hits: DataFrame) -> DataFrame:
    """Add a `passage` id to each hit. A passage starts where the text jumps back in the notice and repeats part of it.

    This separates adjacent notices while keeping a notice with reordered clauses in a single passage.
    """
    keys = [*_DOCUMENT_KEY, "notice_key"]
    position_window = Window.partitionBy(*keys).orderBy("position")
    shingle_window = Window.partitionBy(*keys, "offset").orderBy("position")

    def is_within_span(window: WindowSpec) -> Column:
        return col("position") - lag("position").over(window) < col("span")

    continues_run = is_within_span(position_window) & (
        col("last_offset") > lag("offset").over(position_window)
    )
    runs = hits.withColumn("turns", ~continues_run).withColumn(
        "run", count_if("turns").over(position_window)
    )
    runs = runs.withColumn(
        "repeats",
        is_within_span(shingle_window) & (lag("run").over(shingle_window) < col("run")),
    )
    runs = runs.withColumn(
        "starts",
        col("turns") & bool_or("repeats").over(Window.partitionBy(*keys, "run")),
    )
    return runs.select(
        *hits.columns, count_if("starts").over(position_window).alias("passage")
    )


def _starts(hits: DataFrame, min_percent: int) -> DataFrame:
    """Return the hits that start a span containing `min_percent` of the notice, using a single running sum.

    A hit counts toward spans that include it but not the previous hit of the same shingle. A start is dropped if the
    previous word starts a span in the same passage with at least as many shingles, so even a long copy has few starts.
    """
    keys = [*_DOCUMENT_KEY, "notice_key"]
    position = col("position")
    previous_position = lag(position).over(
        Window.partitionBy(*keys, "offset").orderBy(position)
    )
    intervals = hits.withColumn(
        "since", greatest(previous_position, position - col("span")) + 1
    )
    deltas = [(col("since"), 1), (position + 1, -1), (position, 0)]
    events = array(
        *(
            struct(pos.cast("long").alias("at"), lit(delta).alias("step"))
            for pos, delta in deltas
        )
    )
    event_window = Window.partitionBy(*keys).orderBy("at")
    running_counts = intervals.select(*hits.columns, inline(events)).withColumn(
        "held", F.sum("step").over(event_window)
    )

    def get_previous(name: str) -> Column:
        return lag(name).over(event_window)

    continues_passage = (get_previous("position") == position - 1) & (
        get_previous("passage") == col("passage")
    )
    is_covered = coalesce(
        continues_passage & (get_previous("held") >= col("held")), lit(False)
    )
    starts = running_counts.filter(col("step") == 0).withColumn(
        "is_covered", is_covered
    )
    return starts.filter(
        ~col("is_covered") & (col("held") >= _min_required_shingles(min_percent))
    ).select(*hits.columns)


def _collect_span_hits(starts: DataFrame, hits: DataFrame) -> DataFrame:
    """Collect each span's hits into the sorted array `found`. They fall in the span's starting block or the next."""
    keys = [*_DOCUMENT_KEY, "notice_key"]
    block = floor(col("position") / col("span"))
    block_hits = hits.select(
        *keys,
        block.alias("block"),
        struct("position", "offset", "passage").alias("hit"),
    )
    nearby_hits = starts.withColumn("block", explode(array(block, block + 1))).join(
        block_hits, [*keys, "block"]
    )
    span_hits = nearby_hits.filter(
        (col("hit.position") - col("position")).between(0, col("span") - 1)
    )
    return span_hits.groupBy(*starts.columns).agg(
        sort_array(collect_list("hit")).alias("found")
    )


def _min_required_shingles(min_percent: int) -> Column:
    return ceil(col("notice_size") * min_percent / 100).cast("int")


def _score_spans(spans: DataFrame, min_percent: int) -> DataFrame:
    """Compute each span's containment, counting hits up to the end of the passage where it reaches `min_percent`."""
    offsets = array_distinct("found.offset")
    threshold_index = (
        array_position(
            "found.offset", get(offsets, _min_required_shingles(min_percent) - 1)
        ).cast("int")
        - 1
    )
    bounded_spans = spans.withColumn(
        "last_passage", get("found.passage", threshold_index)
    )
    counted_hits = let(
        col("last_passage"),
        lambda last_passage: F.filter(
            "found", lambda hit: hit["passage"] <= last_passage
        ),
    )
    return bounded_spans.withColumn("found", counted_hits).select(
        *_DOCUMENT_KEY,
        "family",
        "license",
        (F.size(offsets) / col("notice_size")).alias("containment"),
        col("position").alias("first_word"),
        (array_max("found.position") + SHINGLE_WORDS - 1).alias("last_word"),
        (col("passage") == col("last_passage")).alias("is_one_passage"),
    )


def _drop_dominated_matches(matches: DataFrame, score_col: str) -> DataFrame:
    """Drop matches that overlap a match from the same family with a higher `score_col`.

    Scores are compared per word position, since a pairwise self-join would be quadratic in a document full of notices.
    """
    words = matches.withColumn("word", explode(sequence("first_word", "last_word")))
    words = words.withColumn(
        "best",
        F.max(score_col).over(Window.partitionBy(*_DOCUMENT_KEY, "family", "word")),
    )
    best_scores = words.groupBy(*matches.columns).agg(F.max("best").alias("best"))
    return best_scores.filter(col(score_col) == col("best")).drop("best")


def _deduplicate_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the first match in each group of overlapping matches for a license."""
    license_window = Window.partitionBy(*_DOCUMENT_KEY, "family", "license").orderBy(
        "first_word", "last_word"
    )
    max_previous_end = F.max("last_word").over(
        license_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_matches = matches.withColumn(
        "covered", coalesce(max_previous_end, lit(-1))
    ).filter(col("first_word") > col("covered"))
    return first_matches.select(
        "document.doc_id", "license", "containment", "first_word"
    )


def _compute_band_keys(shingles: Column, num_bands: int) -> Column:
    """Return the MinHash of the shingles for each of `num_bands` hash functions."""
    return transform(
        index_range(lit(num_bands)),
        lambda band: array_min(
            transform(shingles, lambda shingle: xxhash64(band, shingle))
        ),
    )
