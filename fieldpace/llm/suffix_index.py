"""An incremental suffix-array index built from static levels using the logarithmic method (Bentley and Saxe, 1980).

A level is a sparse suffix array, sorted by the first 32 bytes of each suffix and stored as a bucketed table. All
levels share the same bucketing, so a batch is merge-joined to a level without a shuffle. Levels of similar size
are compacted, so there are O(log n) levels and each suffix is rewritten O(log n) times.

Long matches are resolved when a batch is added. The scan emits each suffix once, the first time its prefix matches
another. Only then is its context read from the stored texts and persisted for comparison with later batches.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    lag,
    lead,
    sort_array,
    struct,
    when,
)

from fieldpace.llm.suffix_extension import (
    CONTEXT_SCHEMA,
    WINDOW_RUN_SCHEMA,
    extract_contexts,
    resolve_matches,
)
from fieldpace.llm.suffix_sampling import PREFIX_BYTES, SUFFIX_COLUMNS, sample_suffixes
from fieldpace.llm.text import DOCUMENT_KEY, document_key, text_or_empty
from fieldpace.storage import (
    Scratch,
    enable_shuffle_cleanup,
    list_names,
    qualify_path,
    touch,
)

# After compaction, each level is more than this many times the size of the next.
_LEVEL_GROWTH_FACTOR = 1.5
_TEXT_SCHEMA = "doc_key long, text_key long, text binary"
_SUFFIX_SCHEMA = "doc_key long, text_key long, start int, windows int, lead int"
_LEVEL_SCHEMA = f"prefix binary, {_SUFFIX_SCHEMA}, matched boolean, leading boolean"
_SETTINGS_MARKER = re.compile(r"length-(\d+)-shards-(\d+)")
_LEVEL_MARKER = re.compile(r"(level-(\d+)-(\d+)-[0-9a-f]+)-holds-(\d+)")


@dataclass(frozen=True)
class Level:
    """Metadata for the suffix array covering batches `first` through `last`, stored in the directory `name`."""

    name: str
    first: int
    last: int
    size: int


class SuffixIndex:
    """A persistent suffix index, created in or reopened from `folder`. Supports only one writer at a time.

    `shards` is fixed at creation and defaults to the session's number of shuffle partitions. A level is committed
    by writing its marker file, so an interrupted `add` is safe to retry. Levels that were compacted into a larger
    one remain on disk, unused, and can be deleted. Their markers, and each batch's texts, contexts and findings,
    are still required.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = 200,
        shards: int | None = None,
    ):
        if length < PREFIX_BYTES:
            raise ValueError(f"Repeats must be at least {PREFIX_BYTES} bytes long.")
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.length = length
        self.shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        for stored_length, stored_shards in self._markers(_SETTINGS_MARKER):
            if int(stored_length) != length:
                raise ValueError(
                    f"The index in {folder} is for repeats of {stored_length} bytes."
                )
            self.shards = int(stored_shards)
        touch(spark, f"{folder}/length-{length}-shards-{self.shards}")

    @property
    def levels(self) -> list[Level]:
        """The active levels, oldest and largest first."""
        active_levels = []
        for level in sorted(
            self._all_levels(), key=lambda level: (level.first, -level.last)
        ):
            if not active_levels or level.first > active_levels[-1].last:
                active_levels.append(level)
        return active_levels

    def add(self, documents: DataFrame) -> None:
        """Index a batch of `doc_id` and `text` rows, resolving long matches within it and against earlier batches.

        The two newest levels are then merged until the older is over `_LEVEL_GROWTH_FACTOR` times the size of the
        newer. The factor allows for varying batch sizes.
        """
        existing_levels = self.levels
        batch_level = newest_level = self._index_batch(documents, existing_levels)
        while (
            existing_levels
            and _LEVEL_GROWTH_FACTOR * newest_level.size >= existing_levels[-1].size
        ):
            newest_level = self._merge(existing_levels.pop(), newest_level)
        for level in (batch_level, newest_level):
            touch(self.spark, f"{self.folder}/{level.name}-holds-{level.size}")

    def findings(self) -> DataFrame:
        """Return all batches' `WINDOW_RUN_SCHEMA` rows. A window is a duplicate if its total weight is positive."""
        return self._load("findings", WINDOW_RUN_SCHEMA, self._batch_names())

    def _index_batch(self, documents: DataFrame, existing_levels: list[Level]) -> Level:
        batch_id = existing_levels[-1].last + 1 if existing_levels else 0
        name = _new_level_name(batch_id, batch_id)
        previous_batches = self._batch_names()
        texts = documents.select(
            *document_key(), text_or_empty().cast("binary").alias("text")
        )
        texts = self._store(
            texts.filter(F.length("text") >= self.length), "texts", name
        )
        with Scratch(self.spark) as scratch:
            suffixes = scratch.stage(sample_suffixes(texts, self.length))
            indexable = suffixes.filter(col("prefix").isNotNull()).repartition(
                self.shards, "prefix"
            )
            prefix_window = Window.partitionBy("prefix").orderBy("doc_key")
            is_leading = lag("start").over(prefix_window).isNull()
            is_matched = (
                col("matched")
                | ~is_leading
                | lead("start").over(prefix_window).isNotNull()
            )
            suffix_array = self._write(
                indexable.withColumns({"matched": is_matched, "leading": is_leading}),
                name,
            )

            candidates = suffixes.filter(col("prefix").isNull()).select(*SUFFIX_COLUMNS)
            candidates = candidates.union(
                _merge_scan(
                    suffix_array, *(self._read(level.name) for level in existing_levels)
                )
            )
            sorted_suffixes = sort_array(
                collect_set(struct("start", "windows", "lead"))
            ).alias("suffixes")
            matches = scratch.stage(
                candidates.groupBy(*DOCUMENT_KEY).agg(sorted_suffixes)
            )

            all_texts = self._load("texts", _TEXT_SCHEMA, [*previous_batches, name])
            new_contexts = self._store(
                extract_contexts(matches, all_texts, self.length), "contexts", name
            )
            old_contexts = self._load("contexts", CONTEXT_SCHEMA, previous_batches)
            self._store(
                resolve_matches(
                    matches, new_contexts, old_contexts, self.length, scratch
                ),
                "findings",
                name,
            )
        return Level(name, batch_id, batch_id, suffix_array.count())

    def _merge(self, older: Level, newer: Level) -> Level:
        older_df, newer_df = (
            self._read(level.name).filter("leading") for level in (older, newer)
        )
        columns = [
            coalesce(f"a.{name}", f"b.{name}").alias(name)
            for name in (*SUFFIX_COLUMNS, "leading")
        ]
        # A prefix in both levels was recorded as a match when the newer one was scanned.
        is_matched = coalesce(
            col("a.leading") & col("b.leading"), "a.matched", "b.matched"
        ).alias("matched")
        joined = older_df.alias("a").join(
            newer_df.alias("b").hint("merge"), "prefix", "full"
        )
        name = _new_level_name(older.first, newer.last)
        return Level(
            name,
            older.first,
            newer.last,
            self._write(joined.select("prefix", *columns, is_matched), name).count(),
        )

    def _markers(self, pattern: re.Pattern) -> list[tuple[str, ...]]:
        return [
            match.groups()
            for match in map(pattern.fullmatch, list_names(self.spark, self.folder))
            if match
        ]

    def _all_levels(self) -> list[Level]:
        return [
            Level(name, *map(int, fields))
            for name, *fields in self._markers(_LEVEL_MARKER)
        ]

    def _batch_names(self) -> list[str]:
        return [level.name for level in self._all_levels() if level.first == level.last]

    def _store(self, df: DataFrame, dataset: str, name: str) -> DataFrame:
        with enable_shuffle_cleanup(self.spark):
            df.write.parquet(f"{self.folder}/{name}-{dataset}", compression="zstd")
        return self._load(dataset, df.schema.toDDL(), [name])

    def _load(self, dataset: str, schema: str, names: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}-{dataset}" for name in names)
        )

    def _write(self, suffixes: DataFrame, name: str) -> DataFrame:
        """Write a bucketed level. Bucketing needs a catalog table; it is external, so dropping it keeps the files."""
        table = f"suffix_level_{uuid.uuid4().hex}"
        writer = (
            suffixes.write.bucketBy(self.shards, "prefix")
            .sortBy("prefix")
            .option("compression", "zstd")
        )
        with enable_shuffle_cleanup(self.spark):
            writer.saveAsTable(table, "parquet", path=f"{self.folder}/{name}")
        self.spark.sql(f"DROP TABLE {table}")
        return self._read(name)

    def _read(self, name: str) -> DataFrame:
        table = f"suffix_level_{uuid.uuid4().hex}"
        location = f"{self.folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet "
            f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.shards} BUCKETS LOCATION '{location}'"
        )
        level_df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return level_df


def _new_level_name(first_batch: int, last_batch: int) -> str:
    """Generate a unique directory name for a level, so that retries never overwrite existing data."""
    return f"level-{first_batch}-{last_batch}-{uuid.uuid4().hex[:12]}"


def _merge_scan(new_level: DataFrame, *levels: DataFrame) -> DataFrame:
    """Return the `SUFFIX_COLUMNS` of every new or existing suffix whose prefix matches another for the first time.

    Only the `leading` suffix of each prefix is joined from an existing level, as the others already matched within
    it. That suffix was previously matched if its `matched` flag is set or another level has the same prefix.
    """
    empty_array = F.slice(array(struct(*SUFFIX_COLUMNS, "matched")), 1, 0)
    joined = new_level.select(
        "prefix",
        "leading",
        struct(*SUFFIX_COLUMNS, "matched").alias("new"),
        empty_array.alias("old"),
    )
    for level in levels:
        leading_df = level.filter("leading").select(
            "prefix", struct(*SUFFIX_COLUMNS, "matched").alias("other")
        )
        joined = joined.join(leading_df.hint("merge"), "prefix", "left")
        appended = when(col("other").isNull(), col("old")).otherwise(
            concat("old", array("other"))
        )
        joined = joined.withColumn("old", appended).drop("other")
    old_suffix = get("old", 0)
    new_match = when(col("new.matched") | old_suffix.isNotNull(), col("new"))
    old_match = when(
        col("leading") & (F.size("old") == 1) & ~old_suffix["matched"], old_suffix
    )
    return (
        joined.select(inline(array(new_match, old_match)))
        .filter(col("doc_key").isNotNull())
        .select(*SUFFIX_COLUMNS)
    )
