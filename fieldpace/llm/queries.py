"""Named queries that run each corpus operator with its production settings on a directory of tables."""

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from fieldpace.llm import (
    approximate_search,
    bpe,
    chat,
    conversation_repair,
    filter_audit,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    vector_search,
)
from fieldpace.sources.tables import ensure_min_partitions, table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Source weights cycle through 5, 2 and 1. The budget is 150% of the corpus word count, at most two copies per document.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table with enough partitions to use every core."""
    return ensure_min_partitions(_read(spark, data_dir, "documents"), ["doc_id"])


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Tokenizer.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once in the corpus, and summarize the result per document."""
    deduplicated = suffix_dedup.remove_repeats(
        read_documents(spark, data_dir), length=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality from its text and site.

    A document uses the URL of a page whose URL path ends in its id. If no page matches, a fallback URL is built
    with the source as the host and the language as the path.
    """
    documents = read_documents(spark, data_dir)
    url_doc_id = regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    pages = (
        _read(spark, data_dir, "pages")
        .select(url_doc_id.alias("doc_id"), "url")
        .dropna()
    )
    pages = pages.groupBy("doc_id").agg(F.min("url").alias("url"))
    fallback_url = concat("source", lit("/"), coalesce("lang", lit("")), lit("/"))
    urls = documents.select("doc_id", fallback_url.alias("stand_in")).join(
        pages, "doc_id", "left"
    )
    urls = urls.select("doc_id", coalesce("url", "stand_in").alias("url"))
    return quality_classifier.classify_quality(
        documents, _read(spark, data_dir, "labels"), urls
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and SHA-256 digests of the ids and decoded bytes."""
    tokenizer = load_tokenizer(tokenizer_dir)
    ids_csv = btrim(to_json("ids"), lit("[]"))
    encoded = bpe.encode(read_documents(spark, data_dir), tokenizer)
    encoded = encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2(ids_csv, 256)}
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute digests of the turns and loss text parsed back from the output."""
    parsed = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.parse_turns(col("formatted")),
            "trained": chat.extract_loss_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "problem",
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the common license notices in every document."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20.

    Components are first quantized to integers in units of 1/64.
    """

    def quantize(component):
        scaled = 64 * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = _read(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return vector_search.top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of five-word shingles, marking the first of each cluster as kept."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir), percent=85)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and check them against the thresholds for its language and source."""
    results = quality_rules.evaluate_quality_rules(read_documents(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        concat_ws(",", "broken_rules").alias("broken")
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near-duplicates of an earlier line in the corpus."""
    return line_dedup.dedup_lines(read_documents(spark, data_dir))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document so that every source approximates its target share of the mix."""
    documents = read_documents(spark, data_dir)
    return mixing.plan_mix(
        documents,
        mixing.assign_cyclic_weights(documents, MIX_WEIGHTS),
        MIX_BUDGET,
        MIX_MAX_COPIES,
    )


def repair_digests(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the errors, minimum-cost repair and its digest for each `conv_id` in `expected`, even one with no turns."""
    repairs = conversation_repair.digest_repairs(
        conversation_repair.repair_conversations(turns)
    )
    expected_ids = expected.select(col("conv_id").alias("expected")).distinct()
    joined = expected_ids.join(
        repairs, col("expected").eqNullSafe(col("conv_id")), "left"
    )
    defaults = dict.fromkeys(conversation_repair.COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    return (
        joined.drop("conv_id").withColumnRenamed("expected", "conv_id").fillna(defaults)
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 20 inner products by collision counting for each vector whose id is divisible by 20."""
    vectors = _read(spark, data_dir, "embeddings")
    return approximate_search.approximate_top_k(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def audit_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what five common filters remove at each step of all 120 filter orderings."""
    return filter_audit.audit_filters(
        read_documents(spark, data_dir), _read(spark, data_dir, "labels")
    )


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))
