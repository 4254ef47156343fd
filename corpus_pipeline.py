"""Corpus pipeline from raw documents to token ids: filter, deduplicate lines and documents, mix sources and tokenize.

Every stage takes `(spark, docs, sf_dir)`. All but the last preserve the input schema. Handling of nulls, empty texts
and duplicate rows is documented on the operator that each stage calls. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from fieldpace.llm import bpe, line_dedup, mixing, near_dedup, quality_rules
from fieldpace.llm.queries import (
    MIX_BUDGET,
    MIX_MAX_COPIES,
    MIX_WEIGHTS,
    load_tokenizer,
    read_documents,
)
from fieldpace.storage import Scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source."""
    return quality_rules.filter_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first of each group of similar lines. Documents left with no lines are dropped."""
    return line_dedup.clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group whose five-word shingles overlap by 80%. Texts with no words are always kept."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share. Copies keep their id."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, MIX_WEIGHTS),
        MIX_BUDGET,
        MIX_MAX_COPIES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` for every row, including copies. Null or empty text has no tokens."""
    return bpe.encode(docs, load_tokenizer()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in shared storage, then the previous stage's output is deleted.
    """
    docs = read_documents(spark, sf_dir)
    previous_scratch = Scratch(spark)
    for _, stage_fn in STAGES:
        current_scratch = Scratch(spark)
        docs = current_scratch.stage(stage_fn(spark, docs, sf_dir))
        previous_scratch.clear()
        previous_scratch = current_scratch
    return docs
