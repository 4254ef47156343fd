"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc_key",
    "text_key",
    "item",
    "root",
    "kept",
    "copies",
    "cohort",
    "origin",
    "size",
    "_salt",
    "a.b",
]
_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]


def generate_text(seed: int, num_words: int, words_per_line: int = 10**9) -> str:
    """Generate text from random pseudo-words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Randomly delete or replace words. The replacement set is small so that copies can share edits by chance."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["xylo"], ["quark"]])
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_edge_case_documents() -> list[dict]:
    """Return edge cases: nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        make_document(-1, None),
        make_document(-2, ""),
        make_document(-3, " \t\n\n\r"),
        make_document(-4, generate_text(9004, 25_000, 400)),
        make_document(-5, generate_text(9005, 80), None, None),
        *[make_document(-6, generate_text(9006, 80))] * 2,
        make_document(-7, generate_text(9007, 80)),
        make_document(-7, generate_text(9008, 80)),
        make_document(None, generate_text(9009, 80)),
        make_document(None, generate_text(9010, 80)),
        dict.fromkeys(SCHEMA.names),
    ]


def table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a `documents` DataFrame with extra columns whose names collide with the operators' internal columns."""
    documents = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))
    return documents.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def sample_dir(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))
