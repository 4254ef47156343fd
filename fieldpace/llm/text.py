"""Text column expressions and the key used to join results back to their documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["doc_key", "text_key"]
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than once per element inside an array function."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to `count` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def document_key() -> list[Column]:
    """Build the non-null `DOCUMENT_KEY` columns, which sort by `doc_id` (nulls last) and match for duplicate rows.

    The text hash distinguishes different texts with the same id or a null id.
    """
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), xxhash64("text").alias("text_key")]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return `DOCUMENT_KEY` and a `row` struct of all input columns, avoiding collisions with intermediate columns."""
    return documents.select(*document_key(), struct("*").alias("row"))


def to_distinct_keyed_rows(documents: DataFrame) -> DataFrame:
    """Deduplicate `to_keyed_rows` by key, unless the ids are already unique. That check doesn't read the texts."""
    keyed_df = to_keyed_rows(documents)
    has_unique_ids = (
        documents.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    )
    return keyed_df if has_unique_ids else keyed_df.dropDuplicates(DOCUMENT_KEY)


def unpack_rows_with_text(df: DataFrame, text_col: str) -> DataFrame:
    """Flatten the `row` struct, replacing its text with `text_col` and recomputing `n_chars` if present."""
    row_schema = df.schema["row"].dataType
    row = col("row").withField("text", col(text_col))
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", length(text_col).cast(row_schema["n_chars"].dataType)
        )
    return df.select(row.alias("row")).select("row.*")
