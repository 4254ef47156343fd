"""Per-document text statistics, computed within each row in O(n log n) time and without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from fieldpace.llm.text import WORD_PATTERN, index_range, let, split_words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_POSITION_BITS = 32
# The (numerator, denominator) columns of each ratio.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, as longs, for a non-null text.

    - `n_words` and `word_chars`: words and the code points in them
    - `n_symbols`: characters in `#*$%&|<>`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a word trigram that occurs more than once
    - `n_lines`: non-blank lines
    - `n_capitals`: uppercase letters
    """

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def text_ratios() -> dict[str, Column]:
    """Return length-normalized metrics. Expects the `text_statistics` fields as top-level columns."""
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are first sorted as longs, with the hash in the high bits and the position in the low bits. Only those
    with matching hashes are materialized as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), _POSITION_BITS) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    codes = transform(index_range(size(words) - _REPEAT_WINDOW + 1), encode_ngram)
    candidates = _filter_duplicates_by_key(
        codes, lambda code: shiftright(code, _POSITION_BITS)
    )
    repeats = _filter_duplicates_by_key(
        transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    positions = transform(
        repeats,
        lambda ngram: sequence(ngram["start"], ngram["start"] + _REPEAT_WINDOW - 1),
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Sorting the elements must also sort their keys."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, i: (key(value) == key(get(ordered, i - 1)))
            | (key(value) == key(get(ordered, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
