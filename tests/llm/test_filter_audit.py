"""Tests for the byte transducer against Python string operations, and the audit against brute force over all filter orders."""

import random
import re
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldpace.llm import byte_transducer, queries
from fieldpace.llm.arrays import get_values_and_offsets
from fieldpace.llm.filter_audit import audit_filters, evaluate_filters
from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
    sample_dir,
    table,
)
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.tables import collect_tuples

FILTER_INTERACTIONS_SQL = resources.read_text(
    "fieldpace.llm", "filter_interactions.sql"
)
TEXT_FRAGMENTS = [*"aAZ[@Éé漢🙂\0\xa0\x85\x1c#|<", "abcdefgh", *" \t\n\v\f\r"]


def count_with_transducer(texts: list[bytes]) -> list[list[int]]:
    data, offsets = get_values_and_offsets(pa.array([text + b"\n" for text in texts]))
    return byte_transducer.compute_text_counts(
        data, offsets, byte_transducer.build_transducer_tables()
    ).T.tolist()


def plain_counts(text: str) -> list[int]:
    num_uppercase, num_symbols = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]")
    )
    return [
        len(split_words(text)),
        len(set(split_words(text))),
        num_uppercase,
        len(text),
        num_symbols,
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=200).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_transducer_counts_match_python_reference(texts):
    assert count_with_transducer([text.encode() for text in texts]) == list(
        map(plain_counts, texts)
    )


def test_distinct_word_count_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        byte_transducer._WordSpans,
        "hashes",
        lambda spans: np.zeros(len(spans.starts), np.uint64),
    )
    similar_words = [
        "x" * prefix_len + char + "x" * suffix_len
        for prefix_len in (0, 7, 8, 16)
        for char in "xy\0"
        for suffix_len in (0, 1, 9)
    ]
    texts = [" ".join(similar_words * 2), " ".join(similar_words[:5])]
    assert count_with_transducer([text.encode() for text in texts]) == list(
        map(plain_counts, texts)
    )


def test_invalid_utf8_bytes_count_as_code_points():
    # Deliberately malformed UTF-8.
    assert count_with_transducer([b"\x80\x80 \xe2\x82 A", b"\xf0"]) == [
        [3, 3, 1, 6, 0],
        [1, 1, 0, 1, 0],
    ]


def test_filter_threshold_boundaries(spark):
    def make_numeric_text(num_words: int, num_distinct: int) -> str:
        return " ".join(f"{i % num_distinct:03}" for i in range(num_words))

    cases = {
        make_numeric_text(50, 50): "",
        make_numeric_text(49, 49): "A",
        make_numeric_text(100, 65): "",
        make_numeric_text(100, 64): "B",
        make_numeric_text(95, 95) + " " + "Q" * 20: "",
        make_numeric_text(95, 95) + " " + "Q" * 21: "C",
        make_numeric_text(50, 50) + "<>": "",
        make_numeric_text(50, 50) + "%": "D",
    }
    texts = [*cases, make_numeric_text(50, 50), None, ""]
    result_df = evaluate_filters(
        table(spark, [make_document(*row) for row in enumerate(texts)])
    )
    assert [failed for _, failed in collect_tuples(result_df, "doc_id", "failed")] == [
        *cases.values(),
        "E",
        "A",
        "AE",
    ]


def test_audit_handles_edge_case_rows_and_skewed_duplicate_group(
    spark, tmp_path, many_partitions, nothing_is_small
):
    rng = random.Random(0)
    texts = [
        generate_text(seed, rng.choice([20, 70])) * rng.choice([1, 3])
        + rng.choice(["", "#"])
        for seed in range(40)
    ]
    texts = [rng.choice([text, text.upper()]) for text in texts] + [texts[0]] * 20
    rows = [
        make_document(n, rng.choice(texts), source=rng.choice(["web", "Web", "", None]))
        for n in range(150)
    ]
    rows += make_edge_case_documents()
    label_rows = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for n in (None, *range(-7, 200, 2), 1, 3, 5)
    ]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id long, quality int, toxic int"
    ).selectExpr("*", "'x' AS part")
    expected = run_sql(
        FILTER_INTERACTIONS_SQL,
        tmp_path,
        documents=pa.Table.from_pylist(rows, SCHEMA),
        labels=labels_df.toArrow(),
    )
    assert expected.num_rows == 3 * 600
    assert_same_rows(audit_filters(table(spark, rows), labels_df), expected)
    assert audit_filters(table(spark, []), labels_df.limit(0)).count() == 0


def test_audit_supports_custom_filters(spark):
    documents_df = table(
        spark,
        [
            make_document(1, "A"),
            make_document(2, "a"),
            make_document(3, "A b"),
            make_document(4, "a b"),
        ],
    )
    labels_df = spark.createDataFrame(
        [(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int"
    )
    assert collect_tuples(
        audit_filters(
            documents_df,
            labels_df,
            {"S": "words < 2", "U": "capitals > 0"},
            part="lang",
        )
    ) == [
        ("en", "SU", 1, 2, 2, 0, 1, 1, 1, 3),
        ("en", "SU", 2, 1, 1, 1, 1, 0, 0, 3),
        ("en", "US", 1, 2, 2, 0, 1, 1, 0, 3),
        ("en", "US", 2, 1, 1, 1, 1, 0, 1, 3),
    ]
    with pytest.raises(ValueError, match="one character"):
        audit_filters(documents_df, labels_df, {"short": "words < 2"})


def test_query_matches_reference_sql(spark):
    tables = {
        name: pq.read_table(f"{sample_dir()}/{name}.parquet")
        for name in ("documents", "labels")
    }
    assert_same_rows(
        queries.audit_filter_interactions(spark, sample_dir()),
        run_sql(FILTER_INTERACTIONS_SQL, sample_dir(), **tables),
    )
