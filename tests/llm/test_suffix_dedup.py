"""Tests for substring deduplication against a brute-force count of every window."""

import contextlib
import hashlib
import io
import random
from collections import Counter

import pytest

from fieldpace.llm import queries, suffix_extension, suffix_index
from fieldpace.llm.suffix_dedup import (
    SHARD_BYTES,
    remove_indexed_repeats,
    choose_index_shape,
    remove_repeats,
)
from fieldpace.llm.suffix_index import SuffixIndex
from fieldpace.llm.suffix_sampling import find_anchors
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    sample_dir,
    table,
)
from tests.support.tables import dicts, collect_tuples


def assert_matches_brute_force(
    deduplicated_df, rows: list[dict], min_length: int
) -> None:
    reference = remove_repeated_spans([row["text"] for row in rows], min_length)
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in deduplicated_df.collect()
    ]
    expected = [
        (row["doc_id"], size, tuple(spans), retained)
        for row, (size, spans, retained) in zip(rows, reference)
    ]
    assert Counter(actual) == Counter(expected)


def test_identical_windows_have_same_anchor_offset():
    text = "".join(
        random.Random(0).choices(["ab" * 20, "a" * 70, "abc"], k=200)
    ).encode()
    offsets = {}
    for start, anchor in enumerate(find_anchors(text, 50)):
        assert (
            offsets.setdefault(text[start : start + 50], anchor - start)
            == anchor - start
        )
    assert len(offsets) < len(text) / 4


def test_removes_minimum_length_repeats_and_handles_edge_cases(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199, 300)
    )
    texts = [
        f"1{at_threshold}2{below_threshold}3",
        f"4{below_threshold}5{at_threshold}",
        "z" * 201,
        "y" * 200,
        "ha " * 900,
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        f"{generate_text(1, 60)}|{generate_text(1, 60)}",
        f"é{at_threshold}é",
        f"©{at_threshold}è",
    ]
    rows = [
        make_document(i, text) for i, text in enumerate(texts)
    ] + make_edge_case_documents()
    rows.append(make_document(99, rows[-9]["text"][57_000:60_000]))
    assert_matches_brute_force(remove_repeats(table(spark, rows), batches=2), rows, 200)


def test_persistent_index_merges_levels_and_splits_skewed_prefixes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suffix_extension, "GROUP_CONTEXTS", 6)
    rng = random.Random(2)
    phrases = [generate_text(seed, 6) for seed in range(12)]
    rows = [
        make_document(
            i, " ".join([*rng.choices(phrases, k=5), generate_text(100 + i, 40)])
        )
        for i in range(60)
    ]
    for batch in range(3):
        index = SuffixIndex(spark, str(tmp_path), length=64, shards=2)
        index.add(table(spark, rows[batch::3]))
    assert [(level.first, level.last) for level in index.levels] == [(0, 1), (2, 2)]
    assert_matches_brute_force(
        remove_indexed_repeats(table(spark, rows), index), rows, 64
    )

    with contextlib.redirect_stdout(io.StringIO()) as plan:
        suffix_index._merge_scan(
            *(index._read(level.name) for level in index.levels)
        ).explain()
    assert "SortMergeJoin" in plan.getvalue() and "Exchange" not in plan.getvalue()
    with pytest.raises(ValueError, match="64 bytes"):
        SuffixIndex(spark, str(tmp_path), length=200)


@pytest.mark.parametrize("group_contexts", [2, 20_000])
def test_deduplicates_incrementally_without_extending_any_suffix_twice(
    spark, tmp_path, monkeypatch, group_contexts
):
    monkeypatch.setattr(suffix_extension, "GROUP_CONTEXTS", group_contexts)
    rng = random.Random(3)
    phrases = [generate_text(seed, 7) for seed in range(15)]
    rows = [
        make_document(
            i, " ".join([*rng.sample(phrases, 4), generate_text(100 + i, 60)])
        )
        for i in range(48)
    ]
    index = SuffixIndex(spark, str(tmp_path), length=64, shards=2)
    for end, expected_levels in (
        (12, [(0, 0)]),
        (24, [(0, 1)]),
        (36, [(0, 1), (2, 2)]),
        (48, [(0, 3)]),
    ):
        index.add(table(spark, rows[end - 12 : end]))
        assert [(level.first, level.last) for level in index.levels] == expected_levels
        assert_matches_brute_force(
            remove_indexed_repeats(table(spark, rows[:end]), index), rows[:end], 64
        )
    positions = collect_tuples(
        spark.read.parquet(*map(str, tmp_path.glob("*-contexts"))), "doc_key", "start"
    )
    assert len(positions) == len(set(positions)) > 0

    index.add(table(spark, rows[:1]))
    assert_matches_brute_force(
        remove_indexed_repeats(table(spark, [*rows, rows[0]]), index),
        [*rows, rows[0]],
        64,
    )


@pytest.mark.parametrize("text_bytes", [0, 10**9, 10**12, 10**14])
def test_sort_size_stays_bounded_as_corpus_grows(text_bytes):
    shards, batches = choose_index_shape(text_bytes, fewest_shards=8)
    assert (
        text_bytes / (shards * batches) <= SHARD_BYTES
        and 8 <= shards <= 100_000
        and batches <= 8
    )


def test_full_table_digests_match_brute_force(spark):
    documents = dicts(spark.read.parquet(f"{sample_dir()}/documents.parquet"))
    expected = [
        (
            row["doc_id"],
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for row, (size, spans, retained) in zip(
            documents, remove_repeated_spans([row["text"] for row in documents], 200)
        )
    ]
    assert sorted(
        collect_tuples(queries.remove_repeated_passages(spark, sample_dir()))
    ) == sorted(expected)


def test_handles_empty_input(spark):
    assert dicts(remove_repeats(table(spark, []), batches=1)) == []
