"""Tests for exact top-k vector search against brute-force scoring of all pairs."""

from importlib import resources

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldpace.llm import queries, vector_search
from tests.llm.corpus import sample_dir
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.tables import collect_tuples


def vectors(spark, rows, element_type="long"):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).selectExpr("*", "'x' AS score")


def test_top_k_is_exact_with_coarse_quantization_many_shards_ties_and_duplicates(
    spark, nothing_is_small
):
    embeddings = np.random.default_rng(0).integers(-6, 7, (300, 6))
    embeddings[::3] = embeddings[0]
    vectors_df = vectors(spark, list(enumerate(embeddings.tolist())))
    expected = []
    for query_id in range(0, 300, 4):
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(embeddings @ embeddings[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert (
        collect_tuples(
            vector_search.top_k(
                vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, 2, block_rows=50
            )
        )
        == expected
    )


def test_bounds_prune_most_vectors_before_exact_scoring(spark):
    vectors_df = vectors(
        spark,
        list(enumerate(np.random.default_rng(0).normal(size=(2_000, 16)).tolist())),
        "double",
    )
    queries_df = vectors_df.limit(10).selectExpr(
        "vec_id AS query_id", "embedding AS query"
    )
    bounds = vector_search.scan_bounds(
        queries_df, vector_search.build_approximation_file(vectors_df, 1, 8), 1, 5, 100
    )
    assert 50 <= bounds.count() < 300


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
    ]
    vectors_df = vectors(
        spark,
        [
            (1, [1.0, 0.5]),
            (1, [1.0, 0.5]),
            (2, [0.5]),
            (2, [7.0]),
            (3, []),
            *invalid_rows,
        ],
        "double",
    )
    assert collect_tuples(
        vector_search.top_k(vectors_df.filter("vec_id IN (1, 7)"), vectors_df, 20)
    ) == [(1, 1, 2, 0.5), (1, 2, 3, 0.0)]
    assert (
        collect_tuples(
            vector_search.top_k(vectors_df.limit(0), vectors_df.limit(0), 20)
        )
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        vector_search.top_k(vectors_df, vectors_df, 0)


def test_query_matches_reference_sql(spark):
    statement = resources.read_text("fieldpace.llm", "nearest_vectors.sql")
    expected = run_sql(
        statement,
        sample_dir(),
        embeddings=pq.read_table(f"{sample_dir()}/embeddings.parquet"),
    )
    assert_same_rows(queries.nearest_vectors(spark, sample_dir()), expected)


def test_bounds_propagate_across_shards(spark, monkeypatch):
    """Scanning two blocks of two slices each in two parallel lanes keeps far fewer than `k` candidates per shard."""
    monkeypatch.setattr(vector_search, "_TASKS_PER_CORE", 1)
    embeddings = np.random.default_rng(3).integers(-20, 20, (600, 4))
    vectors_df = spark.createDataFrame(
        list(enumerate(embeddings.tolist())), "vec_id long, embedding array<long>"
    )
    num_queries, num_shards, k = 300, 60, 3
    approximations = vector_search.build_approximation_file(
        vectors_df, num_shards, bits=8
    )
    queries_df = vectors_df.filter(f"vec_id < {num_queries}").toDF("query_id", "query")
    candidate_pairs = {
        row[:2]
        for row in vector_search.scan_bounds(
            queries_df, approximations, num_shards, k, block_rows=150
        ).collect()
    }

    scores = embeddings[:num_queries] @ embeddings.T
    np.fill_diagonal(scores, scores.min() - 1)
    top_k_pairs = np.argwhere(scores >= np.sort(scores)[:, -k, None])
    assert set(map(tuple, top_k_pairs.tolist())) <= candidate_pairs
    assert len(candidate_pairs) < num_queries * num_shards * k / 5


def test_accepts_large_norm_vectors_and_raises_only_on_actual_overflow(spark):
    vectors_df = vectors(
        spark,
        [(0, [64, 0]), (1, [3_200_000_000, 0]), (2, [1, 1]), (3, [3_200_000_000, 1])],
    )
    assert collect_tuples(vector_search.top_k(vectors_df.limit(1), vectors_df, 1)) == [
        (0, 1, 1, 204_800_000_000)
    ]
    with pytest.raises(Exception, match="doesn't fit a long"):
        vector_search.top_k(vectors_df, vectors_df, 1)


def test_keeps_only_lowest_ids_when_all_scores_tie(spark):
    vectors_df = vectors(spark, [(vec_id, [7, vec_id]) for vec_id in range(2_000)])
    queries_df = spark.createDataFrame(
        [(1, [0, 0]), (-1, [3, 0])], "query_id long, query array<long>"
    )
    bounds = vector_search.scan_bounds(
        queries_df, vector_search.build_approximation_file(vectors_df, 1, 8), 1, 3, 100
    )
    assert collect_tuples(bounds) == [
        (-1, 0, 21),
        (-1, 1, 21),
        (-1, 2, 21),
        (1, 0, 0),
        (1, 2, 0),
        (1, 3, 0),
    ]
