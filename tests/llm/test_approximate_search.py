"""Tests for collision-counting LSH search, using brute-force search as the reference."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldpace.llm import approximate_search, queries
from fieldpace.llm.approximate_search import approximate_top_k, build_index, search
from fieldpace.llm.collision_counting import (
    LSHConfig,
    TopKAccumulator,
    Shard,
    bits_meeting_threshold,
    build_sorted_projections,
)
from fieldpace.storage import Scratch
from tests.llm.corpus import sample_dir
from tests.support.tables import collect_tuples

RNG = np.random.default_rng(0)
DISTRIBUTIONS = {
    "uniform": RNG.normal(size=(6_000, 64)),
    "few dimensions": RNG.normal(size=(6_000, 3)),
    "many dimensions": RNG.normal(size=(6_000, 12)) @ RNG.normal(size=(12, 300)),
    "clusters": RNG.normal(size=(60, 32)).repeat(100, axis=0)
    + 0.2 * RNG.normal(size=(6_000, 32)),
    "narrow cone": 3 + RNG.normal(size=(6_000, 32)),
    "uneven lengths": RNG.normal(size=(6_000, 16)) * RNG.lognormal(size=(6_000, 1)),
}


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", "'x' AS score", "'x' AS shard", "'x' AS scale", "'x' AS `a.b`"
    )


def find_exact_neighbours(
    embeddings: np.ndarray, query_ids: np.ndarray, k: int
) -> set[tuple]:
    scores = embeddings[query_ids] @ embeddings.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, np.argsort(-scores, kind="stable"))
        for vec_id in row[:k]
    }


def run_search(embeddings: np.ndarray, query_ids: np.ndarray) -> TopKAccumulator:
    shard = Shard(
        np.arange(len(embeddings)),
        embeddings,
        *build_sorted_projections(embeddings, LSHConfig()),
        LSHConfig(),
    )
    shard.search(
        query_ids, embeddings[query_ids], top_k := TopKAccumulator(len(query_ids), 10)
    )
    return top_k


def test_bitset_counting_matches_integer_counting():
    flags = RNG.random((32, 3, 192)) < RNG.random(192)
    for threshold in range(33):
        mask = bits_meeting_threshold(
            np.packbits(flags, axis=2).view(np.uint64), threshold
        )
        assert (
            np.unpackbits(mask.view(np.uint8), axis=1)
            == (flags.sum(axis=0) >= threshold)
        ).all()


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_meets_recall_target_across_distributions(shape):
    query_ids = np.arange(0, 6_000, 50)
    top_k = run_search(DISTRIBUTIONS[shape], query_ids)
    expected = find_exact_neighbours(DISTRIBUTIONS[shape], query_ids, 10)
    assert len(expected & set(zip(query_ids[top_k.query], top_k.vec_id))) >= 0.95 * len(
        expected
    )


def test_verifies_only_candidates_with_high_collision_counts():
    query_ids = np.arange(0, 6_000, 50)
    for shape, max_fraction in (("uniform", 0.25), ("clusters", 0.02)):
        unit_vectors = DISTRIBUTIONS[shape] / np.linalg.norm(
            DISTRIBUTIONS[shape], axis=1, keepdims=True
        )
        assert run_search(unit_vectors, query_ids).verified < max_fraction * len(
            query_ids
        ) * len(unit_vectors)


@pytest.mark.parametrize("scale", [1e-160, 1, 1e153])
def test_fast_dot_product_pruning_preserves_results_with_near_ties(scale, monkeypatch):
    """The dot products of a vector's permutations with a constant vector differ only by rounding error."""
    rng = np.random.default_rng(1)
    query_ids = np.arange(0, 900, 50)
    embeddings = scale * rng.permuted(np.tile(rng.random(48), (900, 1)), axis=1)
    embeddings[0] = scale / 3
    pruned = run_search(embeddings, query_ids)
    monkeypatch.setattr(
        Shard, "_contenders", lambda shard, query, norm, candidates, *_: candidates
    )
    unpruned = run_search(embeddings, query_ids)
    assert (pruned.vec_id.tolist(), pruned.score.tolist()) == (
        unpruned.vec_id.tolist(),
        unpruned.score.tolist(),
    )


def test_query_meets_recall_target_and_returns_exact_scores(spark):
    table = pq.read_table(f"{sample_dir('sf0.1')}/embeddings.parquet").sort_by("vec_id")
    embeddings = np.array(table["embedding"].to_pylist())
    query_ids = np.arange(0, table.num_rows, 20)
    result_df = queries.approximate_neighbours(spark, sample_dir("sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = collect_tuples(result_df)
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == np.cumsum(embeddings[query_id] * embeddings[vec_id])[-1]
        for query_id, _, vec_id, score in actual
    )
    assert len(
        find_exact_neighbours(embeddings, query_ids, 20)
        & {(row[0], row[2]) for row in actual}
    ) >= 0.98 * len(actual)


def test_searches_saved_multi_shard_index_with_a_third_of_rows_tied(
    spark, tmp_path, many_partitions
):
    embeddings = DISTRIBUTIONS["uneven lengths"][:900].copy()
    query_ids = np.arange(0, 900, 10)
    embeddings[::3] = 1_000 * embeddings[0]
    df = vectors(spark, list(enumerate(embeddings.tolist())))
    with Scratch(spark) as scratch:
        build_index(df, scratch, shard_rows=64).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    shards = [ids for (ids,) in collect_tuples(index_df, "vec_ids")]
    assert sorted(sum(shards, [])) == list(range(900)) and max(map(len, shards)) < 128

    actual = collect_tuples(search(index_df, df.filter("vec_id % 10 = 0"), 5))
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id == 30] == [
        0,
        3,
        6,
        9,
        12,
    ]
    assert len(
        find_exact_neighbours(embeddings, query_ids, 5)
        & {(row[0], row[2]) for row in actual}
    ) >= 0.9 * 5 * len(query_ids)
    shuffled_df = df.repartition(5)
    assert (
        collect_tuples(
            approximate_top_k(
                shuffled_df.filter("vec_id % 10 = 0"), shuffled_df, 5, shard_rows=64
            )
        )
        == actual
    )


def test_large_query_sets_run_in_batches_that_release_index_shuffle_files(
    spark, monkeypatch
):
    df = vectors(spark, list(enumerate(DISTRIBUTIONS["clusters"][::10].tolist())))
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    original_search = approximate_search._search_wave
    files_before = []

    def search_spy(*args):
        files_before.append(
            set(
                re.findall(
                    r"shuffle_\w+\.data", disk_block_manager.getAllFiles().mkString(" ")
                )
            )
        )
        return original_search(*args)

    with Scratch(spark) as scratch:
        index_df = scratch.stage(build_index(df, scratch, shard_rows=64))
        unbatched = collect_tuples(search(index_df, df, 5))
        monkeypatch.setattr(approximate_search, "BLOCK_VALUES", 150 * 32)
        monkeypatch.setattr(approximate_search, "_search_wave", search_spy)
        assert (
            collect_tuples(search(index_df, df, 5)) == unbatched
            and len(unbatched) == 5 * 600
        )
    assert len(files_before) == 4
    # Spark deletes shuffle files asynchronously, so the previous batch's files may still exist.
    assert not (files_before[1] - files_before[0]) & files_before[3]


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan]),
        (8, [-np.inf]),
        (9, []),
        (10, [0.0, -0.0]),
    ]
    valid_rows = [
        (1, [1.0, 0.5]),
        (1, [1.0, 0.5]),
        (2, [0.5]),
        (2, [7.0]),
        (3, [0.0, 0.0, 1e-200]),
        (4, [-1e200]),
    ]
    df = vectors(spark, [*valid_rows, (11, [-1e200]), *invalid_rows])
    assert collect_tuples(
        approximate_top_k(df.filter("vec_id IN (1, 3, 4, 7, 10)"), df, 20)
    ) == [
        *[(1, 1, 2, 0.5), (1, 2, 3, 0.0), (1, 3, 4, -1e200), (1, 4, 11, -1e200)],
        *[(3, rank, vec_id, 0.0) for rank, vec_id in enumerate([1, 2, 4, 11], 1)],
        *[(4, 1, 11, np.inf), (4, 2, 3, 0.0), (4, 3, 2, -5e199), (4, 4, 1, -1e200)],
    ]
    assert collect_tuples(approximate_top_k(df, df.limit(0), 20)) == []
    assert collect_tuples(approximate_top_k(df.limit(0), df, 20)) == []
    with pytest.raises(ValueError, match="power of two"):
        LSHConfig(lines=100)
