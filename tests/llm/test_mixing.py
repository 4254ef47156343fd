"""Tests for source mixing: water-filling target allocation and pivotal rounding."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from fieldpace.llm.mixing import pivotal_round, plan_mix, assign_cyclic_weights
from fieldpace.llm.queries import plan_source_mix
from tests.llm.corpus import make_document, make_edge_case_documents, sample_dir, table
from tests.support.tables import dicts, collect_tuples


def test_pivotal_round_is_unbiased_and_preserves_weighted_sum():
    expected = np.array([0.3, 1.3, 0.5, 2.0, 0.9, 0.4])
    sizes = np.array([50, 7, 20, 9, 1, 0])
    rng = np.random.default_rng(0)
    partially_rounded = pivotal_round(expected, sizes, rng, finish=False)
    assert (
        partially_rounded @ sizes == pytest.approx(expected @ sizes)
        and np.count_nonzero(partially_rounded % 1) <= 1
    )
    samples = np.array(
        [pivotal_round(expected, sizes, rng, finish=True) for _ in range(8_000)]
    )
    assert samples.mean(axis=0) == pytest.approx(expected, abs=0.025)
    assert (np.abs(samples @ sizes - expected @ sizes) < 50).all() and (
        np.abs(samples - expected) < 1
    ).all()


def test_redistributes_excess_and_meets_targets_with_deep_reduction_tree(spark):
    rng, rows = random.Random(0), []
    for source, num_words in {"Z": 1_000, "a": 4_000, "é": 9_000, None: 26_000}.items():
        for _ in range(num_words // 40):
            size = rng.randint(0, 40)
            rows += [
                make_document(len(rows) + i, "w " * n, source=source)
                for i, n in enumerate((size, 40 - size))
            ]
    documents_df = table(spark, rows)
    weights_df = assign_cyclic_weights(documents_df, (5, 2, 1))
    assert collect_tuples(weights_df) == [(None, 5), ("Z", 5), ("a", 2), ("é", 1)]

    plan_df = plan_mix(documents_df, weights_df, 1.5, 2, fan_in=16)
    sampled_sizes, targets = Counter(), {}
    for row in dicts(plan_df):
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert targets == pytest.approx(
        {"Z": 2_000, "a": 8_000, "é": 50_000 / 6, None: 250_000 / 6}
    )
    assert sampled_sizes == pytest.approx(targets, abs=40)
    assert collect_tuples(
        plan_mix(table(spark, rows[::-1]).repartition(5), weights_df, 1.5, 2, fan_in=16)
    ) == collect_tuples(plan_df)


def test_handles_edge_case_rows_and_missing_source_weight(spark, nothing_is_small):
    weights_df = spark.createDataFrame([("web", 1)], "source string, weight int")
    plan_df = plan_mix(table(spark, make_edge_case_documents()), weights_df, 3.0, 2)
    assert Counter(
        collect_tuples(plan_df, "source", "source_size", "target", "copies")
    ) == {
        ("web", 25_480, 50_960, 2): 10,
        (None, 80, 0, 0): 2,
    }


def _compute_redistributed_targets(source_sizes: Counter) -> dict[str, Fraction]:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * source_sizes.total() - sum(
            capped_targets.values()
        )
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_query_meets_exact_redistributed_targets(spark):
    documents = dicts(spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet"))
    word_counts = {
        row["doc_id"]: len((row["text"] or "").encode().split()) for row in documents
    }
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for row in documents:
        source_sizes[row["source"]] += word_counts[row["doc_id"]]
        max_doc_sizes[row["source"]] = max(
            max_doc_sizes[row["source"]], word_counts[row["doc_id"]]
        )
    targets = _compute_redistributed_targets(source_sizes)

    plan_rows = dicts(plan_source_mix(spark, sample_dir("sf0.01")))
    assert sorted((row["doc_id"], row["size"]) for row in plan_rows) == sorted(
        word_counts.items()
    )
    for row in plan_rows:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert (
            abs(row["copies"] - targets[source] / source_sizes[source]) < 1
            and row["taken"] == row["copies"] * row["size"]
        )
        sampled_sizes[source] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) < max_doc_sizes[source]
        for source, target in targets.items()
    )


def test_empty_input_returns_empty_plan(spark):
    assert (
        collect_tuples(
            plan_mix(
                table(spark, []), assign_cyclic_weights(table(spark, []), (1,)), 1.5, 2
            )
        )
        == []
    )
