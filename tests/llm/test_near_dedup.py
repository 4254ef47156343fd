"""Tests for HyperMinHash estimates, and for near-duplicate components against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from fieldpace.llm import hyperminhash, linking
from fieldpace.llm.near_dedup import find_near_duplicates
from tests.llm.brute_force import find_connected_components, word_shingles
from tests.llm.corpus import (
    make_document,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support.tables import collect_tuples


def build_sketches(hash_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(
        [hyperminhash.compute_registers(np.sort(hashes)) for hashes in hash_sets]
    ), np.array(list(map(len, hash_sets)))


@pytest.mark.parametrize("size, shared", [(30, 25), (5_000, 4_500), (5_000, 0)])
def test_corrected_jaccard_estimate_is_unbiased(size, shared):
    unions = np.random.default_rng(0).integers(
        0, 2**64, (2_000, 2 * size - shared), dtype=np.uint64
    )
    (a, a_sizes), (b, b_sizes) = build_sketches(unions[:, :size]), build_sketches(
        unions[:, -size:]
    )
    estimates = hyperminhash.estimate_jaccard(a, b, a_sizes, b_sizes)
    assert estimates.mean() == pytest.approx(
        shared / unions.shape[1], rel=0.004, abs=5e-5
    )
    if not shared:
        assert (a == b).mean() > 1e-4


def test_connected_components_match_brute_force(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr(linking, "SLICE_MEMBERS", 40)
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randint(0, 5), rng)
        for _ in range(250)
    ]
    variant = apply_random_edits(generate_text(1, 150), 5, rng)
    texts += [apply_random_edits(variant, rng.randint(0, 2), rng) for _ in range(40)]
    texts.append(generate_text(2, 150))
    texts.extend(apply_random_edits(texts[-1], 2, rng) for _ in range(25))
    # Sharing 17 of 20 shingles is exactly at the 85% threshold; 16 of 19 is just below it.
    texts += [
        generate_text(3, 24),
        generate_text(3, 21),
        generate_text(4, 23),
        generate_text(4, 20),
    ]
    texts += [
        "Two  Words",
        "two\twords\n",
        "two",
        "É a",
        "é a",
        "a\N{NO-BREAK SPACE}b",
        "a b",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    shingle_sets = dict(enumerate(map(word_shingles, texts)))
    expected = find_connected_components(shingle_sets, 85)
    result_df = find_near_duplicates(
        table(spark, [make_document(i, text) for i, text in enumerate(texts)]),
        percent=85,
    )
    assert collect_tuples(result_df) == [
        (i, len(shingle_sets[i]), expected[i], expected[i] == i) for i in shingle_sets
    ]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    result_df = find_near_duplicates(
        table(
            spark,
            [
                *rows,
                make_document(5, rows[9]["text"]),
                make_document(6, rows[3]["text"] + " more"),
            ],
        )
    )
    representatives = [
        (doc_id, doc_id, True)
        for doc_id in (-1, -2, -3, -4, -5, -6, -6, -7, -7, 5, None, None)
    ]
    expected = [*representatives, (None, 5, False), (6, -4, False)]
    assert Counter(
        collect_tuples(result_df, "doc_id", "component_id", "kept")
    ) == Counter(expected)
