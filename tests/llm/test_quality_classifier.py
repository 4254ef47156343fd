"""Tests for the quality classifier's held-out accuracy and the effect of site priors on its predictions."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from fieldpace.llm import lexicon, queries
from fieldpace.llm.quality_classifier import (
    _estimate_prior_strength,
    classify_quality,
    with_site_posteriors,
)
from fieldpace.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    sample_dir,
    table,
)
from tests.support.tables import dicts, collect_tuples


def test_predicts_held_out_labels(spark, tmp_path):
    for name in ("documents", "pages"):
        (tmp_path / f"{name}.parquet").symlink_to(
            f"{sample_dir('sf0.01')}/{name}.parquet"
        )
    labels = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    labels.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    predictions = dict(
        collect_tuples(queries.classify_quality(spark, str(tmp_path)), "doc_id", "kept")
    )
    held_out = collect_tuples(labels.filter("doc_id % 2 = 1"), "doc_id", "quality")
    for quality, min_accuracy in ((1, 0.97), (0, 0.85)):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id, label in held_out
                    if label == quality
                ]
            )
            >= min_accuracy
        )


def test_distinguishes_prose_from_gibberish_with_identical_statistics(spark):
    rng = random.Random(0)
    vocabulary = generate_text(0, 400).split()
    rows = []
    for i in range(120):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(60, 200)))
        # Generate synthetic gibberish by applying a different substitution cipher to each text.
        cipher = str.maketrans(
            string.ascii_lowercase, "".join(rng.sample(string.ascii_lowercase, 26))
        )
        rows += [
            make_document(2 * i, text.translate(cipher)),
            make_document(2 * i + 1, text),
        ]
    documents = table(spark, rows)
    assert (
        documents.select(floor(col("doc_id") / 2), text_statistics(col("text")))
        .distinct()
        .count()
        == 120
    )

    labels = spark.range(160).selectExpr("id AS doc_id", "id % 2 AS quality")
    empty_urls = spark.createDataFrame([], "doc_id long, url string")
    result = classify_quality(documents, labels, empty_urls, max_training_rows=100)
    assert sorted(collect_tuples(result, "doc_id", "kept")) == [
        (i, i % 2 == 1) for i in range(240)
    ]


def test_training_features_use_leave_one_out_counts(spark):
    rows = [
        ("the wheat is ripe", 1.0),
        ("buy the wheat now", 0.0),
        ("The wheat is sown, the wheat is.", 0.75),
    ]
    full_counts, leave_one_out_counts = (
        lexicon.count_ngrams_by_label(
            spark.createDataFrame(subset, "text string, label double")
        )
        for subset in (rows, rows[:2])
    )
    assert lexicon.compute_features(rows[2][0], full_counts, 0.75) == pytest.approx(
        lexicon.compute_features(rows[2][0], leave_one_out_counts)
    )
    assert lexicon.compute_features(
        "ripe wheat", leave_one_out_counts
    ) == pytest.approx([np.log(2), np.log(2) / 2, 0, 0])


def _compute_pairwise_strength(groups: list[tuple[np.ndarray, float]]) -> float:
    covariance_sum = variance_sum = 0.0
    for values, prior in groups:
        if len(values) > 1:
            products = np.outer(values - prior, values - prior)[
                ~np.eye(len(values), dtype=bool)
            ]
            covariance_sum += np.sqrt(len(values)) * products.mean()
            variance_sum += np.sqrt(len(values)) * prior * (1 - prior)
    return variance_sum / covariance_sum - 1


def test_posteriors_match_per_document_reference(spark):
    rng = np.random.default_rng(1)
    hosts = rng.geometric(0.12, 600) % 25
    paths = rng.integers(0, 4, 600)
    evidence = rng.normal(size=600)
    positive_rates = (
        0.6 * rng.random(25)[hosts] + 0.4 * rng.integers(0, 2, (25, 4))[hosts, paths]
    )
    scores = np.where(
        rng.random(600) < 0.5, rng.random(600) < positive_rates, positive_rates
    )

    corpus_prior = (scores.sum() + 1) / 602
    host_strength = _compute_pairwise_strength(
        [(scores[hosts == host], corpus_prior) for host in set(hosts)]
    )
    sites = {}
    for host, path in set(zip(hosts, paths)):
        other_path_scores = scores[(hosts == host) & (paths != path)]
        prior = (host_strength * corpus_prior + other_path_scores.sum()) / (
            host_strength + len(other_path_scores)
        )
        sites[host, path] = scores[(hosts == host) & (paths == path)], prior
    path_strength = _compute_pairwise_strength(list(sites.values()))
    expected = []
    for site, doc_score, likelihood_ratio in zip(
        zip(hosts, paths), scores, np.exp(evidence)
    ):
        site_scores, prior = sites[site]
        doc_prior = (path_strength * prior + site_scores.sum() - doc_score) / (
            path_strength + len(site_scores) - 1
        )
        expected.append(
            doc_prior
            * likelihood_ratio
            / (doc_prior * likelihood_ratio + 1 - doc_prior)
        )

    rows = list(
        zip(
            range(600),
            map(str, hosts),
            map(str, paths),
            evidence.tolist(),
            scores.tolist(),
        )
    )
    scored = spark.createDataFrame(
        rows, "doc_id long, host string, path string, evidence double, goodness double"
    )
    assert dict(
        collect_tuples(with_site_posteriors(scored), "doc_id", "quality")
    ) == pytest.approx(dict(enumerate(expected)))


def test_sparse_sites_shrink_toward_corpus_prior_and_paths_toward_host(
    spark, nothing_is_small
):
    sites = {
        ("spam", ""): [0.0] * 60,
        ("tiny", ""): [0.0],
        ("news", "world"): [1.0] * 60,
        ("news", "ads"): [0.0] * 10,
    }
    sites |= {
        ("news", "new"): [],
        ("unseen", ""): [],
        ("", ""): [],
        ("wiki", ""): [1.0] * 60,
    }
    rows = [
        (None, *site, 0.0, score)
        for site, site_scores in sites.items()
        for score in site_scores
    ]
    rows += [(1, *site, 0.0, 0.5) for site in sites] + [(2, "spam", "", 12.0, 1.0)]
    scored = spark.createDataFrame(
        rows, "doc_id long, host string, path string, evidence double, goodness double"
    )
    quality = {
        (r["doc_id"], r["host"], r["path"]): r["quality"]
        for r in dicts(with_site_posteriors(scored))
    }
    ascending_sites = [
        ("spam", ""),
        ("tiny", ""),
        ("unseen", ""),
        ("news", "new"),
        ("news", "world"),
    ]
    assert all(
        quality[1, *worse] < quality[1, *better]
        for worse, better in zip(ascending_sites, ascending_sites[1:])
    )
    assert quality[1, "news", "ads"] < 0.5 < quality[2, "spam", ""]
    assert quality[1, "", ""] == pytest.approx(quality[1, "unseen", ""])


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    positive_counts = rng.binomial(20, rng.beta(7, 3, 3_000)).astype(float).tolist()
    groups = spark.createDataFrame(
        [(20, count, count) for count in positive_counts],
        "n long, good double, squares double",
    )
    assert _estimate_prior_strength(groups, lit(0.7)) == pytest.approx(10, rel=0.15)


def test_handles_edge_case_rows_and_empty_inputs(spark):
    labels = [(-1, 0), (-2, 0), (-5, 1), (-5, 1), (-6, None), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    urls = [
        (-5, "https://me@WWW.Example.org:80/a/b?c"),
        (-6, "example.org/page"),
        (-7, None),
        (None, "x"),
    ]
    urls = spark.createDataFrame(urls, "doc_id long, url string")
    result = classify_quality(table(spark, make_edge_case_documents()), labels, urls)
    assert result.filter("quality BETWEEN 0 AND 1").count() == len(
        make_edge_case_documents()
    )
    assert collect_tuples(result.filter("host <> ''"), "host", "path") == [
        *[("example.org", "")] * 2,
        ("example.org", "a"),
    ]
    assert set(
        collect_tuples(
            classify_quality(
                table(spark, make_edge_case_documents()), labels.limit(0), urls
            ),
            "quality",
        )
    ) == {(0.5,)}
    assert collect_tuples(classify_quality(table(spark, []), labels, urls)) == []
