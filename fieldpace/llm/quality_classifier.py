"""Score document quality from text features and site-level priors using hierarchical empirical Bayes.

A logistic regression on text statistics and lexical features gives each document a likelihood ratio of being good.
Its prior comes from the other documents under the same URL path, shrunk toward the rest of the host, which is in turn
shrunk toward the corpus mean. The shrinkage at each level is estimated from the between-group variance, so a host
with only a few pages has little influence unless quality varies widely across hosts.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    sqrt,
    try_divide,
    xxhash64,
)

from fieldpace.llm import lexicon
from fieldpace.llm.text import text_or_empty
from fieldpace.llm.text_statistics import text_ratios, text_statistics
from fieldpace.operators.groups import broadcast_if_small, skew_safe_join
from fieldpace.storage import Scratch, stage

MAX_TRAINING_ROWS = 50_000
# Bounds on the prior strength, as a pseudo-count of documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 1.0, 1e6
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50
_HOST_AND_FOLDER_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    urls: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each row of `documents` (`doc_id`, `text`), returning the `with_site_posteriors` columns and `kept`.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad); `urls` has `doc_id` and `url`. Other columns are
    ignored. The classifier and its n-gram counts are fitted on at most `max_training_rows` labelled ids, sampled
    by hash. All other statistics cover every document. A document is kept if its `quality` is at least 0.5.

    Null text is treated as empty, and texts are not truncated. Null labels are ignored. Multiple labels for an id
    are averaged, and the minimum of its URLs is used. Null ids match no label or URL. Duplicate rows are all counted
    and get the same result. With no labels, every document scores 0.5. Empty input returns an empty DataFrame.
    """
    with Scratch(documents.sparkSession) as scratch:
        doc_labels = (
            labels.groupBy("doc_id")
            .agg(avg(col("quality").cast("double")).alias("label"))
            .dropna()
        )
        features = scratch.stage(
            _extract_features(documents, doc_labels, max_training_rows, scratch)
        )
        features = features.select("doc_id", "trained", "lexical", "n.*")
        doc_urls = urls.groupBy("doc_id").agg(F.min("url").alias("url"))
        # Exclude null ids from the joins: they never match and would all be shuffled to one partition.
        joined = (
            features.filter(col("doc_id").isNotNull())
            .join(doc_labels, "doc_id", "left")
            .join(doc_urls, "doc_id", "left")
        )
        all_rows = scratch.stage(
            joined.unionByName(
                features.filter(col("doc_id").isNull()), allowMissingColumns=True
            )
        )

        log_odds, base_log_odds = _fit_logistic_regression(
            all_rows.filter("trained"), max_training_rows
        )
        url = text_or_empty("url")
        scored = all_rows.select(
            "doc_id",
            lower(regexp_extract(url, _HOST_AND_FOLDER_PATTERN, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_FOLDER_PATTERN, 2).alias("path"),
            (log_odds - base_log_odds).alias("evidence"),
            coalesce("label", _sigmoid(log_odds)).alias("goodness"),
        )
        return with_site_posteriors(stage(scored)).withColumn(
            "kept", col("quality") >= 0.5
        )


def with_site_posteriors(scored: DataFrame) -> DataFrame:
    """Combine each document's text evidence with its host and path posteriors.

    Returns `doc_id`, `host`, `path`, `evidence`, `host_quality`, `path_quality` and the final probability `quality`.

    In `scored`, `evidence` is the text's log likelihood ratio, and `goodness` is the document's contribution to its
    site's statistics: its label if present, otherwise the predicted probability. To avoid double counting, the host
    posterior excludes the current path, and the path posterior excludes the current document. Documents with an
    empty host fall back to the corpus prior.
    """
    soft_label = col("goodness")
    (corpus_prior,) = scored.agg(
        (coalesce(F.sum(soft_label), lit(0)) + 1) / (F.count("*") + 2)
    ).first()
    with_host = scored.filter(col("host") != "")
    aggregates = [
        F.count("*").alias("n"),
        F.sum(soft_label).alias("good"),
        F.sum(soft_label * soft_label).alias("squares"),
    ]
    path_stats = stage(with_host.groupBy("host", "path").agg(*aggregates))
    host_stats = stage(
        path_stats.groupBy("host").agg(
            *(F.sum(name).alias(name) for name in ("n", "good", "squares"))
        )
    )

    host_strength = _estimate_prior_strength(host_stats, lit(corpus_prior))
    host_totals = host_stats.select(
        "host", col("n").alias("host_n"), col("good").alias("host_good")
    )
    host_posterior = _posterior_mean(
        lit(corpus_prior),
        host_strength,
        col("host_good") - col("good"),
        col("host_n") - col("n"),
    )
    path_stats = stage(
        skew_safe_join(path_stats, host_totals, ["host"], ["path"]).select(
            *path_stats.columns, host_posterior.alias("host_quality")
        )
    )
    path_strength = _estimate_prior_strength(path_stats, col("host_quality"))

    path_posterior = _posterior_mean(
        col("host_quality"), path_strength, col("good") - soft_label, col("n") - 1
    )
    joined = skew_safe_join(
        scored, path_stats, ["host", "path"], ["doc_id", "evidence"], "left"
    )
    joined = joined.withColumn("path_quality", path_posterior).fillna(
        corpus_prior, ["host_quality", "path_quality"]
    )
    quality = _sigmoid(
        col("evidence") + log("path_quality") - log(1 - col("path_quality"))
    )
    return joined.select(
        "doc_id",
        "host",
        "path",
        "evidence",
        "host_quality",
        "path_quality",
        quality.alias("quality"),
    )


def _posterior_mean(
    prior: Column, strength: float, positives: Column, count: Column
) -> Column:
    """Return the mean of a beta posterior."""
    return (strength * prior + positives) / (strength + count)


def _estimate_prior_strength(group_stats: DataFrame, prior: Column) -> float:
    """Estimate the strength (pseudo-count) of a beta prior by the method of moments.

    The intraclass correlation is 1 / (strength + 1). The within-group covariance around the prior is computed from
    each group's sums. Groups are weighted by the square root of their size so that no large group dominates.
    """
    n = col("n").cast("double")
    positives = col("good")
    squared_deviations = col("squares") - 2 * prior * positives + n * prior * prior
    covariance = (F.pow(positives - n * prior, 2) - squared_deviations) / (n * (n - 1))
    correlation_expr = try_divide(
        F.sum(sqrt(n) * covariance), F.sum(sqrt(n) * prior * (1 - prior))
    )
    (correlation,) = group_stats.filter(n > 1).agg(correlation_expr).first()
    if correlation is None or correlation <= 0:
        return _MOST_STRENGTH
    return min(max(1 / correlation - 1, _LEAST_STRENGTH), _MOST_STRENGTH)


def _extract_features(
    documents: DataFrame, doc_labels: DataFrame, max_ids: int, scratch: Scratch
) -> DataFrame:
    """Return each row's `doc_id`, text statistics `n`, `lexical` features and training set flag `trained`."""
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    training_labels = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_ids)
    )
    training_labels = broadcast_if_small(scratch.stage(training_labels))
    ngram_counts = lexicon.count_ngrams_by_label(texts.join(training_labels, "doc_id"))
    return texts.join(training_labels, "doc_id", "left").select(
        "doc_id",
        text_statistics(col("text")).alias("n"),
        lexicon.lexical_features(
            documents.sparkSession, ngram_counts, col("text"), col("label")
        ).alias("lexical"),
        col("label").isNotNull().alias("trained"),
    )


def _build_feature_columns() -> list[Column]:
    """Build the feature expressions. Square roots of the ratios help the model distinguish small values from zero."""
    ratios = list(text_ratios().values())
    n_words = col("n_words")
    lexical = [col("lexical")[i] for i in range(lexicon.N_FEATURES)]
    return [
        *ratios,
        *map(sqrt, ratios),
        log1p(n_words),
        1 / sqrt(n_words + 1),
        log1p("n_lines"),
        *lexical,
    ]


def _fit_logistic_regression(
    labelled: DataFrame, max_rows: int
) -> tuple[Column, float]:
    """Fit a ridge logistic regression and return its log odds expression and the training labels' base log odds."""
    features = _build_feature_columns()
    sampling_key = xxhash64("doc_id", "n_words", "word_chars")
    sample = (
        labelled.orderBy(sampling_key)
        .limit(max_rows)
        .select("label", *features)
        .toArrow()
    )
    if not sample.num_rows:
        return lit(0.0), 0.0
    labels, *columns = (column.to_numpy() for column in sample.columns)
    values = np.column_stack(columns)
    means = values.mean(axis=0)
    scales = np.maximum(values.std(axis=0), 1e-3)
    design = np.column_stack([(values - means) / scales, np.ones(len(values))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / scales
    terms = [
        feature * coefficient
        for feature, coefficient in zip(features, coefficients.tolist())
    ]
    base_log_odds = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    return (
        _balanced_sum(terms) + float(weights[-1] - coefficients @ means),
        base_log_odds,
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum `terms` as a balanced expression tree, since Spark is slow on a long chain of additions."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
