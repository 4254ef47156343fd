"""Tests for text statistics, quantile sketches and adaptive thresholds. The low-quality texts are synthetic."""

import math
import random
from functools import cache
from importlib import resources

import numpy as np
import pyarrow.parquet as pq

from fieldpace.llm import quantile_sketches, queries
from fieldpace.llm.quality_rules import QualityRules, Rule, evaluate_quality_rules
from fieldpace.llm.text_statistics import RATIOS, text_statistics
from tests.llm.brute_force import compute_text_counts
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    sample_dir,
    table,
)
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.tables import dicts, evaluate_column_function, collect_tuples


def test_text_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "🙂", "#|", " ", " ", " ", "\n", "\x0b", "\r", "\xa0"]
    texts = [
        "",
        "a a a",
        "a a a a",
        generate_text(1, 30_000, 9),
        *("".join(rng.choices(fragments, k=90)) for _ in range(300)),
    ]
    for text, counts in zip(
        texts, evaluate_column_function(spark, text_statistics, texts)
    ):
        assert compute_text_counts(text).items() <= counts.asDict().items()


def test_merged_sketches_estimate_global_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(size=3_000), np.zeros(1_000))
    rows = [(0, i % 7, value) for i, value in enumerate(values.tolist())]
    rows = spark.createDataFrame(rows, ["all", "part", "value"])
    merged = quantile_sketches.merge(
        quantile_sketches.build_sketches(rows, ["all", "part"], "value"), ["all"]
    )
    [(_, count, low, high)] = collect_tuples(
        quantile_sketches.estimate_quantiles(merged, ["all"], low=0.25, high=0.9)
    )
    assert (count, low) == (4_000, 0)
    assert (
        1
        <= high / np.quantile(values, 0.9, method="inverted_cdf")
        < quantile_sketches.BUCKET_RATIO
    )


def test_thresholds_adapt_per_cohort_and_small_cohorts_shrink_toward_language(
    spark, nothing_is_small
):
    def generate_markup_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", "| ")

    rows = [make_document(i, generate_text(i, 100)) for i in range(60)]
    rows += [
        make_document(i, generate_markup_text(i), "de", "manuals")
        for i in range(100, 160)
    ]
    rows += [
        make_document(200, generate_markup_text(200)),
        make_document(201, generate_markup_text(201), "en", "rare"),
    ]
    rows += [
        make_document(202, generate_markup_text(202), "de", "rare"),
        make_document(203, generate_text(203, 100).upper()),
    ]
    rows += [
        make_document(204, generate_text(204, 49)),
        make_document(205, generate_text(205, 50)),
        make_document(206, "buy it now " * 40),
    ]
    result = evaluate_quality_rules(table(spark, rows + make_edge_case_documents()))
    assert result.count() == len(rows + make_edge_case_documents())
    rejected = result.filter("NOT kept")
    assert collect_tuples(rejected.filter("base_failed"), "doc_id") == [
        (None,),
        (-3,),
        (-2,),
        (-1,),
        (204,),
        (206,),
    ]
    assert collect_tuples(
        rejected.filter("NOT base_failed"), "doc_id", "broken_rules"
    ) == [
        (200, ["symbols"]),
        (201, ["symbols"]),
        (203, ["capitals"]),
    ]


def test_rule_results_match_sort_based_reference(spark):
    documents = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    # Use a small `reach` so that many documents fall near a threshold.
    result = evaluate_quality_rules(documents, QualityRules(reach=0.5))
    rows = dicts(
        result.join(documents.select("doc_id", "lang", "source"), "doc_id").filter(
            "NOT base_failed"
        )
    )

    def get_metric(row: dict, metric: str) -> float:
        return (
            row[RATIOS[metric][0]] / row[RATIOS[metric][1]]
            if metric in RATIOS
            else row[metric]
        )

    @cache
    def get_pooled_values(metric: str, *cohort: str) -> list[float]:
        cohort_values = [
            get_metric(row, metric)
            for row in rows
            if (row["lang"], row["source"])[: len(cohort)] == cohort
        ]
        bucket_edges = [
            value and 1.01 ** math.ceil(math.log(value) / math.log(1.01))
            for value in cohort_values
        ]
        parent_values = get_pooled_values(metric, *cohort[:-1]) if cohort else []
        return sorted(
            bucket_edges
            + [
                parent_values[-(-percentile * len(parent_values) // 100) - 1]
                for percentile in range(1, 100, 2)
                if parent_values
            ]
        )

    def is_within_thresholds(row: dict, ratio: str) -> bool:
        values, denominators = (
            get_pooled_values(metric, row["lang"], row["source"])
            for metric in (ratio, RATIOS[ratio][1])
        )
        q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        step = (6 if ratio == "repeated_words" else 1) / np.quantile(
            denominators, 0.02, method="inverted_cdf"
        )
        margin = 0.5 * (q3 - q1 + math.sqrt(step * (q3 + step)))
        return (
            (q1 - margin if ratio == "word_length" else 0)
            <= get_metric(row, ratio)
            <= q3 + margin
        )

    assert [row["kept"] for row in rows] == [
        all(is_within_thresholds(row, ratio) for ratio in RATIOS) for row in rows
    ]
    assert {rule for row in rows for rule in row["broken_rules"]} >= RATIOS.keys() - {
        "duplicate_lines"
    }


def test_rejects_low_quality_and_keeps_high_quality_documents(spark):
    labels = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    result = (
        queries.judge_quality(spark, sample_dir("sf0.01"))
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        result.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[0] == 0 and pass_rates[1] > 0.99


def test_threshold_is_inclusive(spark):
    rows = [make_document(i, generate_text(i, 60)) for i in range(9)] + [
        make_document(9, generate_text(9, 60) + "#")
    ]
    result = evaluate_quality_rules(
        table(spark, rows), QualityRules((Rule("symbols"),), reach=0)
    )
    assert collect_tuples(result.filter("NOT kept"), "doc_id") == [(9,)]


def test_query_matches_reference_sql(spark):
    statement = resources.read_text("fieldpace.llm", "text_counts.sql")
    expected = run_sql(
        statement,
        sample_dir(),
        documents=pq.read_table(f"{sample_dir()}/documents.parquet"),
    )
    assert_same_rows(
        queries.judge_quality(spark, sample_dir()).select(*expected.column_names),
        expected,
    )
