"""Tests for fuzzy line deduplication, using brute-force pairwise comparison as the reference."""

import random
from collections import Counter

from pyspark.sql.functions import col

from fieldpace.llm import line_dedup
from fieldpace.llm.line_dedup import compute_num_bands, dedup_lines
from fieldpace.llm.linking import JaccardSimilarity
from tests.llm.brute_force import remove_similar_lines
from tests.llm.corpus import (
    make_document,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support.tables import collect_tuples


def test_keeps_first_line_of_each_connected_component(spark, many_partitions):
    rng = random.Random(0)
    lines = [
        apply_random_edits(generate_text(seed, 50), rng.randint(0, 5), rng)
        for seed in range(2)
        for _ in range(100)
    ]
    lines.append(generate_text(5, 40))
    lines.extend(apply_random_edits(lines[-1], 1, rng) for _ in range(20))
    lines += [generate_text(seed, 12) for seed in range(10, 60)] + [
        "Hi",
        " Hi\r",
        "Ho",
        "",
        " ",
        "la " * 300,
        "la " * 200,
    ]
    lines += [
        "🙂漢字" * 3 + generate_text(7, 20),
        "🙂漢字" * 3 + generate_text(7, 20) + "!",
    ]
    rng.shuffle(lines)
    texts = {i: "\n".join(lines[i::40]) for i in range(40)}
    deduped_df = dedup_lines(
        table(spark, [make_document(*row) for row in texts.items()]), miss_rate=1e-6
    )
    assert dict(collect_tuples(deduped_df, "doc_id", "text")) == remove_similar_lines(
        texts, 80
    )


def test_duplicate_rows_do_not_drop_similarity_edges(spark):
    rng = random.Random(0)
    texts = dict(
        enumerate(
            apply_random_edits(generate_text(seed, 50), rng.randint(0, 5), rng)
            for seed in range(6)
            for _ in range(100)
        )
    )
    rows = [
        make_document(*row)
        for row in texts.items()
        for _ in range([100, 1, 2, 3, 2, 1, 2, 1][row[0] % 8])
    ]
    actual = collect_tuples(
        dedup_lines(table(spark, rows), miss_rate=1e-6), "doc_id", "text"
    )
    assert actual == sorted(remove_similar_lines(texts, 80).items())


def test_default_bands_find_pairs_at_similarity_threshold(spark):
    """Each pair is a line of 5 to 1,000 shingles and the prefix containing 80% of them."""
    rng, rows = random.Random(1), []
    for pair_id in range(3_000):
        suffix_len = rng.choice([1, 2, 5, 13, 20, 40, 45, 200])
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5 * suffix_len + 7))
        rows += [(pair_id, 0, 0, line), (pair_id, 0, 1, line[:-suffix_len])]
    lines_df = spark.createDataFrame(
        rows, "doc_key long, text_key long, line_no int, line string"
    )
    lines_df = lines_df.selectExpr(
        "*", "doc_key AS high", "line_no AS low", "1 AS copies"
    )
    buckets = [
        set(row[-1])
        for row in collect_tuples(
            line_dedup._with_lsh_buckets(lines_df, compute_num_bands(80, 0.002))
        )
    ]
    assert sum(bool(a & b) for a, b in zip(buckets[::2], buckets[1::2])) >= 0.99 * 3_000
    assert not any(a & b for a, b in zip(buckets[::2], buckets[2::2]))


def test_lsh_bucketing_uses_codegen_and_skips_empty_signature_half(spark, capsys):
    key_columns = (
        col("id").alias(name)
        for name in ("doc_key", "text_key", "line_no", "high", "low", "copies")
    )
    bucketed_df = line_dedup._with_lsh_buckets(
        spark.range(2).select(*key_columns, col("id").cast("string").alias("line")), 12
    )
    bucketed_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert [len(buckets) for *_, buckets in collect_tuples(bucketed_df)] == [6, 6]


def test_jaccard_threshold_is_exact_and_evaluates_intersection_once(spark):
    counts = [
        (shared, sizes) for sizes in range(40) for shared in range(sizes // 2 + 1)
    ] + [(4 * 10**8, 9 * 10**8)]
    meets_threshold = JaccardSimilarity(80, None, None).reached(
        col("shared"), col("sizes")
    )
    actual = collect_tuples(
        spark.createDataFrame(counts, "shared int, sizes int").filter(meets_threshold)
    )
    assert actual == sorted(
        (shared, sizes)
        for shared, sizes in counts
        if 100 * shared >= 80 * (sizes - shared)
    )
    assert str(meets_threshold).count("shared") == 1


def test_preserves_edge_case_rows_and_removes_duplicate_rows(spark):
    rows = make_edge_case_documents()
    actual = collect_tuples(
        dedup_lines(table(spark, [*rows, make_document(1, "same\n\nsame")])),
        "doc_id",
        "n_removed",
        "text",
    )
    assert Counter(actual) == Counter(
        {(row["doc_id"], 0, row["text"]) for row in rows} | {(1, 1, "same\n")}
    )
