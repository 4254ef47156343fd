"""Tests for the corpus pipeline stages on synthetic documents."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fieldpace.concurrency import run_concurrently
from fieldpace.llm.queries import load_tokenizer
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support.tables import dicts


@pytest.fixture(scope="module")
def results(spark):
    """Run each stage in isolation on edge-case rows and on empty input."""

    def run_stage(stage, rows):
        return stage(spark, table(spark, rows), "unused").toArrow()

    jobs = {
        (name, bool(rows)): partial(run_stage, stage, rows)
        for name, stage in corpus_pipeline.STAGES
        for rows in (make_edge_case_documents(), [])
    }
    return dict(zip(jobs, run_concurrently(spark, *jobs.values())))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_preserve_columns_and_handle_empty_input(results, name):
    expected_columns = (
        ["doc_id", "ids", "n_tokens"]
        if name == "byte_bpe"
        else SCHEMA.names + CONFLICTING_COLUMNS
    )
    assert (
        results[name, True].column_names
        == results[name, False].column_names
        == expected_columns
    )
    assert results[name, False].num_rows == 0
    assert all(
        row.get(column, "extra") == "extra"
        for row in results[name, True].to_pylist()
        for column in CONFLICTING_COLUMNS
    )


def test_stages_return_expected_doc_ids_for_edge_case_rows(results):
    output_ids = {
        name: Counter(results[name, True]["doc_id"].to_pylist())
        for name, _ in corpus_pipeline.STAGES
    }
    input_ids = Counter(row["doc_id"] for row in make_edge_case_documents())
    assert output_ids["quality_rules"] == input_ids - Counter([-1, -2, -3, None])
    assert (
        output_ids["line_dedup"]
        == output_ids["near_dedup"]
        == input_ids - Counter([-6])
    )
    assert input_ids <= output_ids["source_mixing"] <= input_ids + input_ids
    assert output_ids["byte_bpe"] == input_ids


def test_end_to_end_tokens_reflect_every_stage(spark, tmp_path):
    clean_texts = {i: generate_text(i, 120, 30) for i in range(20)}
    footer = "\n" + generate_text(99, 12)
    rows = [make_document(i, text + footer) for i, text in clean_texts.items()]
    # A document that is too short, an exact duplicate, and a duplicate with different line breaks.
    rows += [
        make_document(20, "short"),
        make_document(21, clean_texts[1]),
        make_document(22, generate_text(2, 120, 7)),
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")
    id_to_token = {rank: token for token, rank in load_tokenizer().ranks.items()}
    output_rows = dicts(corpus_pipeline.run(spark, str(tmp_path)))
    decoded_texts = {
        row["doc_id"]: b"".join(map(id_to_token.get, row["ids"])).decode()
        for row in output_rows
    }
    assert decoded_texts == clean_texts | {0: clean_texts[0] + footer}
    assert 29 <= len(output_rows) <= 31
