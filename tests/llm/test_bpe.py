"""Tests for byte-pair encoding and round-trip decoding, using tiktoken as the reference."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldpace.llm import bpe, queries
from tests.llm.corpus import make_document, make_edge_case_documents, sample_dir, table
from tests.support.tables import dicts, collect_tuples

TOKENIZER = queries.load_tokenizer()
REFERENCE_ENCODING = tiktoken.Encoding(
    "test",
    pat_str=bpe.SPLIT_PATTERN,
    mergeable_ranks=TOKENIZER.ranks,
    special_tokens={},
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aeinrstéü漢", min_size=1, max_size=60))
def test_encode_word_matches_tiktoken(word):
    assert bpe.encode_word(
        word.encode(), TOKENIZER.ranks
    ) == REFERENCE_ENCODING.encode_ordinary(word)


def test_character_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        encoding = tiktoken.Encoding(
            "test", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        expected = encoding.decode(encoding.encode_ordinary(all_chars))
        assert not set(bpe.split_words(all_chars, regex.compile(char_class))) ^ set(
            expected
        )


def test_decode_avoids_shuffle_to_preserve_token_order(spark, nothing_is_small):
    decoded_df = bpe.decode(
        spark.range(3).selectExpr("array(int(id)) AS ids"), TOKENIZER
    )
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not regex.search(r"\bExchange|Sort", plan)


def test_edge_case_texts_round_trip_across_blocks(spark, many_partitions):
    texts = [
        "it's  I'LL\n\n x \t\r\n ",
        "<|endoftext|>",
        "🙂漢字\x00\x1c\x85\xa0½٣",
        "a" * 30_001,
        " " * 50,
        "\ufeff1234",
    ]
    rows = [
        make_document(i, text) for i, text in enumerate([*texts, "\u0558's"])
    ] + make_edge_case_documents()
    encoded_df = bpe.encode(table(spark, rows), TOKENIZER, block_bytes=500)
    decoded_rows = dicts(
        bpe.decode(encoded_df.withColumn("row", encoded_df["ids"]), TOKENIZER)
    )
    expected = [
        (
            row["doc_id"],
            tuple(REFERENCE_ENCODING.encode_ordinary(row["text"] or "")),
            row["text"] or "",
        )
        for row in rows
    ]
    assert Counter(
        (r["doc_id"], tuple(r["row"]), r["decoded"].decode()) for r in decoded_rows
    ) == Counter(expected)


def test_decode_maps_unknown_ids_to_replacement_character(spark):
    token_id = TOKENIZER.ranks[b"a"]
    ids_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [token_id, None, -5, token_id])],
        "`a.b` int, ids array<int>",
    )
    assert collect_tuples(bpe.decode(ids_df, TOKENIZER), "`a.b`", "decoded") == [
        (1, b""),
        (2, b""),
        (3, "a��a".encode()),
    ]
    assert dicts(bpe.decode(ids_df.limit(0), TOKENIZER)) == []


def test_encode_handles_all_empty_or_null_texts(spark):
    assert collect_tuples(
        bpe.encode(
            table(spark, [make_document(1, ""), make_document(2, None)]), TOKENIZER
        )
    ) == [(1, []), (2, [])]


def test_query_hashes_token_ids_and_decoded_bytes(spark):
    expected = []
    for row in pq.read_table(f"{sample_dir()}/documents.parquet").to_pylist():
        ids = REFERENCE_ENCODING.encode_ordinary(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"] or "")
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_tuples(queries.bpe_round_trip(spark, sample_dir())) == sorted(
        expected
    )
