"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus exactly once.

1. Split blocks of texts into words (pre-tokens). Each block stores its distinct words and their positions.
2. Shuffle the words by hash, so that all requests for a word land in the same bucket, and encode them there.
3. Join the token ids back to their blocks and reassemble them by position.

Words are deduplicated within each block, so frequent words do not create hot keys. A block's requests to each
bucket are sent as one compressed packet, because one row per word would be several times the size of the text.
"""

import base64
import heapq
import math
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldpace.llm.arrays import iter_rows, get_values_and_offsets
from fieldpace.llm.text import text_or_empty
from fieldpace.storage import stage

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 16 << 20
# Every task gets a copy of the vocabulary. Public vocabularies are less than a tenth of this size.
MAX_VOCABULARY_BYTES = 32 << 20
# Code points that became letters or numbers after Unicode 16.0. tiktoken uses that version and treats them as
# unassigned, while the `regex` package recognizes them.
_POST_UNICODE_16_LETTERS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF "
    "18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 "
    "1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F "
    "2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_POST_UNICODE_16_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
_POST_UNICODE_16_RANGES = re.sub(
    r"(\w+) ?",
    lambda match: chr(int(match[1], 16)),
    f"{_POST_UNICODE_16_LETTERS} {_POST_UNICODE_16_NUMBERS}",
)
# Match a single wide range first, because it is much faster to scan for.
_POST_UNICODE_16_PATTERN = re.compile(
    f"[{min(set(_POST_UNICODE_16_RANGES) - {'-'})}-{max(_POST_UNICODE_16_RANGES)}](?<=[{_POST_UNICODE_16_RANGES}])"
)
# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
# Per-document overhead in a block, excluding the text.
_ROW_BYTES = 64
# Decoding looks up this many consecutive ids per row, because a row costs far more than a lookup.
_TOKENS_PER_ROW = 8
_PACKET_SCHEMA = pa.schema(
    [("block", pa.int64()), ("bucket", pa.int64()), ("packet", pa.binary())]
)
_INT64_LIST_TYPE = pa.list_(pa.int64())
_LAYOUT_TYPE = pa.struct(
    {
        "doc_ids": _INT64_LIST_TYPE,
        "ends": _INT64_LIST_TYPE,
        "words": pa.list_(pa.binary()),
        "buckets": pa.binary(),
    }
)
_SPLIT_SCHEMA = _PACKET_SCHEMA.append(pa.field("layout", _LAYOUT_TYPE))


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary that maps token bytes to ranks (also the token ids), and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte."
            )
        if len(set(self.ranks.values())) < len(self.ranks):
            raise ValueError("Every token needs a rank of its own.")
        if sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError("The vocabulary is too large to be sent to every task.")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a tokenizer from a local file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def token_table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame of `token_id` and `token_bytes`."""
        ids = pa.array(self.ranks.values(), pa.int32())
        return spark.createDataFrame(
            pa.table({"token_id": ids, "token_bytes": list(self.ranks)})
        )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row's full `text` and return `doc_id` and the token `ids`, without special tokens.

    Other columns are ignored. Null and empty texts produce no ids, null `doc_id` values and duplicate rows are
    preserved, and empty input gives empty output. Merges of equal rank are applied leftmost first.
    """
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    (total_bytes,) = texts.agg(F.sum(length("text"))).first()
    num_buckets = max(
        math.ceil((total_bytes or 0) / block_bytes),
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    pattern = tokenizer.pattern
    ranks = tokenizer.ranks

    # Stage the result, because a block's layout and packets must come from the same task attempt.
    blocks = stage(
        texts.mapInArrow(
            lambda batches: _split_blocks(batches, pattern, num_buckets, block_bytes),
            from_arrow_schema(_SPLIT_SCHEMA),
        )
    )
    requests = blocks.where(col("bucket").isNotNull()).select(*_PACKET_SCHEMA.names)
    by_bucket = requests.repartition("bucket").sortWithinPartitions("bucket")
    encoded_packets = by_bucket.mapInArrow(
        lambda batches: _encode_buckets(batches, ranks), requests.schema
    )
    layouts = blocks.where(col("bucket").isNull()).select(
        col("block").alias("home"), "layout.*"
    )
    cogrouped = layouts.groupBy("home").cogroup(encoded_packets.groupBy("block"))
    return cogrouped.applyInArrow(_reassemble_documents, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace `ids` with their bytes in `decoded`, overwriting that column if it exists and preserving all others.

    Null and empty arrays decode to empty bytes. A null or out-of-vocabulary id decodes to U+FFFD. The token table is
    broadcast, so each row's tokens stay contiguous and ordered and can be concatenated without a shuffle.
    """
    passthrough_cols = [
        col("`" + name.replace("`", "``") + "`")
        for name in encoded.drop("ids", "decoded").columns
    ]
    row = struct(*passthrough_cols, lit(b"").alias("decoded"))
    starts = F.sequence(
        lit(0), greatest(array_size("ids") - 1, lit(0)), lit(_TOKENS_PER_ROW)
    )
    tokens = encoded.select(row.alias("row"), "ids").withColumn("at", explode(starts))
    token_table = broadcast(stage(tokenizer.token_table(encoded.sparkSession)))
    parts = []
    for i in range(_TOKENS_PER_ROW):
        tokens = tokens.withColumn(f"id_{i}", get("ids", col("at") + i))
        tokens = tokens.join(
            token_table.toDF(f"id_{i}", f"bytes_{i}"), f"id_{i}", "left"
        )
        fallback = when(
            col("at") + i < array_size("ids"), "\N{REPLACEMENT CHARACTER}".encode()
        ).otherwise(b"")
        parts.append(coalesce(f"bytes_{i}", fallback))
    chunks = tokens.select(
        when(col("at") == 0, col("row")).alias("row"), concat(*parts).alias("bytes")
    )
    concatenated = chunks.mapInArrow(_concatenate_row_bytes, chunks.schema)
    return concatenated.select(
        col("row").withField("decoded", col("bytes")).alias("row")
    ).select("row.*")


def split_words(text: str, pattern: "regex.Pattern") -> list[str]:
    """Return the pattern's matches under Unicode 16.0, so token ids don't depend on the Unicode tables in `regex`."""
    if not _POST_UNICODE_16_PATTERN.search(text):
        return pattern.findall(text)
    return [
        text[slice(*match.span())]
        for match in pattern.finditer(_POST_UNICODE_16_PATTERN.sub("\uffff", text))
    ]


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair. A heap keeps this fast for long words."""
    get_rank, size = ranks.get, len(word)
    if (token_id := get_rank(word)) is not None:
        return [token_id]
    # Linked list indexed by each part's start offset: its end (0 once merged away) and the previous part's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _split_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, num_buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one layout row and one packet of distinct words per bucket."""
    compiled_pattern = regex.compile(pattern)
    rows = iter_rows(batches)
    for block_id in count(TaskContext.get().partitionId() << 32):
        word_to_id = defaultdict(count().__next__)
        sequence = array("I")
        doc_ids = []
        ends = []
        size = 0
        for doc_id, text in rows:
            sequence.extend(
                map(
                    word_to_id.__getitem__,
                    split_words(text.decode(errors="replace"), compiled_pattern),
                )
            )
            doc_ids.append(doc_id)
            ends.append(len(sequence))
            if (size := size + len(text) + _ROW_BYTES) >= block_bytes:
                break
        if not doc_ids:
            return
        order, compressed_sequence = _compress_sequence(
            np.frombuffer(sequence, np.uint32)
        )
        distinct_words, words_by_bucket, bucket_ids = (
            list(word_to_id),
            defaultdict(list),
            array("I"),
        )
        for word in (distinct_words[word_id].encode() for word_id in order.tolist()):
            bucket_ids.append(zlib.crc32(word) % num_buckets)
            words_by_bucket[bucket_ids[-1]].append(word)
        layout = {
            "doc_ids": doc_ids,
            "ends": ends,
            "words": compressed_sequence,
            "buckets": _compress_uint32(bucket_ids),
        }
        requests = [
            {
                "block": block_id,
                "bucket": bucket,
                "packet": zstandard.compress(_WORD_SEPARATOR.join(words)),
            }
            for bucket, words in words_by_bucket.items()
        ]
        yield pa.RecordBatch.from_pylist(
            [{"block": block_id, "layout": layout}, *requests], _SPLIT_SCHEMA
        )


def _encode_buckets(
    batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode each packet of words as token ids. Ids are offset by one so that zero can terminate each word."""
    cache, current_bucket = {}, None
    for batch in batches:
        encoded_packets = []
        for bucket, requests in groupby(
            iter_rows([batch]), key=lambda request: request[1]
        ):
            if bucket != current_bucket:
                cache, current_bucket = {}, bucket
            for _, _, packet in requests:
                words = zstandard.decompress(packet).split(_WORD_SEPARATOR)
                for word in set(words).difference(cache):
                    cache[word] = array(
                        "I",
                        [token_id + 1 for token_id in encode_word(word, ranks)] + [0],
                    ).tobytes()
                encoded_packets.append(
                    _compress_uint32(b"".join(map(cache.__getitem__, words)))
                )
        yield pa.record_batch(
            [batch["block"], batch["bucket"], encoded_packets], _PACKET_SCHEMA
        )


def _reassemble_documents(layouts: pa.Table, answers: pa.Table) -> pa.Table:
    (layout,) = layouts.to_pylist()
    packets = answers.sort_by("bucket")["packet"].to_pylist()
    token_stream = np.concatenate(
        [np.zeros(0, np.uint32), *map(_decompress_uint32, packets)]
    )
    word_ends = np.flatnonzero(token_stream == 0)
    offsets = np.append(0, word_ends - np.arange(len(word_ends)))
    by_bucket = pa.ListArray.from_arrays(
        offsets, token_stream[token_stream > 0].astype(np.int32) - 1
    )
    by_frequency = by_bucket.take(
        np.argsort(np.argsort(_decompress_uint32(layout["buckets"]), kind="stable"))
    )
    by_position = by_frequency.take(_decompress_sequence(*layout["words"]))
    ids = pa.ListArray.from_arrays(
        by_position.offsets.take([0, *layout["ends"]]), by_position.values
    )
    return pa.table({"doc_id": pa.array(layout["doc_ids"], pa.int64()), "ids": ids})


def _concatenate_row_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate `bytes` from each non-null `row` up to the next one. A run may span multiple batches."""
    pending_row, pending_parts = None, []
    for batch in batches:
        data, offsets = get_values_and_offsets(batch["bytes"])
        starts = np.flatnonzero(batch["row"].is_valid().to_numpy(zero_copy_only=False))
        continuation, *runs = (
            part.tobytes() for part in np.split(data, offsets[starts])
        )
        pending_parts.append(continuation)
        if runs:
            rows = batch["row"].take(starts)
            if pending_row is not None:
                rows = pa.concat_arrays([pending_row, rows])
                runs = [b"".join(pending_parts), *runs]
            yield pa.record_batch(
                {"row": rows[:-1], "bytes": pa.array(runs[:-1], pa.binary())}
            )
            pending_row, pending_parts = rows[-1:], runs[-1:]
    if pending_row is not None:
        yield pa.record_batch({"row": pending_row, "bytes": [b"".join(pending_parts)]})


def _compress_uint32(values) -> bytes:
    """Compress a buffer of 32-bit integers by byte plane, because the high-order planes are nearly constant."""
    return zstandard.compress(
        np.frombuffer(values, np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_uint32(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.frombuffer(planes.reshape(4, len(planes) // 4).T.tobytes(), np.uint32)


def _compress_sequence(word_ids: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Return the word ids by descending frequency, and the sequence compressed as indices into that order.

    The most frequent words take one byte. Words that occur once are stored as zero, since their order is preserved.
    """
    counts = np.bincount(word_ids)
    order = np.argsort(-counts, kind="stable")
    codes = np.where(counts > 1, np.argsort(order) + 1, 0).astype(np.uint32)[word_ids]
    return order, [
        zstandard.compress(np.minimum(codes, 255).astype(np.uint8), 1),
        _compress_uint32(codes[codes >= 255]),
    ]


def _decompress_sequence(byte_codes: bytes, overflow_codes: bytes) -> np.ndarray:
    codes = np.frombuffer(zstandard.decompress(byte_codes), np.uint8).astype(np.uint32)
    codes[codes == 255] = _decompress_uint32(overflow_codes)
    is_singleton = codes == 0
    codes[is_singleton] = codes.max(initial=0) + 1 + np.arange(is_singleton.sum())
    return codes - 1
