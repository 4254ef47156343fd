"""Count words, distinct words, capitals, code points and symbols in a single pass over UTF-8 text.

A finite-state transducer looks up the next state and the output for each state and byte in two tables. The input is
split into lanes that are processed in lockstep. The resulting word spans are deduplicated in an open-addressing hash
table, which compares their bytes so that hash collisions cannot affect the counts.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import LongType, StructField, StructType

from fieldpace.llm.arrays import get_values_and_offsets
from fieldpace.llm.text import text_or_empty

COUNT_COLUMNS = ("words", "distinct_words", "capitals", "code_points", "symbols")
SYMBOLS = "#$%&*|"

_WHITESPACE = b" \t\n\x0b\x0c\r"
# States: between words, or inside a word with `state - _IN_WORD` bytes of the current code point remaining.
_BETWEEN, _IN_WORD, _STATES = 0, 1, 5
_WORD_EDGE = 1
_CAPITAL = 2
_CONTINUATION = 4
_SYMBOL = 8
# The state depends only on the last three bytes, so reading them first makes each lane independent of the previous one.
_LEAD_IN, _LANE_BYTES = 3, 61
_CHUNK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)


def with_byte_counts(
    documents: DataFrame, *passthrough_cols: Column | str, symbols: str = SYMBOLS
) -> DataFrame:
    """Return `passthrough_cols` and the `COUNT_COLUMNS` for each row's full `text`, all 0 if it is null or empty.

    Words are case-sensitive and delimited by ASCII whitespace. Capitals are A to Z, and `symbols` must be ASCII.
    A byte that is not part of any code point counts as one code point.
    """
    tables = build_transducer_tables(symbols)
    texts = documents.select(
        *passthrough_cols,
        concat(text_or_empty(), lit("\n")).cast("binary").alias("_bytes")
    )

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_values_and_offsets(batch["_bytes"])
            boundaries = np.flatnonzero(
                np.diff(offsets[:-1] // _CHUNK_BYTES, prepend=-1, append=-1)
            )
            chunks = (offsets[first : last + 1] for first, last in pairwise(boundaries))
            counts = [
                compute_text_counts(
                    data[bounds[0] : bounds[-1]], bounds - bounds[0], tables
                )
                for bounds in chunks
            ]
            if counts:
                yield pa.record_batch(
                    [*batch.columns[:-1], *np.hstack(counts)],
                    [*batch.schema.names[:-1], *COUNT_COLUMNS],
                )

    count_fields = (StructField(name, LongType()) for name in COUNT_COLUMNS)
    return texts.mapInArrow(add_counts, StructType([*texts.schema[:-1], *count_fields]))


def build_transducer_tables(symbols: str = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Build the transition table (next state times 256) and output flag table, both indexed by `256 * state + byte`."""
    next_state = np.zeros((_STATES, 256), np.uint16)
    output = np.zeros((_STATES, 256), np.uint8)
    next_state[:] = _IN_WORD
    next_state[:, list(_WHITESPACE)] = _BETWEEN
    for remaining, lead_bytes in enumerate(
        (slice(0xC0, 0xE0), slice(0xE0, 0xF0), slice(0xF0, 0xF8)), 1
    ):
        next_state[:, lead_bytes] = _IN_WORD + remaining
        next_state[_IN_WORD + remaining, 0x80:0xC0] = _IN_WORD + remaining - 1
        output[_IN_WORD + remaining, 0x80:0xC0] |= _CONTINUATION
    output[
        (next_state == _BETWEEN) != (np.arange(_STATES) == _BETWEEN)[:, None]
    ] |= _WORD_EDGE
    output[:, ord("A") : ord("Z") + 1] |= _CAPITAL
    output[:, list(symbols.encode("ascii"))] |= _SYMBOL
    return next_state.ravel() << 8, output.ravel()


def compute_text_counts(
    data: np.ndarray, offsets: np.ndarray, tables: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return one row of counts per entry in `COUNT_COLUMNS` for the texts delimited by `offsets`.

    Each text must end with an appended line feed, which is not counted.
    """
    flags = _transduce(data, *tables)
    boundaries = np.flatnonzero((flags & _WORD_EDGE).view(bool))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_counts = np.diff(np.searchsorted(starts, offsets))
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    distinct_counts = np.bincount(
        text_indices[_WordSpans(data, text_indices, starts, ends).distinct()],
        minlength=len(word_counts),
    )
    flag_positions = (
        np.flatnonzero(flags & flag != 0) for flag in (_CAPITAL, _CONTINUATION, _SYMBOL)
    )
    capitals, continuations, symbols = (
        np.diff(np.searchsorted(positions, offsets)) for positions in flag_positions
    )
    return np.array(
        [
            word_counts,
            distinct_counts,
            capitals,
            np.diff(offsets) - continuations - 1,
            symbols,
        ],
        np.int64,
    )


def _transduce(
    data: np.ndarray, next_state: np.ndarray, output: np.ndarray
) -> np.ndarray:
    """Run the transducer and return the output flags for each byte."""
    padded = np.pad(
        data, (_LEAD_IN, -len(data) % _LANE_BYTES), constant_values=_WHITESPACE[0]
    )
    steps = np.lib.stride_tricks.sliding_window_view(padded, _LEAD_IN + _LANE_BYTES)[
        ::_LANE_BYTES
    ].T
    flags = np.empty(steps.shape, np.uint8)
    states = np.full(steps.shape[1], _BETWEEN, np.uint16)
    for step, input_bytes in enumerate(steps):
        table_indices = np.add(states, input_bytes, dtype=np.intp)
        flags[step], states = output.take(table_indices), next_state.take(table_indices)
    return flags[_LEAD_IN:].T.ravel()[: len(data)]


class _WordSpans:
    """Word spans in `data`, read in 8-byte chunks. The first chunk is the head, and any remaining bytes are the tail."""

    def __init__(
        self, data: np.ndarray, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ):
        self.eights = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
        self.starts, self.lengths = starts, ends - starts
        self.heads = self.eights[starts] & _PREFIX_MASKS[np.minimum(self.lengths, 8)]
        self.kinds = (texts << 32 | self.lengths).view(np.uint64)

    def distinct(self) -> np.ndarray:
        """Return the index of one occurrence of each distinct word in each text.

        Uses vectorized linear probing: one word claims each free hash table slot, its duplicates are dropped,
        and colliding words advance to the next slot.
        """
        bits = len(self.starts).bit_length() + 1
        table = np.full(1 << bits, -1, np.int32)
        pending = np.arange(len(self.starts))
        slots = (self.hashes() >> np.uint64(64 - bits)).view(np.int64)
        while len(pending):
            free = np.flatnonzero(table[slots] < 0)
            table[slots[free]] = pending[free]
            collisions = np.flatnonzero(
                ~self._equal(pending, table[slots].astype(np.intp))
            )
            pending = pending[collisions]
            slots = (slots[collisions] + 1) & (len(table) - 1)
        return table[table >= 0]

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word together with the index of its text."""
        hashes = _mix_hash(self.heads + self.kinds * _HASH_MULTIPLIER)
        long_words = np.flatnonzero(self.lengths > 8)
        first_chunks, offsets, chunk_counts = self._tails(long_words)
        chunks = (
            self.eights[np.repeat(self.starts[long_words], chunk_counts) + offsets]
            + offsets.view(np.uint64) * _HASH_MULTIPLIER
        )
        hashes[long_words] += np.add.reduceat(_mix_hash(chunks), first_chunks)
        return hashes

    def _equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_equal = (self.kinds[left] == self.kinds[right]) & (
            self.heads[left] == self.heads[right]
        )
        unresolved = np.flatnonzero(
            is_equal & (self.lengths[left] > 8) & (left != right)
        )
        first_chunks, offsets, chunk_counts = self._tails(left[unresolved])
        left_chunks, right_chunks = (
            self.eights[
                np.repeat(self.starts[side[unresolved]], chunk_counts) + offsets
            ]
            for side in (left, right)
        )
        is_equal[unresolved] = np.logical_and.reduceat(
            left_chunks == right_chunks, first_chunks
        )
        return is_equal

    def _tails(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the flattened layout of the given words' tail chunks.

        Returns each word's first chunk index, each chunk's byte offset within its word, and each word's chunk count.
        The last chunk may overlap the previous one so that it ends at the word boundary.
        """
        lengths = self.lengths[word_indices]
        chunk_counts = (lengths - 1) >> 3
        first_chunks = np.cumsum(chunk_counts) - chunk_counts
        offsets = 8 * (
            np.arange(chunk_counts.sum()) - np.repeat(first_chunks, chunk_counts) + 1
        )
        return (
            first_chunks,
            np.minimum(offsets, np.repeat(lengths - 8, chunk_counts)),
            chunk_counts,
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
