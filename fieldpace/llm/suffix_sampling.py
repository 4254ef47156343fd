"""Sample the suffixes that a sparse suffix array needs to find every repeated substring of a given length.

A window is a substring of that length. Its anchor is the 32-byte substring with the smallest hash
(a minimizer; Roberts et al., 2004). Identical windows have the same anchor at the same offset, so indexing only
the suffixes that start at anchors misses no matches. Adjacent windows usually share an anchor: for windows of
200 bytes, one suffix in 85 is indexed.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldpace.llm.arrays import iter_rows, find_true_runs
from fieldpace.llm.text import DOCUMENT_KEY

PREFIX_BYTES = 32
# A suffix represents `windows` consecutive windows from `start`. The suffix itself begins at byte `start + lead`.
SUFFIX_COLUMNS = ["doc_key", "text_key", "start", "windows", "lead"]
_SAMPLE_SCHEMA = "prefix binary, doc_key long, text_key long, start int, windows int, lead int, matched boolean"
_WINDOW_BATCH_SIZE = 1 << 16
_BLOCK_SUFFIXES = 200_000
# Odd 64-bit multipliers for the hash: the primes of xxHash64.
_PRIMES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def sample_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Return `prefix` and `SUFFIX_COLUMNS` for suffixes covering every `length`-byte window of each binary `text`.

    Each task sorts its suffixes in blocks. Suffixes that share a prefix within a block are flagged as `matched`,
    and only one keeps the prefix, so a common passage doesn't become a hot key. A run of windows duplicated within
    a text, as in "ha ha ha", is represented by a single row with a null `lead`.
    """
    return texts.select(*DOCUMENT_KEY, "text").mapInArrow(
        lambda batches: _iter_sorted_blocks(batches, length), _SAMPLE_SCHEMA
    )


def find_anchors(text: bytes, length: int) -> np.ndarray:
    """Return the position of each window's anchor, breaking hash ties by earliest position."""
    hashes_8 = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * _PRIMES[0]
    hashes_8 ^= hashes_8 >> 32
    hashes_16 = hashes_8[:-8] * _PRIMES[1] + hashes_8[8:]
    hashes = (hashes_16[:-16] * _PRIMES[2] + hashes_16[16:]) * _PRIMES[0]
    minimizers = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    num_candidates = length - PREFIX_BYTES + 1
    while step := min(span, num_candidates - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    return minimizers.astype(np.int32)


def _extract_suffixes(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Return prefix, start, window count and lead (-1 for none) arrays. The text must have at least one window."""
    anchors = find_anchors(text, length)
    bounds = np.concatenate(
        [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
    )
    starts, ends = bounds[:-1], bounds[1:]
    prefixes = np.ndarray(
        len(text) - PREFIX_BYTES + 1, f"S{PREFIX_BYTES}", text, strides=(1,)
    )[anchors[starts]]
    suffixes = prefixes, starts, ends - starts, anchors[starts] - starts
    if len(set(prefixes.tolist())) == len(prefixes):
        return suffixes

    segments = [
        text[start : end + length - 1]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    counts = Counter(segments)
    unique_indices = list(dict(zip(segments, range(len(segments)))).values())
    run_starts, run_ends = find_true_runs(
        np.array([counts[segment] > 1 for segment in segments])
    )
    repeats = (
        prefixes[run_starts],
        bounds[run_starts],
        bounds[run_ends] - bounds[run_starts],
        np.full(len(run_starts), -1),
    )
    return tuple(
        np.concatenate([column[unique_indices], repeat_column])
        for column, repeat_column in zip(suffixes, repeats)
    )


def _iter_sorted_blocks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    block, size = [], 0
    for doc_key, text_key, text in iter_rows(batches):
        for offset in range(0, len(text) - length + 1, _WINDOW_BATCH_SIZE):
            prefixes, starts, window_counts, leads = _extract_suffixes(
                text[offset : offset + _WINDOW_BATCH_SIZE + length - 1], length
            )
            block.append(
                (doc_key, text_key, prefixes, starts + offset, window_counts, leads)
            )
            if (size := size + len(starts) + 16) >= _BLOCK_SUFFIXES:
                yield _sort_block(block)
                block, size = [], 0
    if block:
        yield _sort_block(block)


def _sort_block(block: list[tuple]) -> pa.RecordBatch:
    doc_keys, text_keys, *column_chunks = zip(*block)
    counts = list(map(len, column_chunks[0]))
    prefixes, starts, window_counts, leads = map(np.concatenate, column_chunks)
    is_resolved = leads < 0
    order = np.flatnonzero(~is_resolved)
    order = order[np.argsort(prefixes[order], kind="stable")]
    is_duplicate = prefixes[order[1:]] == prefixes[order[:-1]]
    null_mask = is_resolved.copy()
    null_mask[order[1:][is_duplicate]] = True
    is_matched = null_mask.copy()
    is_matched[order[:-1][is_duplicate]] = True
    validity = pa.py_buffer(np.packbits(~null_mask, bitorder="little"))
    prefix_array = pa.Array.from_buffers(
        pa.binary(PREFIX_BYTES),
        len(prefixes),
        [validity, pa.py_buffer(prefixes.tobytes())],
    )
    keys = [np.repeat(np.array(key, np.int64), counts) for key in (doc_keys, text_keys)]
    positions = [
        starts.astype(np.int32),
        window_counts.astype(np.int32),
        pa.array(leads.astype(np.int32), mask=is_resolved),
    ]
    return pa.record_batch(
        [prefix_array.cast(pa.binary()), *keys, *positions, is_matched],
        ["prefix", *SUFFIX_COLUMNS, "matched"],
    )
