"""HyperMinHash sketches (Yu and Weber, 2020): floating-point MinHash with two bytes per bucket.

The leading bits of a hash select its bucket. Each bucket's register encodes its minimum hash as the number of
leading zeros, as in HyperLogLog, and the mantissa bits after the first set bit. Zero marks an empty bucket.
"""

import numpy as np

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of hash bits used after the bucket bits. A double represents them exactly.
_VALUE_BITS = 52


def compute_registers(sorted_hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch of a set from its sorted 64-bit hashes."""
    buckets = (sorted_hashes >> (64 - BUCKET_BITS)).astype(np.intp)
    min_indices = np.flatnonzero(np.diff(buckets, prepend=-1))
    values = (sorted_hashes[min_indices] << BUCKET_BITS >> (64 - _VALUE_BITS)) | 1
    fraction, bit_length = np.frexp(values.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(BUCKETS, np.uint16)
    registers[buckets[min_indices]] = (
        _VALUE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate below `miss_rate` at `similarity`, or 1 if none."""
    band_sizes = (
        rows
        for rows in range(1, BUCKETS + 1)
        if (1 - similarity**rows) ** (BUCKETS // rows) < miss_rate
    )
    return max(band_sizes, default=1)


def compute_band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute one 64-bit key per LSH band for each sketch in the matrix.

    Short texts would all match on their empty buckets. To prevent this, each empty bucket copies the register of the
    first non-empty bucket in its own fixed random probe sequence (densification; Shrivastava, 2017).
    """
    probes = np.argsort(
        mix_hash(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS),
        axis=0,
    )
    densified = registers.copy()
    sketch_idx, bucket_idx = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probe in probes:
        densified[sketch_idx, bucket_idx] = copied = registers[
            sketch_idx, probe[bucket_idx]
        ]
        sketch_idx = sketch_idx[copied == 0]
        bucket_idx = bucket_idx[copied == 0]
    num_bands = BUCKETS // rows_per_band
    keys = mix_hash(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix_hash(keys + densified[:, row * num_bands : (row + 1) * num_bands])
    return keys.view(np.int64)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray
) -> np.ndarray:
    """Estimate each pair's Jaccard similarity: the share of non-empty buckets that match, net of chance collisions."""
    matches = np.count_nonzero((a == b) & (a != 0), axis=1)
    return (matches - expected_collisions(a_sizes, b_sizes)) / np.count_nonzero(
        a | b, axis=1
    )


def expected_collisions(a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for disjoint sets of the given sizes.

    A bucket's minimum value is approximately exponentially distributed. For each count of leading zeros, the product
    of the two densities is integrated over its range and weighted by the width of one mantissa step.
    """
    a = a_sizes[:, None] / BUCKETS
    b = b_sizes[:, None] / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    interval_probs = np.exp(-(a + b) * lower_bounds) - np.exp(
        -(a + b) * 2 * lower_bounds
    )
    return BUCKETS * (
        a * b / (a + b) * interval_probs * lower_bounds / 2**MANTISSA_BITS
    ).sum(axis=1)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
