"""Query-aware LSH collision counting within one shard of vectors (Gan et al., 2012; Huang et al., 2015).

Vectors are lifted onto the unit sphere, where the nearest neighbour has the largest inner product. Each random
projection stores them in an array sorted by projected value. A vector collides with a query on a projection if it
falls within a window around the query's value, so nearby vectors collide more often than distant ones. Widening the
windows replaces rehashing with wider buckets (virtual rehashing).
"""

import math
import sys
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Pages per sorted projection. Only the first value of each page is stored, so windows cover whole pages.
NUM_PAGES = 128
# Half-width of a window, in units of the search radius.
_BUCKET_WIDTH_FACTOR = 1.2
# Initial radius, as a fraction of the query's typical distance from the shard, and its growth factor per round.
_FIRST_RADIUS, _GROWTH = 0.32, 1.25
_SPHERE_DIAMETER = 2.0
# Batch sizes that keep the working arrays in the CPU cache.
_QUERIES_AT_ONCE, _VALUES_AT_ONCE = 16, 1 << 16


@dataclass(frozen=True)
class LSHConfig:
    """Settings for the random projections, where `lines` is the number of projections.

    A vector within the search radius is missed with a probability of at most about `miss_rate`.
    """

    lines: int = 128
    miss_rate: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if self.lines < 2 or self.lines.bit_count() != 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "lines must be a power of two, and miss_rate between 0 and 1."
            )

    @property
    def threshold(self) -> int:
        """Minimum collision count for a candidate: a binomial quantile for a vector at the search radius."""
        collision_prob = math.erf(_BUCKET_WIDTH_FACTOR / math.sqrt(2))
        m = self.lines
        log_pmf = (
            math.log(math.comb(m, n))
            + n * math.log(collision_prob)
            + (m - n) * math.log1p(-collision_prob)
            for n in range(m)
        )
        return sum(
            miss_prob <= self.miss_rate
            for miss_prob in accumulate(map(math.exp, log_pmf))
        )

    def directions(self, dimensions: int) -> np.ndarray:
        """Return one Gaussian column per projection, orthogonalized in groups to reduce collision count variance."""
        rng = np.random.default_rng([self.seed, dimensions])
        group_size = min(dimensions, self.lines)
        bases = [
            np.linalg.qr(rng.normal(size=(dimensions, group_size)))[0]
            for _ in range(0, self.lines, group_size)
        ]
        return np.hstack(bases)[:, : self.lines] * np.sqrt(
            rng.chisquare(dimensions, self.lines)
        )


def build_sorted_projections(
    vectors: np.ndarray, config: LSHConfig
) -> tuple[np.ndarray, np.ndarray]:
    """For each projection, return the vector indices sorted by projected value and the first value of each page."""
    lifted, _ = _lift_to_unit_sphere(vectors)
    projections = config.directions(lifted.shape[1]).T @ lifted.T
    sorted_indices = np.argsort(projections, axis=1)
    return sorted_indices.astype(np.uint16), np.take_along_axis(
        projections, sorted_indices[:, :: _rows_per_page(len(vectors))], axis=1
    )


class TopKAccumulator:
    """Running top `k` results per query, stored in rank order as `query` (row index), `vec_id` and `score`."""

    def __init__(self, num_queries: int, k: int):
        self.k = k
        self.kth_score = np.full(num_queries, -np.inf)
        self.verified = 0
        self.query = np.zeros(0, np.intp)
        self.vec_id = np.zeros(0, np.int64)
        self.score = np.zeros(0)

    def offer(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        """Merge scored (query, vector) pairs into the top k. Each pair must be offered at most once."""
        meets_cutoff = score >= self.kth_score[query]
        array_pairs = zip((self.query, self.vec_id, self.score), (query, vec_id, score))
        query, vec_id, score = (
            np.concatenate([existing, new[meets_cutoff]])
            for existing, new in array_pairs
        )
        order = np.lexsort((vec_id, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        top_k = order[rank < self.k]
        kth = order[rank == self.k - 1]
        self.query, self.vec_id, self.score = query[top_k], vec_id[top_k], score[top_k]
        self.kth_score[query[kth]] = score[kth]


class Shard:
    """A searchable shard of vectors, indexed by the output of `build_sorted_projections`."""

    def __init__(
        self,
        vec_ids: np.ndarray,
        vectors: np.ndarray,
        sorted_indices: np.ndarray,
        page_bounds: np.ndarray,
        config: LSHConfig,
    ):
        lifted, self.longest = _lift_to_unit_sphere(vectors)
        self.vec_ids = vec_ids
        self.vectors = vectors
        self.fences = page_bounds
        self.threshold = config.threshold
        # The last component of a lifted query is zero, so drop that component here.
        self.directions = config.directions(lifted.shape[1])[:-1]
        self.centre = lifted.mean(axis=0)[:-1]
        # Prefix bitsets mark the vectors before each page, so any window is the difference of two bitsets.
        self.preceding = np.zeros(
            (len(sorted_indices), page_bounds.shape[1] + 1, -(-len(vec_ids) // 64)),
            np.uint64,
        )
        projection = np.arange(len(sorted_indices))[:, None]
        page = np.arange(len(vec_ids)) // _rows_per_page(len(vec_ids))
        flat_indices = np.ravel_multi_index(
            (projection, page + 1, sorted_indices >> 6), self.preceding.shape
        )
        np.add.at(
            self.preceding.ravel(),
            flat_indices.ravel(),
            np.uint64(1) << (sorted_indices.ravel() & 63),
        )
        np.cumsum(self.preceding, axis=1, out=self.preceding)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKAccumulator
    ) -> None:
        """Expand each query's search radius until it covers the kth best result, adding verified candidates to `top_k`."""
        norms = _stable_norms(queries)
        unit_queries = queries / np.where(norms > 0, norms, 1)[:, None]
        centres = unit_queries @ self.directions

        def compute_required_radii() -> np.ndarray:
            with np.errstate(all="ignore"):
                return _cosine_to_distance(
                    np.nan_to_num(top_k.kth_score / norms / self.longest, nan=-np.inf)
                )

        required_radii = compute_required_radii()
        initial_radii = np.maximum(
            _FIRST_RADIUS * _cosine_to_distance(unit_queries @ self.centre), 1e-6
        )
        radii = np.where(top_k.kth_score > -np.inf, required_radii, initial_radii)
        verified = np.zeros((len(queries), self.preceding.shape[2]), np.uint64)
        with np.errstate(over="ignore"):
            active = np.flatnonzero(
                top_k.kth_score <= norms * self.longest * (1 + 1e-9)
            )
        while len(active):
            radii[radii >= _SPHERE_DIAMETER] = np.inf
            new_candidates = (
                self._frequent(centres[active], _BUCKET_WIDTH_FACTOR * radii[active])
                & ~verified[active]
            )
            verified[active] |= new_candidates
            candidate_mask = np.unpackbits(
                new_candidates.view(np.uint8),
                axis=1,
                count=len(self.vec_ids),
                bitorder="little",
            )
            shortlists = []
            for row, is_candidate in zip(
                active,
                candidate_mask.view(bool) & (query_ids[active, None] != self.vec_ids),
            ):
                vector_indices = np.flatnonzero(is_candidate)
                top_k.verified += len(vector_indices)
                shortlists += [
                    self._contenders(
                        queries[row],
                        norms[row],
                        vector_indices,
                        top_k.kth_score[row],
                        top_k.k,
                    )
                ]
            query_indices = np.repeat(active, list(map(len, shortlists)))
            vector_indices = np.concatenate(shortlists)
            top_k.offer(
                query_indices,
                self.vec_ids[vector_indices],
                self._inner_products(queries, query_indices, vector_indices),
            )
            required_radii = compute_required_radii()
            active = active[radii[active] < required_radii[active]]
            radii = np.minimum(radii * _GROWTH, required_radii)

    def _frequent(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """For each query, return a bitset of the vectors that fall in at least `threshold` of its windows."""
        per_projection = list(zip(self.fences, centres.T))
        starts = np.array(
            [
                np.searchsorted(page_bounds[1:], centre - half_widths)
                for page_bounds, centre in per_projection
            ]
        )
        ends = np.array(
            [
                np.searchsorted(page_bounds, centre + half_widths, "right")
                for page_bounds, centre in per_projection
            ]
        )
        projection = np.arange(len(per_projection))[:, None]
        candidates = []
        for offset in range(0, len(centres), _QUERIES_AT_ONCE):
            batch = slice(offset, offset + _QUERIES_AT_ONCE)
            windows = (
                self.preceding[projection, ends[:, batch]]
                ^ self.preceding[projection, starts[:, batch]]
            )
            candidates.append(bits_meeting_threshold(windows, self.threshold))
        return np.concatenate(candidates)

    def _contenders(
        self,
        query: np.ndarray,
        query_norm: float,
        vector_indices: np.ndarray,
        kth_score: float,
        k: int,
    ) -> np.ndarray:
        """Use a fast dot product to prune candidates that miss the top k by more than the rounding error bound."""
        max_score = float(query_norm) * float(self.longest)
        if max_score > sys.float_info.max / 4:
            return vector_indices
        error_bound = (
            4 * len(query) * (sys.float_info.epsilon * max_score + sys.float_info.min)
        )
        scores = self.vectors.take(vector_indices, axis=0) @ query
        if len(scores) > k:
            kth_score = max(kth_score, np.partition(scores, -k)[-k] - error_bound)
        return vector_indices[scores + error_bound >= kth_score]

    def _inner_products(
        self, queries: np.ndarray, query_indices: np.ndarray, vector_indices: np.ndarray
    ) -> np.ndarray:
        """Compute inner products, summing components sequentially so that identical vectors tie exactly."""
        scores = np.empty(len(vector_indices))
        batch_size = max(_VALUES_AT_ONCE // queries.shape[1], 1)
        with np.errstate(over="ignore", invalid="ignore"):
            for offset in range(0, len(vector_indices), batch_size):
                batch = slice(offset, offset + batch_size)
                scores[batch] = np.cumsum(
                    queries[query_indices[batch]] * self.vectors[vector_indices[batch]],
                    axis=1,
                )[:, -1]
        return np.where(np.isnan(scores), -np.inf, scores)


def bits_meeting_threshold(bitsets: np.ndarray, threshold: int) -> np.ndarray:
    """Return the bits that are set in at least `threshold` of the bitsets along the first axis.

    The number of bitsets must be a power of two. Bit-sliced counters (one array per bit plane) are added pairwise,
    so each operation covers 64 vectors.
    """
    bit_planes = [bitsets]
    while half := len(bit_planes[0]) // 2:
        sums, carry = [], None
        for plane in bit_planes:
            partial_sum = plane[:half] ^ plane[half:]
            partial_carry = plane[:half] & plane[half:]
            sums.append(partial_sum if carry is None else partial_sum ^ carry)
            carry = (
                partial_carry
                if carry is None
                else partial_carry | (partial_sum & carry)
            )
        bit_planes = [*sums, carry]
    meets_threshold = ~np.zeros_like(bitsets[0])
    for bit, (plane,) in enumerate(bit_planes):
        meets_threshold = (
            meets_threshold & plane if threshold >> bit & 1 else meets_threshold | plane
        )
    return meets_threshold


def _lift_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Divide the vectors by their maximum norm and append a component that gives each one unit length.

    Returns the lifted vectors and the maximum norm.
    """
    norms = _stable_norms(vectors)
    max_norm = norms.max()
    return (
        np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]),
        max_norm,
    )


def _stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling components before squaring to avoid overflow and underflow."""
    scales = np.maximum(np.abs(vectors).max(axis=1), sys.float_info.min)
    with np.errstate(over="ignore"):
        return np.minimum(
            scales * np.linalg.norm(vectors / scales[:, None], axis=1),
            sys.float_info.max,
        )


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors, with a margin for rounding error."""
    with np.errstate(over="ignore"):
        return np.sqrt(np.maximum(2 - 2 * cosine, 0) + 1e-12)


def _rows_per_page(num_vectors: int) -> int:
    return -(-num_vectors // NUM_PAGES)
