"""Word shingling, MinHash signatures, candidate pruning and exact comparison between two blocks of texts.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012).
"""

import math
from itertools import accumulate

import numpy as np

from cropledger.llm.arrays import flatten, concat_ranges, splitmix64, sorted_distinct
from cropledger.llm.words import word_hashes

HASHES = 160
HASHES_PER_STEP = 32
SIGNATURE_TYPE = np.dtype("<u2")
MAX_BANDING_MISS = 1e-5

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_SHINGLES_PER_BATCH = 512
_PAIRS_PER_BATCH = 1 << 14
_CELLS_PER_BATCH = 1 << 22
# A matrix product processes about this many cells in the time it takes to scan one posting.
_CELLS_PER_POSTING = 256


def shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    A shorter text becomes a single shingle. A text with no words becomes a single shingle of its raw bytes.
    """
    words, offsets = word_hashes(texts)
    hashes = words.ravel()
    shingles = np.zeros(max(len(hashes) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        shingles = shingles * _HASH_MULTIPLIER + hashes[i : i + len(shingles)]
    shingles = splitmix64(shingles)
    sets = []
    for text, start, stop in zip(texts, offsets.tolist(), offsets[1:].tolist()):
        if stop - start >= shingle_size:
            sets.append(sorted_distinct(shingles[start : stop - shingle_size + 1]))
        else:
            values = (
                hashes[start:stop] if stop > start else np.frombuffer(text, np.uint8)
            )
            positional_hashes = splitmix64(
                values
                + np.arange(1, len(values) + 1, dtype=np.uint64) * _HASH_MULTIPLIER
            )
            sets.append(positional_hashes.sum(keepdims=True))
    return sets


def posteriors(n_hashes: int, threshold: float) -> list[float]:
    """Return the probability that similarity is at least ``threshold`` for each match count from 0 to ``n_hashes``.

    Under a uniform prior the similarity follows a beta distribution, whose tail is a binomial sum.
    """
    trials = n_hashes + 1
    terms = (
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(trials)
    )
    return list(accumulate(terms))


class MinHashFilter:
    """Finds candidate pairs whose similarity may reach ``threshold``, using only their signatures.

    Uses the largest band size for which a pair at the threshold is missed with probability at most
    ``MAX_BANDING_MISS``. ``min_matches`` holds the number of matching hashes required after each step.
    """

    def __init__(self, threshold: float, tolerance: float, seed: int):
        def miss_probability(band_size: int) -> float:
            return (1 - threshold**band_size) ** (HASHES // band_size)

        self.band_hashes = max(
            (
                n
                for n in range(1, HASHES + 1)
                if miss_probability(n) <= MAX_BANDING_MISS
            ),
            default=1,
        )
        self.bands = HASHES // self.band_hashes
        self.min_matches = [
            sum(
                posterior < tolerance
                for posterior in posteriors(n_hashes, threshold)[:-1]
            )
            for n_hashes in range(HASHES_PER_STEP, HASHES + 1, HASHES_PER_STEP)
        ]
        self._factors = (
            np.random.default_rng(seed).integers(1 << 32, size=HASHES, dtype=np.uint32)
            | 1
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the low 16 bits of the minimum value under each of ``HASHES`` permutations."""
        values = shingles.astype(np.uint32)[:, None]
        batch_minima = [
            (values[start : start + _SHINGLES_PER_BATCH] * self._factors).min(axis=0)
            for start in range(0, len(values), _SHINGLES_PER_BATCH)
        ]
        return np.min(batch_minima, axis=0).astype(SIGNATURE_TYPE).tobytes()

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        n_hashes = self.bands * self.band_hashes
        mixed = (signatures[:, :n_hashes] * self._factors[:n_hashes]).reshape(
            -1, self.bands, self.band_hashes
        )
        return np.ascontiguousarray(mixed.sum(axis=2, dtype=np.uint32).T)

    def promising_pairs(
        self, left: list[bytes], right: list[bytes] | None
    ) -> np.ndarray:
        """Return a mask of the pairs that share a band and whose posterior stays above the tolerance at every step.

        The mask has one row per left signature and one column per right signature. Without ``right``,
        ``left`` is compared with itself and only entries above the diagonal are set.
        """
        sides = [
            np.frombuffer(b"".join(side), SIGNATURE_TYPE).reshape(-1, HASHES)
            for side in (left, right or left)
        ]
        left_keys, right_keys = map(self._band_keys, sides)
        left_steps, right_steps = (
            np.ascontiguousarray(
                side.reshape(len(side), -1, HASHES_PER_STEP).swapaxes(0, 1)
            )
            for side in sides
        )
        candidate_mask = np.zeros([len(side) for side in sides], bool)
        batch_size = max(1, _PAIRS_PER_BATCH // candidate_mask.shape[1])
        for start in range(0, len(left), batch_size):
            collisions = (
                left_keys[:, start : start + batch_size, None] == right_keys[:, None, :]
            ).any(axis=0)
            rows, columns = np.nonzero(
                collisions if right else np.triu(collisions, start + 1)
            )
            rows, columns, match_counts = (
                rows + start,
                columns.copy(),
                np.zeros(len(rows), np.uint8),
            )
            for left_hashes, right_hashes, min_matches in zip(
                left_steps, right_steps, self.min_matches
            ):
                is_match = left_hashes.take(rows, axis=0) == right_hashes.take(
                    columns, axis=0
                )
                for partial_counts in np.bitwise_count(is_match.view(np.uint64)).T:
                    match_counts += partial_counts
                if not (is_candidate := match_counts >= min_matches).all():
                    rows = rows[is_candidate]
                    columns = columns[is_candidate]
                    match_counts = match_counts[is_candidate]
            candidate_mask[rows, columns] = True
        return candidate_mask


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the exact number of shingles that each left set shares with each right set.

    Shingles shared by many pairs are counted with a matrix product, and the rest with posting lists.
    """
    (left_rows, left_shingles), (right_rows, right_shingles) = flatten(left), flatten(
        right
    )
    vocabulary, codes = np.unique(
        np.concatenate([left_shingles, right_shingles]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left_shingles)])
    right_counts = np.bincount(right_codes, minlength=len(vocabulary))
    pair_counts = np.bincount(left_codes, minlength=len(vocabulary)) * right_counts
    is_common = pair_counts * _CELLS_PER_POSTING >= len(left) * len(right)
    sizes = np.zeros((len(left), len(right)), np.int32)

    rows = np.concatenate([left_rows, right_rows + len(left)])
    columns = np.where(is_common, np.cumsum(is_common) - 1, -1)[codes]
    n_common = int(is_common.sum())
    batch_size = _CELLS_PER_BATCH // (len(left) + len(right))
    for start in range(0, n_common, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        presence = np.zeros(
            (len(left) + len(right), min(batch_size, n_common - start)), np.float32
        )
        presence[rows[in_batch], columns[in_batch] - start] = 1
        np.add(
            sizes,
            presence[: len(left)] @ presence[len(left) :].T,
            out=sizes,
            casting="unsafe",
        )

    is_rare = ((pair_counts > 0) & ~is_common)[left_codes]
    if is_rare.any():
        postings = right_rows[np.argsort(right_codes)]
        starts = np.cumsum(right_counts) - right_counts
        rare_rows, row_offsets = np.unique(left_rows[is_rare], return_index=True)
        for row, rare in zip(rare_rows, np.split(left_codes[is_rare], row_offsets[1:])):
            sizes[row] += np.bincount(
                postings[concat_ranges(starts[rare], right_counts[rare])],
                minlength=len(right),
            )
    return sizes


def similar_pairs(
    left: list[np.ndarray], right: list[np.ndarray], mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Restrict the candidate ``mask`` to pairs whose Jaccard similarity is at least ``threshold``."""
    overlaps = intersection_sizes(left, right)
    right_sizes = np.array([len(shingles) for shingles in right])
    is_similar = [
        overlap / (len(s) + right_sizes - overlap) >= threshold
        for s, overlap in zip(left, overlaps)
    ]
    return mask & np.array(is_similar)


def min_component_ids(
    edges: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum ID in the connected component of each row and column of a bipartite adjacency matrix."""
    left_roots = left_ids.copy()
    right_roots = right_ids.copy()
    unvisited = edges.any(axis=1)
    while unvisited.any():
        rows = np.zeros(len(left_ids), bool)
        columns = np.zeros(len(right_ids), bool)
        frontier_rows = np.arange(len(left_ids)) == unvisited.argmax()
        while frontier_rows.any():
            rows |= frontier_rows
            frontier_columns = edges[frontier_rows].any(axis=0) & ~columns
            columns |= frontier_columns
            frontier_rows = edges.compress(frontier_columns, axis=1).any(axis=1) & ~rows
        left_roots[rows] = right_roots[columns] = min(
            left_ids[rows].min(), right_ids[columns].min()
        )
        unvisited &= ~rows
    return left_roots, right_roots
