"""Cross-polytope LSH tables with multi-probe search over a single shard of vectors.

The hash follows Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015): a unit vector is
rotated by three rounds of random sign flips and a fast Hadamard transform, then mapped to the nearest signed
axis. Each table combines two such hashes into a bucket ID. The stopping rule follows Aumüller et al.,
"PUFFINN" (2019): stop once a vector as close as the current k-th best would have been found with the
target probability.
"""

from dataclasses import dataclass

import numpy as np

from cropledger.llm.arrays import concat_ranges

_MIN_WIDTH = 32
_AXIS_PAIRS = 1024
_COSINE_STEPS = 100
_TRIAL_CELLS = 1 << 19


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width = len(columns)
    source = columns * np.float32(width**-0.5)
    target = np.empty(columns.shape, columns.dtype)
    for _ in range(width.bit_length() - 1):
        np.add(source[0::2], source[1::2], out=target[: width // 2])
        np.subtract(source[0::2], source[1::2], out=target[width // 2 :])
        source, target = target, source
    return source


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each non-zero row, rescaling to avoid intermediate overflow or underflow."""
    max_abs = np.abs(vectors).max(axis=1).astype(float)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _nearest_vertex(rotated: np.ndarray) -> np.ndarray:
    """Return the index of the signed axis nearest to each column. Positive axes are numbered first."""
    axis = np.abs(rotated).argmax(axis=0)
    return axis + len(rotated) * (rotated[axis, np.arange(len(axis))] < 0)


def _vertices_by_distance(rotated: np.ndarray) -> np.ndarray:
    return np.argsort(np.concatenate([-rotated, rotated]).T, axis=1).astype(np.int32)


class CrossPolytopeHash:
    """Hash functions for all tables. The second hash uses only enough axes to give about 4,096 buckets per table."""

    def __init__(self, dimensions: int, tables: int, seed: int):
        self.dimensions = dimensions
        self.tables = tables
        self._seed = seed
        self.width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        self.axes = (self.width, max(1, _AXIS_PAIRS // self.width))
        self.buckets = 4 * self.axes[0] * self.axes[1]
        signs = np.random.default_rng(seed).choice(
            [-1, 1], (tables, len(self.axes), 3, self.width, 1)
        )
        self._signs = signs.astype(np.int8)

    def _units(self, vectors: np.ndarray) -> np.ndarray:
        unit_vectors = np.zeros((self.width, len(vectors)), np.float32)
        unit_vectors[: self.dimensions] = (vectors / norms(vectors)[:, None])[
            :, : self.dimensions
        ].T
        return unit_vectors

    def _rotated(
        self, unit_vectors: np.ndarray, table: int, hash_index: int
    ) -> np.ndarray:
        for signs in self._signs[table, hash_index]:
            unit_vectors = hadamard(unit_vectors * signs)
        return unit_vectors[: self.axes[hash_index]]

    def bucket(
        self, first_vertices: np.ndarray, second_vertices: np.ndarray
    ) -> np.ndarray:
        """Combine two vertex arrays, each with one row per table, into bucket IDs that are unique across tables."""
        return (
            first_vertices * (2 * self.axes[1])
            + second_vertices
            + np.arange(self.tables)[:, None] * self.buckets
        )

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector, with one row per table."""
        unit_vectors = self._units(vectors)
        tables = range(self.tables)
        first, second = (
            [_nearest_vertex(self._rotated(unit_vectors, table, i)) for table in tables]
            for i in (0, 1)
        )
        return self.bucket(np.array(first), np.array(second))

    def vertex_orders(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the vertices of each of the two hashes, sorted nearest first and indexed by vector and table."""
        unit_vectors = self._units(vectors)
        tables = range(self.tables)
        return [
            np.stack(
                [
                    _vertices_by_distance(self._rotated(unit_vectors, table, i))
                    for table in tables
                ],
                axis=1,
            )
            for i in (0, 1)
        ]

    def _rank_probabilities(self) -> list[np.ndarray]:
        """Estimate, per hash, cosine and rank, the probability that a vector maps to the query's vertex of that rank.

        The rotations are effectively random, so this depends only on the angle and is estimated by simulation.
        """
        trials = max(1024, _TRIAL_CELLS // self.width)
        query, ortho = (
            np.random.default_rng(self._seed)
            .normal(size=(2, trials, self.width))
            .astype(np.float32)
        )
        query /= np.linalg.norm(query, axis=1, keepdims=True)
        ortho -= query * (query * ortho).sum(axis=1, keepdims=True)
        ortho /= np.linalg.norm(ortho, axis=1, keepdims=True)
        probs = []
        for axes in self.axes:
            vertex_ranks = np.argsort(_vertices_by_distance(query[:, :axes].T), axis=1)
            cosines = (step / _COSINE_STEPS for step in range(_COSINE_STEPS + 1))
            neighbours = (
                cosine * query[:, :axes] + (1 - cosine**2) ** 0.5 * ortho[:, :axes]
                for cosine in cosines
            )
            ranks = (
                vertex_ranks[np.arange(trials), _nearest_vertex(neighbour.T)]
                for neighbour in neighbours
            )
            probs.append(
                np.array(
                    [np.bincount(rank, minlength=2 * axes) / trials for rank in ranks]
                )
            )
        return probs

    def probe_plan(self, recall: float) -> "ProbePlan":
        first_probs, second_probs = self._rank_probabilities()
        joint_probs = (first_probs[:, :, None] * second_probs[:, None, :]).reshape(
            len(first_probs), -1
        )
        probe_order = np.argsort(-joint_probs.mean(axis=0), kind="stable")
        miss_probs = (1 - joint_probs[:, probe_order].cumsum(axis=1)).clip(
            0
        ) ** self.tables
        required_probes = np.minimum(
            (miss_probs >= 1 - recall).sum(axis=1) + 1, self.buckets
        )
        return ProbePlan(
            *np.divmod(probe_order, second_probs.shape[1]), required_probes
        )


@dataclass(frozen=True)
class ProbePlan:
    """Probe sequence as pairs of vertex ranks, most likely first. ``needed`` holds the probe count per cosine step."""

    first_ranks: np.ndarray
    second_ranks: np.ndarray
    needed: np.ndarray

    def probes_for(self, cosine: float) -> int:
        """Return the probes per table needed to find a vector with at least this cosine (all buckets if negative)."""
        return (
            int(self.needed[int(min(cosine, 1) * _COSINE_STEPS)])
            if cosine >= 0
            else len(self.first_ranks)
        )


@dataclass(frozen=True)
class Shard:
    """Vectors and their hash tables. Bucket ``b`` holds the row indices ``members[starts[b]:starts[b + 1]]``."""

    ids: np.ndarray
    vectors: np.ndarray
    longest: np.ndarray
    starts: np.ndarray
    members: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, hasher: CrossPolytopeHash
    ) -> "Shard":
        batch_size = max(1, (1 << 16) // hasher.width)
        buckets = np.hstack(
            [
                hasher.hash(vectors[i : i + batch_size])
                for i in range(0, len(ids), batch_size)
            ]
        )
        counts = np.bincount(buckets.ravel(), minlength=hasher.tables * hasher.buckets)
        members = (
            np.argsort(buckets, axis=1).astype(np.min_scalar_type(len(ids))).ravel()
        )
        return cls(
            ids,
            vectors,
            norms(vectors).max(),
            np.append(0, counts.cumsum()).astype(np.int32),
            members,
        )

    def rows_in(self, buckets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any of the given buckets."""
        starts = self.starts.take(buckets)
        mask = np.zeros(len(self.ids), bool)
        mask[
            self.members.take(
                concat_ranges(starts, self.starts.take(buckets + 1) - starts)
            )
        ] = True
        return mask


class QuerySearch:
    """Search state for one query across shards, holding its current top-k ``ids`` and ``scores``."""

    def __init__(
        self,
        query_id: int,
        vector: np.ndarray,
        first_order: np.ndarray,
        second_order: np.ndarray,
        k: int,
    ):
        self.query_id = query_id
        self._vector = vector
        self._first = first_order
        self._second = second_order
        self._k = k
        self._norm = float(np.linalg.norm(vector))
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.compared = 0

    def _rerank(self, shard: Shard, rows: np.ndarray) -> None:
        """Merge candidates into the top k, scoring in double precision and row by row so equal vectors tie exactly."""
        scores = np.einsum(
            "ij,j->i",
            shard.vectors.take(rows, axis=0).astype(float, copy=False),
            self._vector,
        )
        ids = np.append(self.ids, shard.ids.take(rows))
        scores = np.append(self.scores, scores)
        if len(ids) > self._k:
            top_k_mask = ~(scores < np.partition(scores, -self._k)[-self._k])
            ids, scores = ids[top_k_mask], scores[top_k_mask]
        top_k = np.lexsort((ids, -scores))[: self._k]
        self.ids, self.scores, self.compared = (
            ids[top_k],
            scores[top_k],
            self.compared + len(rows),
        )

    def _least_cosine(self, shard: Shard) -> float:
        """Return the minimum cosine similarity a vector in this shard needs to enter the top k."""
        max_score = self._norm * float(shard.longest)
        return (
            float(self.scores[-1]) / max_score
            if len(self.ids) == self._k and max_score
            else -1.0
        )

    def visit(
        self,
        shard: Shard,
        hasher: CrossPolytopeHash,
        plan: ProbePlan,
        exclude_own_id: bool,
    ) -> None:
        """Probe the shard in growing batches, since each batch's results may reduce the number of probes needed."""
        seen = (shard.ids == self.query_id) & exclude_own_id
        completed_probes = 0
        while completed_probes < (
            required_probes := plan.probes_for(self._least_cosine(shard))
        ):
            probes = slice(
                completed_probes, min(required_probes, 3 * completed_probes + 1)
            )
            first = self._first[:, plan.first_ranks[probes]]
            second = self._second[:, plan.second_ranks[probes]]
            candidate_mask = shard.rows_in(hasher.bucket(first, second).ravel())
            self._rerank(shard, np.flatnonzero(candidate_mask & ~seen))
            seen |= candidate_mask
            completed_probes = probes.stop
