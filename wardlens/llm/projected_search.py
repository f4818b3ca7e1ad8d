"""Task-local maximum inner product search over one shard's vectors, using a few random projections.

Implements SRS (Sun et al., "SRS: solving c-approximate nearest neighbor queries in high dimensional Euclidean space
with a tiny index", 2014). Under ``m`` Gaussian projections, a squared projected distance is the true one times a
chi-square variable with ``m`` degrees of freedom. Once all points within a projected radius have been verified, the
probability of having missed a point nearer than the k-th is known, and the search stops when it is small enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardlens.llm.arrays import changes

_LEAF_SIZE = 128
_RADIUS_GROWTH = 2.0
_PAIRS_PER_BATCH = 256
_SENTINEL_ID = np.iinfo(np.int64).max


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(value: float) -> float:
        shapes = degrees_of_freedom / 2 + np.arange(int(value) + 200)
        return math.fsum(
            math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
            for a in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class KdTree:
    """A k-d tree node and its bounding box: a leaf of ``members``, or two ``halves`` split at the widest axis's median."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray | None
    halves: tuple[KdTree, ...]

    @classmethod
    def over(cls, points: np.ndarray, members: np.ndarray) -> KdTree:
        low = points[members].min(axis=0)
        high = points[members].max(axis=0)
        if len(members) <= _LEAF_SIZE:
            return cls(low, high, members, ())
        sorted_members = members[
            np.argsort(points[members, np.argmax(high - low)], kind="stable")
        ]
        return cls(
            low,
            high,
            None,
            tuple(cls.over(points, half) for half in np.array_split(sorted_members, 2)),
        )

    def leaves_near(
        self, centres: np.ndarray, radii: np.ndarray, active_queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's members with the ``active_queries`` whose squared radius reaches its bounding box."""
        deltas = centres[active_queries] - centres[active_queries].clip(
            self.low, self.high
        )
        active_queries = active_queries[_squared_norms(deltas) <= radii[active_queries]]
        if len(active_queries) and not self.halves:
            yield self.members, active_queries
        for child in self.halves if len(active_queries) else ():
            yield from child.leaves_near(centres, radii, active_queries)


class ProjectedIndex:
    """A random projection index over finite, non-zero vectors of equal dimension with unique IDs.

    Vectors are scaled into the unit ball and lifted onto the unit sphere with one extra coordinate. This reduces
    maximum inner product search to nearest neighbour search on the normalized query.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, n_projections: int, seed: int
    ):
        self.ids, self.vectors = ids, vectors
        self.longest = _norms(vectors).max()
        scaled = vectors / self.longest
        lifted = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - _squared_norms(scaled), 0))]
        )
        self.projection = np.random.default_rng(seed).standard_normal(
            (lifted.shape[1], n_projections)
        )
        self.points = lifted @ self.projection
        self.tree = KdTree.over(self.points, np.arange(len(ids)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        stopping_ratio: float,
        score_lower_bound: np.ndarray | float = -np.inf,
    ) -> TopKCandidates:
        """Find each query's top ``k`` candidates by expanding its squared projected radius.

        The radius grows up to ``stopping_ratio`` times the k-th squared distance. That distance is derived from
        ``score_lower_bound``, a k-th score known from other vectors, until the search finds a better one.
        """
        norms = _norms(queries)
        centres = queries / norms[:, None] @ self.projection[:-1]
        top_k = TopKCandidates(len(queries), k)
        searched_radii = np.full(len(queries), -np.inf)
        radii = np.full(len(queries), stopping_ratio / 8)
        active_queries = np.arange(len(queries))
        while len(active_queries):
            for members, leaf_queries in self.tree.leaves_near(
                centres, radii, active_queries
            ):
                points = self.points[members]
                sq_distances = -2 * centres[leaf_queries] @ points.T
                sq_distances += _squared_norms(points)
                sq_distances += _squared_norms(centres[leaf_queries])[:, None]
                rows, columns = np.nonzero(
                    (sq_distances > searched_radii[leaf_queries, None])
                    & (sq_distances <= radii[leaf_queries, None])
                )
                not_self = query_ids[leaf_queries[rows]] != self.ids[members[columns]]
                query_idx = leaf_queries[rows[not_self]]
                point_idx = members[columns[not_self]]
                top_k.n_verified += len(query_idx)
                top_k.offer(
                    query_idx,
                    self.ids[point_idx],
                    self._inner_products(queries, query_idx, point_idx),
                )
            top_k.settle()
            kth_score = np.fmax(top_k.scores[:, -1], score_lower_bound)
            kth_distance = np.fmin(2 - 2 * (kth_score / norms / self.longest), 4)
            stopping_radii = np.where(
                kth_score > -np.inf, stopping_ratio * kth_distance, self._whole_reach()
            )
            searched_radii = radii
            active_queries = np.flatnonzero(radii < stopping_radii)
            radii = np.maximum(
                np.minimum(radii * _RADIUS_GROWTH, stopping_radii), radii
            )
        return top_k

    def _whole_reach(self) -> float:
        """Return a squared projected radius that covers the entire unit sphere."""
        return 4 * (self.projection**2).sum() + 1

    def _inner_products(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        """Score candidate pairs exactly. These are the search's only full-dimension products, at most one per pair."""
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries.take(query_idx[batch], 0),
                self.vectors.take(point_idx[batch], 0),
            )
        return scores


class TopKCandidates:
    """The running top ``k`` candidates per query, ordered by descending score and then ascending ID."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.full((n_queries, k), _SENTINEL_ID)
        self.found = np.zeros((n_queries, k), dtype=bool)
        self.n_verified = 0
        self._waiting, self._n_waiting = [], 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_score = self.scores[query_idx, -1]
        is_better = (scores > kth_score) | (
            (scores == kth_score) & (ids <= self.ids[query_idx, -1])
        )
        self._waiting.append((query_idx[is_better], ids[is_better], scores[is_better]))
        self._n_waiting += is_better.sum()
        if self._n_waiting > self.scores.size:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into the top ``k``."""
        current = (
            np.nonzero(self.found)[0],
            self.ids[self.found],
            self.scores[self.found],
        )
        query_idx, ids, scores = map(np.concatenate, zip(current, *self._waiting))
        self._waiting, self._n_waiting = [], 0
        order = np.lexsort((ids, -scores, query_idx))
        positions = np.arange(len(order))
        rank = positions - np.maximum.accumulate(
            np.where(changes(query_idx[order]), positions, 0)
        )
        order = order[rank < self.ids.shape[1]]
        rank = rank[rank < self.ids.shape[1]]
        slots = query_idx[order], rank
        self.ids[slots], self.scores[slots], self.found[slots] = (
            ids[order],
            scores[order],
            True,
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, rescaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.sqrt(_squared_norms(vectors / max_abs[:, None]))
