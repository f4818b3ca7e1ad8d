"""Task-local top-k integer inner product search within score windows, pruned by angular bounds.

By the triangle inequality, the angle between two vectors lies between the difference and the sum of their angles to any
third direction. Each row stores its norm and its angles to a few nearby reference directions. Combined with an anchor's
angles to the same directions, these bound the pair's cosine and, given the two norms, its score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np

from wardlens.llm.arrays import changes

# Upper bound on the absolute value of a score, which ensures that no partial sum overflows.
SCORE_LIMIT = 2**62

# Bounds are widened by these tolerances, which exceed the worst-case error from float32 angles and rounding.
_ANGLE_TOLERANCE = 1e-4
_COSINE_TOLERANCE = 1e-9

_KMEANS_ITERATIONS = 3
_VALUES_PER_BATCH = 1 << 18

# The overhead of a matrix multiplication is roughly the cost of scoring this many pairs individually.
_MIN_MATRIX_PAIRS = 256


class LabelledVectors(NamedTuple):
    """Labelled integer vectors of the same dimension."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> LabelledVectors:
        norms = np.linalg.norm(vectors, axis=1)
        if norms.max() ** 2 >= SCORE_LIMIT:
            raise ValueError(
                "The scores of these vectors would not fit in 64 bits; use a smaller scale"
            )
        return cls(ids, labels, vectors, norms)

    def take(self, indices: np.ndarray) -> LabelledVectors:
        return LabelledVectors(*(column[indices] for column in self))

    def angles_to(self, directions: np.ndarray) -> np.ndarray:
        """Return the angles to the unit vectors in ``directions``, one column each. Zero vectors get pi / 2."""
        return np.arccos(
            np.clip(
                self.vectors @ directions.T / np.maximum(self.norms, 1)[:, None], -1, 1
            )
        )


class Cell(NamedTuple):
    """Rows assigned to the centroid ``directions[0]``, with their ``angles`` to each reference direction."""

    rows: LabelledVectors
    directions: np.ndarray
    angles: np.ndarray


class AngularCoordinates(NamedTuple):
    """Inputs to the score bounds: angles to a cell's directions (along the last axis) and norms."""

    angles: np.ndarray
    norms: np.ndarray


def index_cells(rows: LabelledVectors, cell_size: int, n_angles: int) -> Iterator[Cell]:
    """Cluster the rows into cells with spherical k-means. Oversized cells are split by angle to their centroid."""
    unit_vectors = (rows.vectors / np.maximum(rows.norms, 1)[:, None]).astype(
        np.float32
    )
    centroids = _normalise(
        unit_vectors[
            np.random.default_rng(0).permutation(len(unit_vectors))[::cell_size]
        ]
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _normalise(
            np.array(
                [
                    unit_vectors[members].sum(axis=0)
                    for _, members in _assign_to_centroids(unit_vectors, centroids)
                ]
            )
        )
    for centroid_idx, members in _assign_to_centroids(unit_vectors, centroids):
        closest = centroids[
            np.argsort(-centroids @ centroids[centroid_idx], kind="stable")[:n_angles]
        ]
        angles = rows.take(members).angles_to(closest).astype(np.float32)
        for chunk in np.array_split(
            np.lexsort((rows.ids[members], angles[:, 0])),
            ceil(len(members) / cell_size / 2),
        ):
            yield Cell(rows.take(members[chunk]), closest, angles[chunk])


def score_bounds(
    anchors: AngularCoordinates, minima: AngularCoordinates, maxima: AngularCoordinates
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's lower and upper score bounds for rows with coordinates between ``minima`` and ``maxima``.

    If those two are swapped, no such row has a greater lower bound, or a smaller upper bound, than the ones returned.
    """
    min_angle = np.maximum(
        minima.angles - anchors.angles, anchors.angles - maxima.angles
    ).max(axis=-1)
    max_angle = np.minimum(
        anchors.angles + maxima.angles, 2 * np.pi - anchors.angles - minima.angles
    ).min(axis=-1)
    min_cos = (
        np.cos(np.minimum(max_angle + _ANGLE_TOLERANCE, np.pi)) - _COSINE_TOLERANCE
    )
    max_cos = np.cos(np.maximum(min_angle - _ANGLE_TOLERANCE, 0)) + _COSINE_TOLERANCE
    return (
        np.floor(
            anchors.norms * min_cos * np.where(min_cos > 0, minima.norms, maxima.norms)
        ),
        np.ceil(
            anchors.norms * max_cos * np.where(max_cos > 0, maxima.norms, minima.norms)
        ),
    )


def pair_bounds(
    anchors: AngularCoordinates, rows: AngularCoordinates
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper score bounds for every pair, each with shape ``(n_anchors, n_rows)``.

    The cosine of a difference or sum of two angles is cos * cos plus or minus sin * sin. The bounds for each direction
    are therefore outer products, which avoids evaluating a cosine per pair.
    """
    lower = np.full((len(anchors.norms), len(rows.norms)), -np.inf)
    upper = -lower
    for anchor_components, row_components in zip(
        _decompose_vectors(anchors), _decompose_vectors(rows)
    ):
        np.maximum(
            lower,
            (anchor_components * [1, -1, -_ANGLE_TOLERANCE]) @ row_components.T,
            out=lower,
        )
        np.minimum(
            upper,
            (anchor_components * [1, 1, _ANGLE_TOLERANCE]) @ row_components.T,
            out=upper,
        )
    return lower, upper


class WindowSearch:
    """Search for the top ``k`` rows by score for each anchor and score window. Ties go to the smaller id.

    ``lows`` and ``highs`` are inclusive bounds with one row per anchor and one column per window. Candidates are the
    other rows with the anchor's label if ``same_label``, and rows with a different label otherwise. ``n_scored`` counts
    the inner products computed.
    """

    def __init__(
        self,
        anchors: LabelledVectors,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        same_label: bool,
    ):
        self._anchors = anchors
        self._lows = lows
        self._highs = highs
        self._same_label = same_label
        self._scores = np.full((*lows.shape, k), -SCORE_LIMIT - 1)
        self._ids = np.zeros_like(self._scores)
        self.n_scored = 0

    def run(self, cells: Sequence[Cell]) -> list[np.ndarray]:
        """Return the anchor id, window index, row id and score of every match, as parallel arrays.

        Each anchor probes its nearest cell first, since the matches there tighten its windows the most.
        """
        angles = [self._anchors.angles_to(cell.directions) for cell in cells]
        nearest_cell = np.argmin([cell_angles[:, 0] for cell_angles in angles], axis=0)
        for is_nearest in (True, False):
            for cell_idx, cell in enumerate(cells):
                self._visit(
                    cell,
                    np.flatnonzero((nearest_cell == cell_idx) == is_nearest),
                    angles[cell_idx],
                )
        matches = np.nonzero(self._scores >= -SCORE_LIMIT)
        return [
            self._anchors.ids[matches[0]],
            matches[1],
            self._ids[matches],
            self._scores[matches],
        ]

    def _visit(self, cell: Cell, anchor_idx: np.ndarray, angles: np.ndarray) -> None:
        """Score the pairs whose bounds overlap a window. Most anchors need only the cell-level bounds."""
        rows = cell.rows
        minima, maxima = (
            AngularCoordinates(agg(cell.angles, axis=0), agg(rows.norms))
            for agg in (np.min, np.max)
        )
        score_cutoffs = self._scores[anchor_idx, :, -1] + (
            self._ids[anchor_idx, :, -1] < rows.ids.min()
        )
        lows = np.maximum(self._lows[anchor_idx], score_cutoffs)
        highs = self._highs[anchor_idx]
        # Column-major order makes NumPy's inner loops run over the long anchor axis instead of the short angle axis.
        coords = AngularCoordinates(
            np.asfortranarray(angles[anchor_idx]), self._anchors.norms[anchor_idx]
        )
        any_overlap = _overlaps_window(
            *score_bounds(coords, minima, maxima), lows, highs
        )
        all_overlap = _overlaps_window(
            *score_bounds(coords, maxima, minima), lows, highs
        )

        undecided = any_overlap & ~all_overlap
        pair_mask = np.ones((len(anchor_idx), len(rows.ids)), dtype=bool)
        if undecided.any():
            bounds = pair_bounds(
                AngularCoordinates(coords.angles[undecided], coords.norms[undecided]),
                AngularCoordinates(cell.angles, rows.norms),
            )
            pair_mask[undecided] = _overlaps_window(
                *bounds, lows[undecided, None], highs[undecided, None]
            )
            all_overlap[undecided] = pair_mask[undecided].all(axis=1)

        is_dense = all_overlap & (
            not self._same_label
            or self._labels_are_large(anchor_idx[all_overlap], rows)
        )
        if is_dense.any():
            self._score_all(anchor_idx[is_dense], rows, lows[is_dense], highs[is_dense])
        is_sparse = any_overlap & ~is_dense
        if is_sparse.any():
            self._score_pairs(
                anchor_idx[is_sparse],
                rows,
                pair_mask[is_sparse],
                lows[is_sparse],
                highs[is_sparse],
            )

    def _score_all(
        self,
        anchor_idx: np.ndarray,
        rows: LabelledVectors,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> None:
        scores = self._all_products(self._anchors.take(anchor_idx), rows)
        eligible = self._eligible(anchor_idx, rows)
        # The dtype represents every integer in the score range exactly, so casting a bound never moves it past a score.
        lows = lows.astype(scores.dtype)
        highs = highs.astype(scores.dtype)
        for window, (low, high) in enumerate(zip(lows.T, highs.T)):
            left_idx, right_idx = _nonzero_2d(
                eligible & (scores >= low[:, None]) & (scores <= high[:, None])
            )
            self._offer(
                window,
                anchor_idx[left_idx],
                rows.ids[right_idx],
                scores[left_idx, right_idx].astype(np.int64),
            )

    def _score_pairs(
        self,
        anchor_idx: np.ndarray,
        rows: LabelledVectors,
        pair_mask: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> None:
        left_idx, right_idx = _nonzero_2d(pair_mask & self._eligible(anchor_idx, rows))
        scores = self._products(
            self._anchors.take(anchor_idx), left_idx, rows, right_idx
        )
        for window, (low, high) in enumerate(zip(lows.T, highs.T)):
            in_window = np.flatnonzero(
                (scores >= low[left_idx]) & (scores <= high[left_idx])
            )
            self._offer(
                window,
                anchor_idx[left_idx[in_window]],
                rows.ids[right_idx[in_window]],
                scores[in_window],
            )

    def _eligible(self, anchor_idx: np.ndarray, rows: LabelledVectors) -> np.ndarray:
        labels_match = self._anchors.labels[anchor_idx, None] == rows.labels
        return (
            labels_match & (self._anchors.ids[anchor_idx, None] != rows.ids)
            if self._same_label
            else ~labels_match
        )

    def _labels_are_large(self, anchor_idx: np.ndarray, rows: LabelledVectors) -> bool:
        """Return whether one matrix multiplication per label is worth the overhead, assuming balanced labels."""
        return (
            len(anchor_idx) * len(rows.ids)
            >= _MIN_MATRIX_PAIRS * len(np.unique(rows.labels)) ** 2
        )

    def _all_products(
        self, anchors: LabelledVectors, rows: LabelledVectors
    ) -> np.ndarray:
        """Return the ``(n_anchors, n_rows)`` score matrix. A same-label search leaves cross-label pairs at 0."""
        left, right = _cast_to_exact_dtype(anchors, rows)
        if not self._same_label:
            self.n_scored += len(left) * len(right)
            return left @ right.T
        scores = np.zeros((len(left), len(right)), left.dtype)
        for label in np.unique(rows.labels):
            left_idx = np.flatnonzero(anchors.labels == label)
            right_idx = np.flatnonzero(rows.labels == label)
            self.n_scored += len(left_idx) * len(right_idx)
            scores[left_idx[:, None], right_idx] = left[left_idx] @ right[right_idx].T
        return scores

    def _products(
        self,
        anchors: LabelledVectors,
        left_idx: np.ndarray,
        rows: LabelledVectors,
        right_idx: np.ndarray,
    ) -> np.ndarray:
        self.n_scored += len(left_idx)
        left, right = _cast_to_exact_dtype(anchors, rows)
        scores = np.empty(len(left_idx), np.int64)
        batch_size = ceil(_VALUES_PER_BATCH / max(left.shape[1], 1))
        for start in range(0, len(left_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i",
                left.take(left_idx[batch], axis=0),
                right.take(right_idx[batch], axis=0),
            )
        return scores

    def _offer(
        self, window: int, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates whose scores fall within ``window`` into each anchor's current top k for that window."""
        if not len(anchor_idx):
            return
        k = self._scores.shape[-1]
        affected = np.flatnonzero(np.bincount(anchor_idx))
        anchor_idx = np.concatenate([anchor_idx, affected.repeat(k)])
        ids = np.concatenate([ids, self._ids[affected, window].ravel()])
        scores = np.concatenate([scores, self._scores[affected, window].ravel()])
        order = np.lexsort((ids, -scores, anchor_idx))
        top_k = order[
            np.flatnonzero(changes(anchor_idx[order]))[:, None] + np.arange(k)
        ]
        self._ids[affected, window], self._scores[affected, window] = (
            ids[top_k],
            scores[top_k],
        )


def _nonzero_2d(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` of a matrix from flat indices, which is many times faster than the 2D call."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _decompose_vectors(coords: AngularCoordinates) -> np.ndarray:
    """Return the parallel component, perpendicular component and norm for each direction and vector."""
    angles = coords.angles.T.astype(float)
    return (
        np.stack([np.cos(angles), np.sin(angles), np.ones_like(angles)], axis=-1)
        * coords.norms[:, None]
    )


def _overlaps_window(
    lower: np.ndarray, upper: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return a mask of the intervals that overlap any window along the last axis of ``lows`` and ``highs``."""
    overlaps = np.zeros(lower.shape, dtype=bool)
    starts = np.where(lows <= highs, lows, np.inf)
    for start, end in zip(
        np.moveaxis(starts, -1, 0), np.moveaxis(highs.astype(float), -1, 0)
    ):
        overlaps |= (upper >= start) & (lower <= end)
    return overlaps


def _cast_to_exact_dtype(
    anchors: LabelledVectors, rows: LabelledVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both sides to the fastest dtype that keeps partial sums exact. The product of the norms bounds each sum."""
    max_score = anchors.norms.max(initial=1) * rows.norms.max(initial=1)
    dtype = (
        np.float32
        if max_score < 2**23
        else np.float64 if max_score < 2**52 else np.int64
    )
    return anchors.vectors.astype(dtype), rows.vectors.astype(dtype)


def _normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Zero vectors have no direction, so they map to the first basis vector."""
    vectors = vectors.astype(float)
    vectors[~vectors.any(axis=1), :1] = 1
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_to_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Assign rows to their nearest centroid. Return the centroid index and row indices of each non-empty cluster."""
    nearest = (unit_vectors @ centroids.T.astype(np.float32)).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    starts = np.flatnonzero(changes(nearest[order]))
    return zip(nearest[order[starts]], np.split(order, starts[1:]))
