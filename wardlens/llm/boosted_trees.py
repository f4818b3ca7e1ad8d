"""Gradient-boosted trees for binary classification with isotonic calibration, fitted on a sample of bounded size."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_MIN_ROWS_PER_LEAF = 3
_LEAF_PENALTY = 1.0
_MIN_SPLIT_GAIN = 2.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees in heap order. At each split, a row goes right if its feature exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each feature row."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return self.base + self.leaves[tree, node - n_internal].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble whose margins are mapped to probabilities by a non-decreasing, piecewise linear curve."""

    trees: TreeEnsemble
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margins(rows), self.knots, self.probabilities)


def fit_calibrated_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> CalibratedTrees:
    """Fit one ensemble per held-out fold, average the ensembles, and calibrate on the out-of-fold margins."""
    margins, ensembles = np.zeros(len(rows)), []
    for fold in np.unique(folds):
        held_out = folds == fold
        ensembles.append(
            fit_trees(rows[~held_out], labels[~held_out], n_trees, depth, learning_rate)
        )
        margins[held_out] = ensembles[-1].margins(rows[held_out])
    averaged = TreeEnsemble(
        float(np.mean([trees.base for trees in ensembles])),
        np.vstack([trees.features for trees in ensembles]),
        np.vstack([trees.thresholds for trees in ensembles]),
        np.vstack([trees.leaves for trees in ensembles]) / len(ensembles),
    )
    return CalibratedTrees(averaged, *isotonic_curve(margins, labels))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, learning_rate: float
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on the logistic loss, with histogram-based split finding."""
    bin_edges = np.array([_bin_edges(column) for column in rows.T])
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    margins = np.full(len(rows), base_margin)
    trees = []
    for _ in range(n_trees):
        predicted = 1 / (1 + np.exp(-margins))
        gradient, hessian = labels - predicted, predicted * (1 - predicted)
        node, splits = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            feature, last_left_bin = _best_splits(
                bins, node, 1 << level, gradient, hessian
            )
            splits.append((feature, bin_edges[feature, last_left_bin]))
            node = 2 * node + (
                bins[np.arange(len(rows)), feature[node]] > last_left_bin[node]
            )
        sums = [
            np.bincount(node, weights, 1 << depth) for weights in (gradient, hessian)
        ]
        leaves = learning_rate * sums[0] / (sums[1] + _LEAF_PENALTY)
        margins += leaves[node]
        trees.append((*map(np.concatenate, zip(*splits)), leaves))
    return TreeEnsemble(base_margin, *map(np.array, zip(*trees)))


def isotonic_curve(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its knots and probabilities."""
    values, codes, counts = np.unique(scores, return_inverse=True, return_counts=True)
    pools = []
    for value, positives, count in zip(values, np.bincount(codes, labels), counts):
        low = value
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, value, positives, count))
    probabilities = {
        knot: positives / count
        for *endpoints, positives, count in pools
        for knot in endpoints
    }
    return np.array(list(probabilities)), np.array(list(probabilities.values()))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges, spaced over the distinct values so that sparse features keep their resolution."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]
    return np.append(edges, np.full(_BINS - len(edges), np.inf))


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left bin for each node in a level. Low-gain nodes send all rows left."""
    n_features = bins.shape[1]
    flat_idx = (
        (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
    ).ravel()
    weights = (np.repeat(gradient, n_features), np.repeat(hessian, n_features), None)
    histograms = np.array(
        [
            np.bincount(flat_idx, weight, n_nodes * n_features * _BINS)
            for weight in weights
        ]
    )
    left = histograms.reshape(3, n_nodes, n_features, _BINS).cumsum(axis=3)
    total = left[..., -1:]
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + _LEAF_PENALTY) for sums in (left, total - left, total)
    )
    is_valid = np.minimum(left[2], total[2] - left[2]) >= _MIN_ROWS_PER_LEAF
    gains = np.where(is_valid, left_score + right_score - parent_score, 0).reshape(
        n_nodes, -1
    )
    return np.divmod(
        np.where(gains.max(axis=1) > _MIN_SPLIT_GAIN, gains.argmax(axis=1), _BINS - 1),
        _BINS,
    )
