"""Ridge logistic regression on a bounded sample of sparse rows, solved to a tolerance by L-BFGS (Nocedal, 1980)."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 30
_MIN_STEP_SIZE = 1e-10


class SparseRows(NamedTuple):
    """Concatenated sparse rows. Row ``i`` has ``sizes[i] >= 1`` ``features`` and ``values``, and a soft label."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray
    labels: np.ndarray


def logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    batches: Sequence[SparseRows], n_features: int, l2_penalty: float, tol: float
) -> np.ndarray:
    """Fit weights minimising mean log loss plus ``l2_penalty * ||w||^2 / 2``, until no gradient entry exceeds ``tol``.

    The objective has a unique minimum, so the result does not depend on how the rows are batched.
    """
    n_rows = sum(len(batch.labels) for batch in batches)

    def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2_penalty * (weights * weights).sum() / 2
        grad = l2_penalty * weights
        for sizes, features, values, labels in batches:
            features = features.astype(np.intp)
            margins = np.add.reduceat(
                weights[features] * values, np.cumsum(sizes) - sizes
            )
            loss += (np.logaddexp(0, margins) - labels * margins).sum() / n_rows
            grad += np.bincount(
                features,
                ((logistic(margins) - labels) / n_rows).repeat(sizes) * values,
                n_features,
            )
        return loss, grad

    return _minimise(compute_loss_and_grad, np.zeros(n_features), tol)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tol: float,
) -> np.ndarray:
    (loss, grad), history = objective(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while np.abs(grad).max() > tol:
        step = -_apply_inverse_hessian(grad, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * _dot(grad, step):
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                raise ArithmeticError(
                    f"Rounding errors keep the slopes from getting under {tol}"
                )
        history.append((step, trial[1] - grad))
        x, (loss, grad) = x + step, trial
    return x


def _apply_inverse_hessian(
    grad: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply ``grad`` by the inverse Hessian estimated from past steps and gradient deltas (two-loop recursion)."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, grad) / _dot(step, grad_delta))
        grad = grad - alphas[-1] * grad_delta
    if history:
        grad = grad * (_dot(*history[-1]) / _dot(history[-1][1], history[-1][1]))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        grad = grad + (alpha - _dot(grad_delta, grad) / _dot(step, grad_delta)) * step
    return grad


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead would exceed the cost of the product."""
    return np.einsum("i,i", a, b)
