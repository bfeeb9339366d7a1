"""Logistic regression on a bounded sample of sparse rows. Class 0 is the reference class, with a fixed score of 0."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 1000
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-4


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.rows, self.values * column[self.columns], self.shape[0])
            for column in matrix.T
        ]
        return np.column_stack(sums)

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return this matrix with the columns of ``dense`` appended on the right."""
        rows, columns = (indices.ravel() for indices in np.indices(dense.shape))
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return the log-softmax over all classes, given the scores of the non-reference classes."""
    scores = np.column_stack([np.zeros(len(scores)), scores])
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def log_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy loss and its gradient with respect to the scores."""
    log_probs = log_probabilities(scores)
    label_indices = (np.arange(len(labels)), labels)
    errors = np.exp(log_probs)
    errors[label_indices] -= 1
    return -log_probs[label_indices].sum(), errors[:, 1:]


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, classes: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return weights (one row per feature) and intercepts, each with one column per non-reference class.

    Weights are regularized with the L2 ``penalty``. Intercepts get a small fraction of it, which keeps them
    finite for classes with no examples.
    """
    features = features.beside(np.ones((features.shape[0], 1)))
    penalties = np.append(np.full(features.shape[1] - 1, penalty), penalty / 1000)[
        :, None
    ]
    # Preconditioning by each feature's curvature saves most of the iterations.
    scales = (
        np.bincount(features.columns, features.values**2, features.shape[1])[:, None]
        / 200
        + penalties
    ) ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(-1, classes - 1) * scales
        loss, errors = log_loss(features.times(weights), labels)
        gradient = features.transposed().times(errors) + penalties * weights
        return loss + (penalties * weights**2).sum() / 2, (gradient * scales).ravel()

    weights = (
        minimize(objective, np.zeros(features.shape[1] * (classes - 1))).reshape(
            -1, classes - 1
        )
        * scales
    )
    return weights[:-1], weights[-1]


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a convex ``objective``, which returns its value and gradient, using L-BFGS (Nocedal, 1980)."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_quasi_newton_step(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * max(value, 1.0):
            return params
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (value, gradient) = params + step, trial
    warnings.warn(
        f"The fit has not converged after {_MAX_ITERATIONS} steps.", stacklevel=2
    )
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
