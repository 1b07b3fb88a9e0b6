"""Logistic regression on sparse features, with Platt scaling to calibrate its margins."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 6


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format. Every row must have at least one entry."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.add.reduceat(weights[self.columns] * self.values, self.bounds[:-1])

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            n_columns,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def compute_margins(blocks: Sequence[SparseRows], weights: np.ndarray) -> np.ndarray:
    """Return each row's dot product with ``weights``, concatenated across blocks."""
    return np.concatenate([np.zeros(0), *(block.times(weights) for block in blocks)])


def fit_weights(
    blocks: Sequence[SparseRows],
    labels: np.ndarray,
    train_mask: np.ndarray,
    n_columns: int,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised log loss on the rows selected by ``train_mask``."""
    block_ends = np.cumsum([len(block.bounds) - 1 for block in blocks], dtype=int)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses, residuals = _log_loss(compute_margins(blocks, weights), labels)
        gradient = l2_penalty * weights
        for block, block_residuals in zip(
            blocks, np.split(residuals * train_mask, block_ends)
        ):
            gradient += block.column_sums(block_residuals, n_columns)
        return (
            losses[train_mask].sum() + l2_penalty / 2 * _dot(weights, weights),
            gradient,
        )

    return _minimise_lbfgs(objective, np.zeros(n_columns))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999).

    They are weakly regularised towards 1 and 0, so that a handful of rows cannot override the model.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    prior = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        losses, residuals = _log_loss(params[0] * margins + params[1], targets)
        delta = params - prior
        return (
            losses.sum() + _dot(delta, delta) / 2,
            np.array([_dot(residuals, margins), residuals.sum()]) + delta,
        )

    slope, intercept = _minimise_lbfgs(objective, prior)
    return float(slope), float(intercept)


def _log_loss(
    margins: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins) - targets * margins, sigmoid(margins) - targets


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 50,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        if -_dot(step, gradient) <= 1e-5 * loss + 1e-12:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            step, gradient
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        )
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike the BLAS dot product, this is single-threaded and bitwise reproducible across machines.
    return float((left * right).sum())
