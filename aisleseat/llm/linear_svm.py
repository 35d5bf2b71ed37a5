"""A linear support vector machine for sparse features, with Platt scaling for probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The unique indices of a row's non-zero features, and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

_MAX_EPOCHS = 1000
_MAX_NEWTON_STEPS = 100


def fit_hinge(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    seed: int,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise half their squared norm plus ``cost`` times hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008): each step solves exactly for the dual
    variable of one row. Rows well beyond the margin leave the active set until the others converge
    (shrinking). Training stops when no row violates optimality by more than ``tolerance``.
    """
    weights, bias = np.zeros(num_features), 0.0
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(seed)
    active = range(len(rows))
    for _ in range(_MAX_EPOCHS):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            (indices, values), old_alpha = rows[i], alphas[i]
            gradient = signs[i] * (weights[indices] @ values + bias) - 1
            new_alpha = min(max(old_alpha - gradient / hessian_diag[i], 0.0), cost)
            if new_alpha != old_alpha:
                step = (new_alpha - old_alpha) * signs[i]
                weights[indices] += step * values
                bias += step
                alphas[i], max_violation = new_alpha, max(max_violation, abs(gradient))
            if new_alpha > 0 or gradient < tolerance:
                next_active.append(i)
        if max_violation <= tolerance and len(active) == len(rows):
            break
        active = next_active if max_violation > tolerance else range(len(rows))
    return weights, float(bias)


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map margins to probabilities (Platt, 1999).

    The targets are smoothed away from 0 and 1 to keep the slope finite for separable classes.
    """
    num_pos = labels.sum()
    targets = np.where(
        labels, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(inputs @ params)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None])
        step = np.linalg.pinv(hessian) @ (inputs.T @ (probs - targets))
        while log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])
