"""Logistic regression on a small, dense sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of the columns of ``features``, the last one being the constant,
    by Newton's method. ``penalty`` is the inverse variance expected of the
    weights; the constant has none."""
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    shrink = np.full(x.shape[1], penalty)
    shrink[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + shrink * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink)
        step = np.linalg.solve(curve, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
