"""Logistic regression on samples small enough for one array."""

from __future__ import annotations

import numpy as np


def fit_logistic(data: np.ndarray, labels: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Coefficients, the offset last, with both classes weighing the same; all 0 without both classes."""
    data, beta = np.column_stack([data, np.ones(len(data))]), np.zeros(data.shape[1] + 1)
    if len(np.unique(labels)) < 2:
        return beta
    weight = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -30, 30)))
        slope = data.T @ (weight * (labels - p)) - ridge * beta
        curve = (data * (weight * p * (1 - p))[:, None]).T @ data + ridge * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta = beta + step / max(1.0, np.abs(step).max() / 5)
    return beta


def probability(data: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(data @ beta[:-1] + beta[-1], -30, 30)))
