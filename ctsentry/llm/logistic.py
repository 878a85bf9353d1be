"""One-dimensional logistic curves: from a raw score to a probability."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(x, float) / 2))


def logistic_curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None,
                   ridge: float = 1e-3) -> tuple[float, float]:
    """``(slope, offset)`` so that ``logistic(slope * value + offset)`` follows ``labels``.

    Newton's method on the log loss, started from no relation at all; labels are
    drawn half an observation towards each class, so separable or missing
    classes still give a finite curve.
    """
    values = np.asarray(values, float)
    labels = np.asarray(labels, float)
    weights = np.ones(len(values)) if weights is None else np.asarray(weights, float)
    if not len(values):
        return 0.0, 0.0
    ones, zeros = float(weights @ labels), float(weights @ (1 - labels))
    goal = np.where(labels > 0.5, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    centre, width = float(values.mean()), float(values.std()) or 1.0
    x = np.stack([(values - centre) / width, np.ones(len(values))])
    beta = np.array([0.0, np.log((ones + 1) / (zeros + 1))])

    def loss(b: np.ndarray) -> float:
        z = b @ x
        return float(weights @ (np.logaddexp(0, z) - goal * z)) + ridge * b[0] ** 2 / 2

    for _ in range(60):
        p = logistic(beta @ x)
        slope = x @ (weights * (p - goal)) + [ridge * beta[0], 0]
        curve = (x * (weights * p * (1 - p))) @ x.T + np.diag([ridge, 1e-9])
        step = np.linalg.solve(curve, slope)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
        if np.abs(step).max() < 1e-7:
            break
    return float(beta[0] / width), float(beta[1] - beta[0] * centre / width)
