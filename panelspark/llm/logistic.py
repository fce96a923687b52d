"""Logistic regression on sparse rows that fit on one machine."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    owners: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int, penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression on sparse rows: Newton's method, each step solved by conjugate gradients.

    Entry ``i`` says that row ``owners[i]`` has ``values[i]`` in column ``columns[i]``. Returns weights and intercept.
    ``labels`` may be probabilities.
    """
    n = len(labels)
    ridge = np.append(np.full(width, penalty), 1e-6)  # the last weight is the intercept
    forward = lambda w: np.bincount(owners, values * w[columns], minlength=n) + w[width]
    backward = lambda e: np.append(np.bincount(columns, values * e[owners], minlength=width), e.sum())

    weights = np.zeros(width + 1)
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(forward(weights), -30, 30)))
        curve = np.maximum(chance * (1 - chance), 1e-4)
        rest = backward(labels - chance) - ridge * weights
        step, path, size = np.zeros(width + 1), rest, rest @ rest
        for _ in range(40):
            if size < 1e-10:
                break
            bent = backward(curve * forward(path)) + ridge * path
            far = size / (path @ bent)
            step, rest = step + far * path, rest - far * bent
            size, before = rest @ rest, size
            path = rest + size / before * path
        weights = weights + step
    return weights[:width], float(weights[width])
