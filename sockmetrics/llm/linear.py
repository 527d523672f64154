"""A logistic scorer over hashed features, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


class Rows:
    """Sparse rows: the feature numbers and values of all rows in turn, and how many each row has."""

    def __init__(self, sizes: np.ndarray, features: np.ndarray, values: np.ndarray):
        self.count, self.features, self.values = len(sizes), features, values
        self.row = np.repeat(np.arange(len(sizes)), sizes)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * weights[self.features], self.count)

    def back(self, errors: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.features, self.values * errors[self.row], size)


def sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, float)))


def fit_logistic(
    rows: Rows, targets: np.ndarray, size: int, fixed_bias: float | None = None, steps: int = 300, rate: float = 0.1, decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights and bias that best explain targets between 0 and 1, or weights alone beside a given bias.

    For no rows, the weights are zeros.
    """
    weights, bias = np.zeros(size), fixed_bias or 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1 if rows.count else 1):
        errors = (sigmoid(rows.times(weights) + bias) - targets) / rows.count
        slope = np.append(rows.back(errors, size) + decay * weights, errors.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights = weights - move[:-1]
        bias -= move[-1] if fixed_bias is None else 0.0
    return weights, float(bias)
