"""Logistic regression in NumPy for small, bounded training tables."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Logistic:
    """A fitted model over standardised features; ``probability`` gives P(label = 1)."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30):
        self.mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
        self.scale = (x.std(axis=0) if len(x) else np.zeros(x.shape[1])) + 1e-6
        self.beta = np.zeros(x.shape[1] + 1)
        ridge = np.full(len(self.beta), penalty)
        z = self._inputs(x)
        for _ in range(steps):
            p = self._sigmoid(z @ self.beta)
            slope = z.T @ (p - y) + ridge * self.beta
            curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge)
            move = np.linalg.solve(curve, slope)
            self.beta -= move
            if np.abs(move).max() < 1e-8:
                break

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        # Far outliers would dominate a linear score.
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -8, 8)])

    @staticmethod
    def _sigmoid(t: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(t, -30, 30)))

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self._inputs(x) @ self.beta

    def probability(self, x: np.ndarray) -> np.ndarray:
        return self._sigmoid(self.logit(x))
