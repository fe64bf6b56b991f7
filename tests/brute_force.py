"""Brute-force reference implementations used to validate the Spark metrics and models."""

from collections.abc import Sequence

import numpy as np


def auc(p: Sequence[float], y: Sequence[int]) -> float | None:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    p, y = np.asarray(p), np.asarray(y)
    signs = np.sign(p[y == 1][:, None] - p[y == 0][None, :])
    return float((signs.mean() + 1) / 2) if signs.size else None


def average_precision(p: Sequence[float], y: Sequence[int]) -> float | None:
    """Return the mean precision, using each positive's score as an inclusive threshold."""
    p, y = np.asarray(p), np.asarray(y)
    return (
        float(np.mean([y[p >= score].mean() for score in p[y == 1]]))
        if y.any()
        else None
    )


def brier(p: Sequence[float], y: Sequence[int]) -> float:
    """Return the mean squared error of the predicted probabilities."""
    return float(np.mean((np.asarray(p) - np.asarray(y)) ** 2))


def isotonic(sizes: Sequence[int], positives: Sequence[int]) -> list[float]:
    """Compute isotonic regression rates directly from the max-min formula."""
    n = np.cumsum([0, *sizes])
    pos = np.cumsum([0, *positives])
    return [
        max(
            ((pos[i + 1 :] - pos[start]) / (n[i + 1 :] - n[start])).min()
            for start in range(i + 1)
        )
        for i in range(len(sizes))
    ]


class Logistic:
    """L2-regularized logistic regression, fitted with damped Newton steps."""

    def __init__(self, x, y, standardize: bool = True) -> None:
        x, y = np.asarray(x, float), np.asarray(y, float)
        is_constant = np.ptp(x, axis=0) == 0
        self.center = x.mean(axis=0) if standardize else np.zeros(x.shape[1])
        self.scale = (
            np.where(is_constant, 1.0, x.std(axis=0))
            if standardize
            else np.ones(x.shape[1])
        )
        design = self._design(x)
        ridge = np.diag([1.0] * x.shape[1] + [0.0])
        self.terms = np.zeros(design.shape[1])
        for _ in range(100):
            p = self.predict(x)
            hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge
            self.terms -= (
                np.linalg.solve(hessian, design.T @ (p - y) + ridge @ self.terms) / 2
            )

    def predict(self, x) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(np.asarray(x, float)) @ self.terms))

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.center) / self.scale, np.ones(len(x))])
