"""Probability calibration of raw classifier scores on held-out data."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


@dataclass(frozen=True)
class Isotonic:
    """An isotonic calibrator that interpolates `(scores, probabilities)`, clamped at both ends."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit by least squares using pool adjacent violators. With no rows, all scores map to 0."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        blocks = []
        for high, n_positive, n in zip(
            unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            low = high
            while blocks and blocks[-1][2] * n >= n_positive * blocks[-1][3]:
                low, _, prev_n_positive, prev_n = blocks.pop()
                n_positive, n = n_positive + prev_n_positive, n + prev_n
            blocks.append((low, high, n_positive, n))
        knots = {
            end: n_positive / n
            for low, high, n_positive, n in blocks
            for end in (low, high)
        } or {0: 0}
        return cls(np.array(list(knots), float), np.array(list(knots.values()), float))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood scaling temperature, or 1 if either class is missing.

    Platt's label smoothing keeps perfectly separable data from giving probabilities of 0 or 1.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not (n_positive and n_negative):
        return 1.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))
