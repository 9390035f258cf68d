"""Logistic regression on a small sparse design matrix, with support for soft labels."""

from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 1500


class SparseDesignMatrix(NamedTuple):
    """A sparse examples-by-features matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_examples: int) -> np.ndarray:
        """Multiply the matrix by the vector ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], n_examples)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_logistic(
    design: SparseDesignMatrix,
    positives: np.ndarray,
    totals: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    """Fit regression weights to ``positives`` successes out of ``totals`` trials per example.

    ``ridge`` holds each feature's L2 penalty, which must be positive. Uses Nesterov accelerated
    gradient descent, with per-feature step sizes from an upper bound on the Hessian.
    """
    rows, columns, values = design
    weighted_norms = np.bincount(rows, np.abs(values), len(totals)) * totals
    step_sizes = 1 / (
        np.bincount(columns, np.abs(values) * weighted_norms[rows], len(ridge)) / 4
        + ridge
    )
    weights = lookahead = np.zeros(len(ridge))
    for step in range(_NUM_ITERATIONS):
        residuals = totals * sigmoid(design.times(lookahead, len(totals))) - positives
        gradient = (
            np.bincount(columns, values * residuals[rows], len(ridge))
            + ridge * lookahead
        )
        new_weights = lookahead - step_sizes * gradient
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
