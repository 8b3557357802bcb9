"""Calibration of raw scores to probabilities with logistic regression."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method and return the intercept and slopes.

    The ``ridge`` (L2) penalty keeps the coefficients finite when the classes are separable or one
    class is missing. Empty input yields all zeros.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    penalty = ridge * np.eye(design_matrix.shape[1])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (labels - probs)) - penalty @ coefficients
        )
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + penalty
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients
