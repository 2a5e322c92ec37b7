"""Logistic regression for a small number of weights, fitted on aggregated counts per feature pattern."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
    offsets: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior with precision ``l2_penalty``. Empty input returns the mean, ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights + offsets
        return (
            counts @ np.logaddexp(0, logits)
            - positives @ logits
            + l2_penalty / 2 * np.sum((weights - prior) ** 2)
        )

    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -features @ weights - offsets))
        gradient = features.T @ (counts * probs - positives) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            return weights
    raise ArithmeticError("the logistic fit did not converge")
