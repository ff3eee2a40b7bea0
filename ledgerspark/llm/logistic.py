"""Logistic regression on a small table of counts aggregated by Spark."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: np.ndarray,
    strength: float,
) -> np.ndarray:
    """Fit logistic regression weights to aggregated counts using Newton's method.

    Each row of ``features`` represents ``totals`` observations, of which ``positives`` have label 1. An L2 penalty
    of the given ``strength`` shrinks the weights towards ``prior``, which is also the result for empty input.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + strength / 2 * ((weights - prior) ** 2).sum()
        )

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (totals * probabilities - positives) + strength * (
            weights - prior
        )
        hessian = (
            features.T * totals * probabilities * (1 - probabilities)
        ) @ features + strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
