"""Sigmoid function and Platt scaling for converting margins to probabilities."""

import numpy as np

NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_platt(
    margins: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to predict ``is_positive`` from the margins; return (slope, intercept).

    Targets are smoothed with one pseudo-count per class, so separable data has a finite solution.
    """
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([margins, np.ones_like(margins)])

    def log_loss(params: np.ndarray) -> float:
        logits = design @ params
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ params)
        hessian = design.T * (weights * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (probs - targets)))
        params = min(
            (params - step * step_size for step_size in (1, 0.5, 0.1, 0)), key=log_loss
        )
    return float(params[0]), float(params[1])
