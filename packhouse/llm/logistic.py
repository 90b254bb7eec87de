"""Logistic regression on a bounded sample of examples."""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_LBFGS_HISTORY_SIZE = 20


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> LinearModel:
    """Minimize the log loss plus the L2 term ``penalty / 2 * ||weights||^2`` with L-BFGS until convergence.

    An all-zero pseudo-example with target 0.5 keeps the bias finite when a class is missing.
    The result is deterministic for the same examples in the same order.
    """

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        log_odds = np.append(features @ weights.astype(features.dtype), 0) + bias
        targets = np.append(labels, 0.5)
        errors = sigmoid(log_odds) - targets
        loss = (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalty / 2 * weights @ weights
        return loss, np.append(
            errors[:-1].astype(features.dtype) @ features + penalty * weights,
            errors.sum(),
        )

    params = np.zeros(features.shape[1] + 1)
    loss, gradient = compute_loss_and_gradient(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while -gradient @ (step := _lbfgs_direction(gradient, history)) > _TOLERANCE * loss:
        while (trial := compute_loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if trial[0] >= loss:
            break
        if step @ (trial[1] - gradient) > 0:
            history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return LinearModel(params[:-1], float(params[-1]))


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction using the L-BFGS two-loop recursion over past steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
