"""Optimisation routines for fitting small models to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds):
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_map_weights(
    loss_fn: LossFunction, prior_mean: np.ndarray, precision: float, max_iter: int = 200
) -> np.ndarray:
    """Find the weights that minimise a convex loss under a Gaussian prior, using L-BFGS.

    ``loss_fn`` returns the negative log-likelihood and its gradient. With no data, the result is
    ``prior_mean``.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(weights)
        deviation = weights - prior_mean
        return (
            loss + precision * (deviation @ deviation) / 2,
            gradient + precision * deviation,
        )

    weights, history = prior_mean.astype(float), deque(maxlen=20)
    loss, gradient = objective(weights)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) + 1e-9:
            step /= 2
        if loss - trial[0] < 1e-7 * (1 + abs(loss)):
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray, precision: float
) -> np.ndarray:
    """Fit a logistic regression and return its weights."""

    def loss_fn(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = np.logaddexp(0, log_odds).sum() - log_odds @ labels
        return loss, (sigmoid(log_odds) - labels) @ features

    return fit_map_weights(loss_fn, prior_mean, precision)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
