"""Numerical routines for fitting small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 60,
) -> np.ndarray:
    """Minimise a smooth function using L-BFGS with a backtracking line search."""
    x, history = x0, deque(maxlen=8)
    loss, gradient = loss_and_gradient(x)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(x + step))[0] > loss + 1e-4 * (
            step @ gradient
        ):
            step /= 2
            if np.abs(step).max() < 1e-10:
                return x
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        improvement, x, (loss, gradient) = loss - trial[0], x + step, trial
        if improvement <= 1e-5 * abs(loss):
            break
    return x


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights, intercept first."""
    design_matrix = np.column_stack([np.ones(len(features)), features])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ weights
        loss = (
            np.logaddexp(0, log_odds).sum()
            - log_odds @ labels
            + l2_penalty * (weights @ weights) / 2
        )
        return (
            loss,
            design_matrix.T @ (sigmoid(log_odds) - labels) + l2_penalty * weights,
        )

    return minimise(loss_and_gradient, np.zeros(design_matrix.shape[1]))


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)
        ) * step
    return direction
