"""Gradient descent utilities for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update `parameters` in place with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Numerically stable for all values, including infinities."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
