"""Numerical helpers shared by the classifiers."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer that updates a single parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray, rate: float) -> None:
        self._values = values
        self._rate = rate
        self._n_steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self._n_steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        gradient_rms = np.sqrt(self._square / (1 - 0.999**self._n_steps))
        self._values -= (
            self._rate / (1 - 0.9**self._n_steps) * self._mean / (gradient_rms + 1e-8)
        )
