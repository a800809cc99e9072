"""Shared activation functions and optimizer for the classifiers trained in NumPy."""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute log(1 + e^x), whose derivative is the logistic function."""
    return np.logaddexp(0, values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights, epsilon: float = 1e-8):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one update, changing each weight by roughly ``learning_rate``."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._mean[name]
            second_moment = self._square[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._steps)) + self._epsilon
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / scale
            )
