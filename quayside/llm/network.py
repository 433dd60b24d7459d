"""A two-layer binary classifier with temperature-calibrated probabilities."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 3_000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.1, 10, 201)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Network:
    """MLP with standardised inputs, a ReLU hidden layer and a logit divided by ``temperature``."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        target_std: np.ndarray,
        hidden_dim: int,
        seed: int,
    ) -> "Network":
        """Minimise cross-entropy with Adam, scaling inputs to standard deviation ``target_std``."""
        rng = np.random.default_rng(seed)
        mean = inputs.mean(axis=0)
        scale = np.maximum(inputs.std(axis=0), 1e-3) / target_std
        scaled = (inputs - mean) / scale
        input_dim = inputs.shape[1]
        parameters = [
            rng.normal(0, input_dim**-0.5, (input_dim, hidden_dim)),
            np.zeros(hidden_dim),
            rng.normal(0, hidden_dim**-0.5, hidden_dim),
            np.zeros(1),
        ]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            gradients = _compute_gradients(
                scaled[batch_indices], labels[batch_indices], *parameters
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(mean, scale, *parameters)

    def calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the network with the temperature that minimises log loss on held-out data.

        Targets are smoothed as in Platt scaling, so that perfectly classified data does not drive
        the temperature to zero.
        """
        if not len(labels):
            return self
        n_pos = labels.sum()
        targets = np.where(
            labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
        )
        logits = self.logits(inputs)[:, None] / _TEMPERATURES
        losses = (np.logaddexp(0, logits) - targets[:, None] * logits).sum(axis=0)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        scaled = (inputs - self.centre) / self.spread
        hidden = np.maximum(scaled @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def _compute_gradients(
    inputs, labels, hidden_weights, hidden_bias, output_weights, output_bias
):
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        errors @ hidden + _WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    )
