"""A two-layer neural network for binary classification, implemented in NumPy."""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.calibration import sigmoid

_BATCH_ROWS = 256
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3

# Inputs are clipped to this many standard deviations from the training mean.
_INPUT_LIMIT = 8


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a linear output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_hidden: int,
        n_steps: int,
        seed: int,
    ) -> "Network":
        """Minimise logistic loss with Adam. If a class is missing, the model predicts the prior."""
        rng = np.random.default_rng(seed)
        n_rows, n_features = features.shape
        network = cls(
            features.mean(axis=0, dtype=float) if n_rows else np.zeros(n_features),
            features.std(axis=0, dtype=float) + 1e-4 if n_rows else np.ones(n_features),
            rng.normal(size=(n_features, n_hidden)) / np.sqrt(n_features),
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.log([(labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)]),
        )
        if 0 < labels.sum() < n_rows:
            network._descend(features, labels, n_steps, rng)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return self._layers(features)[-1]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = ((features - self.centre) / self.scale).clip(
            -_INPUT_LIMIT, _INPUT_LIMIT
        )
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def _descend(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        params = (
            self.hidden_weights,
            self.hidden_biases,
            self.output_weights,
            self.output_bias,
        )
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            inputs, hidden, logits = self._layers(features[batch_indices])
            logit_grads = (sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
            hidden_grads = np.outer(logit_grads, self.output_weights) * (hidden > 0)
            grads = (
                inputs.T @ hidden_grads + _WEIGHT_DECAY * self.hidden_weights,
                hidden_grads.sum(axis=0),
                logit_grads @ hidden + _WEIGHT_DECAY * self.output_weights,
                logit_grads.sum(keepdims=True),
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / n_steps)
            for param, grad, (first_moment, second_moment) in zip(
                params, grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                grad_rms = np.sqrt(second_moment / (1 - 0.999**step) + 1e-12)
                param -= learning_rate * first_moment / (1 - 0.9**step) / grad_rms
