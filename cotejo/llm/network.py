"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

BATCH_ROWS = 128
STEPS = 3000
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4
# L1 penalty on the input weights, relative to the summed loss. Suppresses uninformative features when labels are scarce.
SPARSITY = 0.5
# Adam's decay rates (beta1, beta2) for the first and second moment estimates.
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999
# Outlying features are clipped to this many standard deviations from the training mean.
MAX_DEVIATIONS = 6
CALIBRATION_SHARE = 0.2
TEMPERATURES = np.geomspace(0.05, 20, 301)


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised features, one ReLU hidden layer and a temperature-scaled output logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden_units: int = 32,
        seed: int = 0,
    ) -> Self:
        """Train the model and calibrate it on a holdout split. Labels are in [0, 1]; with none, it always predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        input_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
        weights = [
            input_weights,
            np.zeros(hidden_units),
            np.zeros(hidden_units),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(np.zeros(num_features), np.ones(num_features), weights)
        holdout_idx, train_idx = np.split(
            rng.permutation(len(labels)), [int(CALIBRATION_SHARE * len(labels))]
        )
        train_features = features[train_idx].astype(np.float64)
        model = cls(
            train_features.mean(axis=0),
            np.maximum(train_features.std(axis=0), 1e-6),
            weights,
        )
        model._train(model._standardised(train_features), labels[train_idx], rng)
        return (
            model.calibrated(features[holdout_idx], labels[holdout_idx])
            if len(holdout_idx)
            else model
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self._layers(self._standardised(features))[1] / self.temperature
        )

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy of the model with the temperature that maximises the likelihood of the labels.

        Labels are Laplace-smoothed, since perfect predictions would otherwise drive the temperature to zero.
        """
        positives = labels.sum()
        negatives = (1 - labels).sum()
        targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
            negatives + 2
        )
        _, logits = self._layers(self._standardised(features))
        losses = [
            np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
            for t in TEMPERATURES
        ]
        return replace(self, temperature=float(TEMPERATURES[np.argmin(losses)]))

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.spread, -MAX_DEVIATIONS, MAX_DEVIATIONS
        )

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        input_weights, hidden_bias, output_weights, output_bias = self.weights
        hidden = np.maximum(inputs @ input_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _gradients(
        self, inputs: np.ndarray, labels: np.ndarray, l1_penalty: float
    ) -> list[np.ndarray]:
        input_weights, _, output_weights, _ = self.weights
        hidden, logits = self._layers(inputs)
        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grads
            + WEIGHT_DECAY * input_weights
            + l1_penalty * np.sign(input_weights),
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + WEIGHT_DECAY * output_weights,
            logit_grads.sum(keepdims=True),
        ]

    def _train(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        first_moments = [np.zeros_like(weight) for weight in self.weights]
        second_moments = [np.zeros_like(weight) for weight in self.weights]
        for step in range(1, STEPS + 1):
            batch_idx = rng.integers(len(labels), size=BATCH_ROWS)
            gradients = self._gradients(
                inputs[batch_idx], labels[batch_idx], SPARSITY / len(labels)
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * (1 - SQUARE_MOMENTUM**step) ** 0.5
                / (1 - MOMENTUM**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                first_moment += (1 - MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - SQUARE_MOMENTUM) * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
