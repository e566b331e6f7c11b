"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS, _BATCH_SIZE = 1500, 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 3e-4
_FOLDS = 4
_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class Network:
    """A ReLU hidden layer and a single output whose logit is divided by ``temperature``."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_calibrated(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Train on all examples and calibrate the temperature on out-of-fold predictions.

    With only one class or too few examples to cross-validate, return a constant model that predicts
    the Laplace-smoothed label mean (0.5 if there are no labels).
    """
    if len(labels) < _FOLDS or labels.min() == labels.max():
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return Network(
            np.zeros((inputs.shape[1], 1)), np.zeros(1), np.zeros(1), np.log([odds])
        )
    folds = np.arange(len(labels)) % _FOLDS
    oof_logits = np.empty(len(labels))
    for fold in range(_FOLDS):
        held_out = folds == fold
        oof_logits[held_out] = _train(inputs[~held_out], labels[~held_out]).logits(
            inputs[held_out]
        )
    return replace(
        _train(inputs, labels), temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the negative log-likelihood (Guo et al., 2017).

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a perfectly classified sample.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(np.logaddexp(0, scaled) - targets * scaled)

    return float(min(_TEMPERATURES, key=loss))


def _train(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Minimise L2-regularised cross-entropy using Adam with linear learning rate decay to zero."""
    rng = np.random.RandomState(0)
    weights = [
        rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    ]
    network = Network(*weights)
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.randint(len(labels), size=_BATCH_SIZE)
        batch_inputs = inputs[batch_indices]
        hidden = network.hidden(batch_inputs)
        error = (
            network.probabilities(batch_inputs) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        gradients = (
            batch_inputs.T @ hidden_error + _WEIGHT_DECAY * network.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * network.output_weights,
            error.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, (first_moment, second_moment), gradient in zip(
            weights, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
