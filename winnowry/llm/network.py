"""A two-layer network for binary classification, with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.003
_ADAM_BETAS = (0.9, 0.999)
_CALIBRATION_STRIDE = 5
_MAX_ABS_INPUT = 6.0
_TEMPERATURES = np.exp2(np.linspace(-2, 4, 97))


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and one logit."""

    center: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return _forward(self.weights, self.standardize(features))[1]

    def standardize(self, features: np.ndarray) -> np.ndarray:
        """Convert features to z-scores using the training statistics, and clip outliers."""
        return np.clip(
            (features - self.center) / self.spread, -_MAX_ABS_INPUT, _MAX_ABS_INPUT
        )


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int = 32, seed: int = 0
) -> Network:
    """Train on a stratified 80% split and fit the temperature on the held-out rows.

    Unless both classes are present, the network predicts a constant: the smoothed positive rate.
    """
    n_features = features.shape[1]
    rng = np.random.default_rng(seed)
    prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, hidden_size))
    weights = (
        hidden_weights,
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        prior_logit,
    )
    if labels.all() or not labels.any():
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    is_holdout = np.zeros(len(labels), bool)
    for label in (False, True):
        is_holdout[np.flatnonzero(labels == label)[1::_CALIBRATION_STRIDE]] = True
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-6, weights)
    _train_with_adam(
        weights, network.standardize(features[~is_holdout]), labels[~is_holdout], rng
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 for empty input.

    Targets are smoothed as in Platt (1999); otherwise separable data would favor infinite confidence.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train_with_adam(
    weights, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimize cross-entropy with Adam and linear learning rate decay, updating weights in place."""
    hidden_weights, _, output_weights, _ = weights
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    beta1, beta2 = _ADAM_BETAS
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = _forward(weights, inputs[batch_indices])
        logit_grad = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + _WEIGHT_DECAY * output_weights,
            logit_grad.sum(keepdims=True),
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - beta2**step)
            / (1 - beta1**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            weight -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
