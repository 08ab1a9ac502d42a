"""A two-layer MLP binary classifier, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from framewise.llm.training import Weights, minimise

_STEPS = 500
_BATCH = 256
_RATE = 0.01
_DECAY = 1e-3
_FOLDS = 4
_TEMPERATURES = np.geomspace(0.1, 100, 301)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]


@dataclass(frozen=True)
class Network:
    """An MLP that maps standardised features to a logit through one hidden ReLU layer."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class."""
        inputs = (features - self.centre) / self.scale
        weights = self.weights
        # Avoid matmul: its rounding depends on batch position, so identical rows could differ.
        hidden = (
            np.einsum("ij,jk->ik", inputs, weights["hidden"]) + weights["hidden_bias"]
        )
        return (np.maximum(hidden, 0) * weights["output"]).sum(axis=1) + weights[
            "output_bias"
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def _fit_network(features: np.ndarray, labels: np.ndarray, hidden_size: int) -> Network:
    rng = np.random.default_rng(0)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    inputs = (features - mean) / std
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    weights = {
        "hidden": rng.normal(0, 0.3 / len(mean) ** 0.5, (len(mean), hidden_size)),
        "hidden_bias": np.zeros(hidden_size),
        "output": rng.normal(0, 0.3 / hidden_size**0.5, hidden_size),
        "output_bias": np.log([positive_rate / (1 - positive_rate)]),
    }

    def compute_gradients(weights: Weights) -> Weights:
        batch = rng.integers(len(labels), size=_BATCH)
        activations, logits = _forward(weights, inputs[batch])
        d_logits = (_sigmoid(logits) - labels[batch]) / _BATCH
        d_hidden = np.outer(d_logits, weights["output"]) * (activations > 0)
        return {
            "hidden": inputs[batch].T @ d_hidden + _DECAY * weights["hidden"],
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ activations + _DECAY * weights["output"],
            "output_bias": d_logits.sum(keepdims=True),
        }

    return Network(mean, std, minimise(weights, compute_gradients, _STEPS, _RATE))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy loss.

    Labels are smoothed as in Platt scaling, so that perfectly separated classes do not push the
    probabilities to 0 or 1.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int
) -> Network:
    """Train on all examples (at least one is required) and calibrate on out-of-fold logits."""
    network = _fit_network(features, labels, hidden_size)
    if len(labels) < 2 * _FOLDS:
        return network
    oof_logits = np.empty(len(labels))
    for fold in range(_FOLDS):
        held_out = np.arange(len(labels)) % _FOLDS == fold
        oof_logits[held_out] = _fit_network(
            features[~held_out], labels[~held_out], hidden_size
        ).logits(features[held_out])
    return replace(network, temperature=fit_temperature(oof_logits, labels))
