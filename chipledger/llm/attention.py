"""A multiple instance classifier for bags of passages, trained on bag-level labels.

Each passage is encoded by a small network. Gated attention assigns passage weights that sum to
one within each bag, and the weighted mean is classified (Ilse, Tomczak and Welling,
"Attention-based Deep Multiple Instance Learning", 2018).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chipledger.llm.passages import Bags
from chipledger.llm.training import sigmoid

_ENCODED, _ATTENDED = 32, 16
_BAGS_PER_STEP = 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-3


class Weights(NamedTuple):
    """Trainable model parameters."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` are per bag; the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(weights: Weights, bags: Bags) -> Activations:
    """Run the forward pass. Each bag must contain at least one passage."""
    starts = bags.bounds[:-1]
    sizes = np.diff(bags.bounds)
    encoded = np.tanh(bags.features @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = sigmoid(encoded @ weights.gate)
    logits = (content * gate) @ weights.attention
    exp_logits = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    attention = exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encoded, content, gate, attention, pooled, scores)


def gradient(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean log loss with respect to each weight."""
    encoded, content, gate, attention, pooled, scores = forward(weights, bags)
    sizes = np.diff(bags.bounds)
    errors = (scores - labels) / len(labels)
    weighted_errors = np.repeat(errors, sizes) * attention
    d_logits = weighted_errors * (
        (encoded - np.repeat(pooled, sizes, axis=0)) @ weights.output
    )
    d_gated = np.outer(d_logits, weights.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (1 - encoded**2) * (
        np.outer(weighted_errors, weights.output)
        + d_content @ weights.content.T
        + d_gate @ weights.gate.T
    )
    return Weights(
        encoder=bags.features.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=d_logits @ (content * gate),
        output=errors @ pooled,
        output_bias=errors.sum(keepdims=True),
    )


def initial_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so every bag scores 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return Weights(
        encoder=init_layer(num_features, _ENCODED),
        encoder_bias=np.zeros(_ENCODED),
        content=init_layer(_ENCODED, _ATTENDED),
        gate=init_layer(_ENCODED, _ATTENDED),
        attention=init_layer(_ATTENDED),
        output=np.zeros(_ENCODED),
        output_bias=np.zeros(1),
    )


@dataclass(frozen=True, eq=False)
class AttentionModel:
    """Trained weights, with the `mean` and `spread` used to standardize input features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, steps: int = 800) -> "AttentionModel":
        """Train with Adam on seeded mini-batches. Empty input keeps the initial weights."""
        rng = np.random.default_rng(0)
        num_features = bags.features.shape[1]
        weights = initial_weights(num_features, rng)
        if not len(labels):
            return cls(np.zeros(num_features), np.ones(num_features), weights)
        model = cls(
            bags.features.mean(0, float), bags.features.std(0, float) + 0.02, weights
        )
        moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(labels), size=_BAGS_PER_STEP)
            grads = gradient(
                weights, model._scaled(bags.take(batch_idx)), labels[batch_idx]
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, grad, (first_moment, second_moment) in zip(
                weights, grads, moments
            ):
                grad += _WEIGHT_DECAY * weight
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                weight -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def apply(self, bags: Bags) -> Activations:
        """Compute bag scores and per-passage attention weights."""
        return forward(self.weights, self._scaled(bags))

    def _scaled(self, bags: Bags) -> Bags:
        return Bags((bags.features - self.mean) / self.spread, bags.bounds)
