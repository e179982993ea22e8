"""Gated attention network that aggregates a document's passages into a single score.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018):

    h = tanh(W x + b)                                 passage encoding
    a = softmax(w . (tanh(V h) * sigmoid(U h)))       attention weight within the document
    score = sigmoid(c . sum(a h) + d)
"""

from typing import NamedTuple

import numpy as np

from plaudit.llm.blocks import sizes_to_offsets, concat_ranges

_ENCODING_SIZE = 32
_GATE_SIZE = 16
_STEPS = 600
_BATCH_BAGS = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class GatedAttention(NamedTuple):
    """Network weights. Each bag is a document whose instances are stored in consecutive rows."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rng: np.random.Generator) -> "GatedAttention":
        def init_weights(input_dim: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, input_dim**-0.5, (input_dim, *output_dims))

        return cls(
            init_weights(num_features, _ENCODING_SIZE),
            np.zeros(_ENCODING_SIZE),
            init_weights(_ENCODING_SIZE, _GATE_SIZE),
            init_weights(_ENCODING_SIZE, _GATE_SIZE),
            init_weights(_GATE_SIZE),
            init_weights(_ENCODING_SIZE),
            np.zeros(1),
        )

    def judge(self, instances: np.ndarray) -> np.ndarray:
        """Return the attention logit and classifier logit for each instance.

        The classifier is linear, so ``attention_pool`` needs only these, not the full encodings.
        """
        encodings, content, gate = self._layers(instances)
        classifier_logits = encodings @ self.classifier + self.classifier_bias
        return np.column_stack([(content * gate) @ self.attention, classifier_logits])

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean bag-level cross-entropy with respect to each weight."""
        encodings, content, gate = self._layers(instances)
        starts = sizes_to_offsets(bag_sizes)[:-1]
        weights = _softmax((content * gate) @ self.attention, bag_sizes)
        bag_encodings = np.add.reduceat(weights[:, None] * encodings, starts)
        errors = (
            _sigmoid(bag_encodings @ self.classifier + self.classifier_bias) - labels
        ) / len(labels)

        weighted_errors = errors.repeat(bag_sizes) * weights
        grad_logits = weighted_errors * (
            (encodings - bag_encodings.repeat(bag_sizes, axis=0)) @ self.classifier
        )
        grad_gated = np.outer(grad_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encodings = (1 - encodings**2) * (
            np.outer(weighted_errors, self.classifier)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        return GatedAttention(
            instances.T @ grad_encodings,
            grad_encodings.sum(axis=0),
            encodings.T @ grad_content,
            encodings.T @ grad_gate,
            grad_logits @ (content * gate),
            errors @ bag_encodings,
            errors.sum(keepdims=True),
        )

    def _layers(
        self, instances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encodings = np.tanh(instances @ self.encoder + self.encoder_bias)
        return (
            encodings,
            np.tanh(encodings @ self.content),
            _sigmoid(encodings @ self.gate),
        )


def attention_pool(
    logits: np.ndarray, bag_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute bag scores and per-instance attention weights from the output of ``judge``."""
    weights = _softmax(logits[:, 0], bag_sizes)
    return (
        _sigmoid(
            np.add.reduceat(weights * logits[:, 1], sizes_to_offsets(bag_sizes)[:-1])
        ),
        weights,
    )


def train(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int
) -> GatedAttention:
    """Train the network on bag-level labels using Adam with mini-batches of bags."""
    rng = np.random.default_rng(seed)
    network = GatedAttention.untrained(instances.shape[1], rng)
    feature_means = instances.mean(axis=0, dtype=np.float64)
    starts = sizes_to_offsets(bag_sizes)
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, _STEPS + 1):
        bag_indices = rng.integers(len(labels), size=_BATCH_BAGS)
        batch = (
            instances[concat_ranges(starts[bag_indices], bag_sizes[bag_indices])]
            - feature_means
        )
        grads = network.gradient(batch, bag_sizes[bag_indices], labels[bag_indices])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            grad += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_means @ network.encoder
    )


def _softmax(logits: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    starts = sizes_to_offsets(bag_sizes)[:-1]
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts).repeat(bag_sizes))
    return exp_logits / np.add.reduceat(exp_logits, starts).repeat(bag_sizes)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
