"""A gated attention classifier for bags of passages (Ilse, Tomczak and Welling, 2018).

h = tanh(x E + e)                            encoding of each passage
a = softmax((tanh(h V) * sigmoid(h U)) w)    attention over the passages of one document
score = sigmoid((sum of a * h) c + b)
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.passages import Bags
from ledgerloom.llm.training import Parameters, minimise_with_adam, sigmoid

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_BATCH = 64
_LEARNING_RATE = 0.01

# L2 regularization strength for the weights, expressed as an equivalent number of documents.
_PRIOR_WEIGHT = 0.3


class ForwardPass(NamedTuple):
    """Network activations. `pooled` and `scores` are per document; the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(params: Parameters, bags: Bags) -> ForwardPass:
    """Run the forward pass and score each bag."""
    offsets = lengths_to_offsets(bags.counts)[:-1]
    encoded = np.tanh(bags.features @ params["encoder"] + params["encoder_bias"])
    content = np.tanh(encoded @ params["content"])
    gate = sigmoid(encoded @ params["gate"])
    energy = (content * gate) @ params["attention"]
    exp_energy = np.exp(
        energy - np.maximum.reduceat(energy, offsets).repeat(bags.counts)
    )
    attention = exp_energy / np.add.reduceat(exp_energy, offsets).repeat(bags.counts)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    scores = sigmoid(pooled @ params["output"] + params["output_bias"])
    return ForwardPass(encoded, content, gate, attention, pooled, scores)


def compute_gradients(params: Parameters, bags: Bags, labels: np.ndarray) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, scores = forward(params, bags)
    d_logit = (scores - labels) / len(labels)
    d_pooled = np.outer(d_logit, params["output"]).repeat(bags.counts, axis=0)
    d_energy = attention * (
        d_pooled * (encoded - pooled.repeat(bags.counts, axis=0))
    ).sum(axis=1)
    d_gated = np.outer(d_energy, params["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = attention[:, None] * d_pooled
    d_encoded += d_content @ params["content"].T + d_gate @ params["gate"].T
    d_preactivation = d_encoded * (1 - encoded**2)
    return {
        "encoder": bags.features.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_energy @ (content * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def init_network(feature_count: int, rng: np.random.Generator) -> Parameters:
    """Initialize small random weights and a zero output layer, so every initial score is 0.5."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    return {
        "encoder": init_weights(feature_count, _HIDDEN),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": init_weights(_HIDDEN, _ATTENTION),
        "gate": init_weights(_HIDDEN, _ATTENTION),
        "attention": init_weights(_ATTENTION),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }


def train_network(bags: Bags, labels: np.ndarray, steps: int, seed: int) -> Parameters:
    """Train the network on bag-level labels, using random mini-batches."""
    rng = np.random.default_rng(seed)
    params = init_network(bags.features.shape[1], rng)
    if not len(labels):
        return params
    feature_mean = bags.features.mean(axis=0, dtype=np.float64)

    def compute_regularized_gradients(current_params: Parameters) -> Parameters:
        batch_idx = rng.integers(len(labels), size=_BAGS_PER_BATCH)
        counts, features = bags.take(batch_idx)
        grads = compute_gradients(
            current_params, Bags(counts, features - feature_mean), labels[batch_idx]
        )
        for name in ("encoder", "content", "gate", "output"):
            grads[name] += current_params[name] * (_PRIOR_WEIGHT / len(labels))
        return grads

    params = minimise_with_adam(
        params, compute_regularized_gradients, steps, _LEARNING_RATE
    )
    params["encoder_bias"] -= feature_mean @ params["encoder"]
    return params
