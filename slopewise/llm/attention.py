"""A small network for multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A passage is encoded as ``h = tanh(W [statistics, word vectors])``. Its attention weight is the softmax of
``w^T (tanh(V h) * sigmoid(U h))`` over its document's passages. The document's score is a logistic function of the
attention-weighted mean of ``h``. Only documents are labelled: the network learns which passages explain each label.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from slopewise.llm.passages import PASSAGE_WORDS, WORD_BUCKETS, Passages
from slopewise.llm.support.spans import parent_indices, sums

WORD_WIDTH = 4
HIDDEN_WIDTH = 16
ATTENTION_WIDTH = 8

#: Adam learning rate and weight decay for the layers, and SGD learning rate for the word embeddings. SGD updates a
#: word in proportion to its gradient, which keeps rare words from overfitting to individual documents.
LAYER_RATE = 0.02
WEIGHT_DECAY = 1e-4
WORD_RATE = 4.0


class Activations(NamedTuple):
    """Activations of one forward pass. ``pooled`` and ``scores`` are per document; the rest are per passage."""

    inputs: np.ndarray
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention:
    """Gated attention document classifier. An untrained model scores every document 0.5."""

    def __init__(self, statistics: np.ndarray, seed: int = 0) -> None:
        """Initialize the weights and fit input standardization to the ``statistics`` of representative passages."""
        self.center = statistics.mean(axis=0)
        self.scale = np.maximum(statistics.std(axis=0), 0.05)
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        self.word_vectors = np.zeros((WORD_BUCKETS, WORD_WIDTH), np.float32)
        self.layers = {
            "encoder": init_weights(1 + statistics.shape[1] + WORD_WIDTH, HIDDEN_WIDTH),
            "content": init_weights(HIDDEN_WIDTH, ATTENTION_WIDTH),
            "gate": init_weights(HIDDEN_WIDTH, ATTENTION_WIDTH),
            "attention": init_weights(ATTENTION_WIDTH),
            "output": np.zeros(HIDDEN_WIDTH),
            "bias": np.zeros(1),
        }

    def forward(self, passages: Passages) -> Activations:
        """Score documents from their passages."""
        layers = self.layers
        doc_indices = parent_indices(passages.bounds)
        embeddings = (
            sums(self.word_vectors.take(passages.words, axis=0), passages.word_bounds)
            / PASSAGE_WORDS**0.5
        )
        inputs = np.column_stack(
            [
                np.ones(len(doc_indices)),
                (passages.statistics - self.center) / self.scale,
                embeddings,
            ]
        )
        hidden = np.tanh(inputs @ layers["encoder"])
        content = np.tanh(hidden @ layers["content"])
        gate = _sigmoid(hidden @ layers["gate"])
        weights = np.exp((content * gate) @ layers["attention"])
        attention = weights / sums(weights, passages.bounds)[doc_indices]
        pooled = sums(attention[:, None] * hidden, passages.bounds)
        scores = _sigmoid(pooled @ layers["output"] + layers["bias"])
        return Activations(inputs, hidden, content, gate, attention, pooled, scores)

    def gradients(
        self, passages: Passages, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the mean cross-entropy gradients: one per layer, and one per passage shared by its word embeddings."""
        layers = self.layers
        doc_indices = parent_indices(passages.bounds)
        inputs, hidden, content, gate, attention, pooled, scores = self.forward(
            passages
        )
        d_logit = (scores - labels) / len(labels)
        d_passage_logit = d_logit[doc_indices] * attention
        d_attention_logit = d_passage_logit * (
            (hidden - pooled[doc_indices]) @ layers["output"]
        )
        d_product = np.outer(d_attention_logit, layers["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_hidden = (
            np.outer(d_passage_logit, layers["output"])
            + d_content @ layers["content"].T
            + d_gate @ layers["gate"].T
        )
        d_preactivation = d_hidden * (1 - hidden**2)
        layer_grads = {
            "encoder": inputs.T @ d_preactivation,
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attention": d_attention_logit @ (content * gate),
            "output": d_logit @ pooled,
            "bias": d_logit.sum(keepdims=True),
        }
        return (
            layer_grads,
            d_preactivation @ layers["encoder"][-WORD_WIDTH:].T / PASSAGE_WORDS**0.5,
        )

    def train(self, batches: Sequence[tuple[Passages, np.ndarray]], steps: int) -> None:
        """Cycle through the labelled batches for ``steps`` updates, decaying the learning rates to zero."""
        first_moments = dict.fromkeys(self.layers, 0.0)
        second_moments = dict.fromkeys(self.layers, 0.0)
        for step in range(1, steps + 1):
            passages, labels = batches[step % len(batches)]
            layer_grads, word_grads = self.gradients(passages, labels)
            lr_scale = min(1.0, 2 * (1 - (step - 1) / steps))
            for name, layer in self.layers.items():
                gradient = layer_grads[name] + WEIGHT_DECAY * layer
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                rms = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
                layer -= (
                    LAYER_RATE * lr_scale * first_moments[name] / (1 - 0.9**step) / rms
                )
            for component, update in zip(
                self.word_vectors.T, (-WORD_RATE * lr_scale * word_grads).T, strict=True
            ):
                np.add.at(
                    component,
                    passages.words,
                    np.repeat(update.astype(np.float32), np.diff(passages.word_bounds)),
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
