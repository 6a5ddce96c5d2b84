"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. The bytes of a chunk are embedded and convolved with
learned filters, and each filter is max-pooled over the whole chunk and over each quarter of it. The
difference between the two measures diversity, which repetitive text lacks. A hidden layer maps these
features to a chunk logit, and the sigmoid of the mean chunk logit is the text's probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tripledger.llm.texts import RaggedArray, spread, utf8_bytes
from tripledger.task_files import register_pickle_by_value

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
_FILTER_BYTES = 5
_NUM_FILTERS = 32
_NUM_POOLS = 4
_EMBEDDING_DIM = 8
_HIDDEN_DIM = 32

# Short texts are padded with the first ID after the 256 byte values.
_PADDING_ID = 256
_VOCAB_SIZE = 257

# Chunks per inference batch, sized so that the feature maps should fit in the CPU cache.
_INFERENCE_BATCH_CHUNKS = 48
# Texts per training step, and random chunks sampled from each text.
_TRAIN_BATCH_SIZE = 64
_TRAIN_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


class ByteConvNet(NamedTuple):
    """The model weights, a few thousand parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Nulls are scored as empty text."""
        text_bytes = utf8_bytes(texts)
        chunk_counts = _count_chunks(text_bytes)
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_indices = spread(np.zeros_like(chunk_counts), chunk_counts)
        logits = np.empty(len(text_indices))
        for start in range(0, len(text_indices), _INFERENCE_BATCH_CHUNKS):
            batch = slice(start, start + _INFERENCE_BATCH_CHUNKS)
            pooled = self._responses(
                _extract_windows(text_bytes, text_indices[batch], chunk_indices[batch])
            ).max(axis=1)
            logits[batch] = self._activations(_pool_features(pooled)) @ self.output
        return _sigmoid(
            np.bincount(text_indices, logits) / chunk_counts + self.output_bias
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteConvNet:
        """Compute the mean log loss gradient. Each text must have the same number of consecutive chunks."""
        feature_maps = self._responses(windows)
        pooled = feature_maps.max(axis=1)
        features = _pool_features(pooled)
        activations = self._activations(features)
        logits = (activations @ self.output).reshape(len(labels), -1)
        errors = _sigmoid(logits.mean(axis=1) + self.output_bias) - labels

        grad_logits = np.repeat(errors / logits.size, logits.shape[1])
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_max, grad_diversity = np.hsplit(grad_hidden @ self.hidden.T, 2)
        pool_indices, chunk_indices, _ = np.indices(pooled.shape, sparse=True)
        grad_pooled = (pool_indices == pooled.argmax(axis=0)) * (
            grad_max + grad_diversity
        ) - grad_diversity / _NUM_POOLS
        # Max pooling backpropagates only through each filter's argmax window.
        max_windows = windows[
            pool_indices * feature_maps.shape[1] + feature_maps.argmax(axis=1),
            chunk_indices,
        ]
        flat_indices = (
            np.arange(_NUM_FILTERS * _FILTER_BYTES).reshape(_NUM_FILTERS, -1)
            * _VOCAB_SIZE
            + max_windows
        )
        grad_tokens = np.bincount(
            flat_indices.ravel(),
            grad_pooled.repeat(_FILTER_BYTES),
            _NUM_FILTERS * _FILTER_BYTES * _VOCAB_SIZE,
        ).reshape(_NUM_FILTERS, _FILTER_BYTES, _VOCAB_SIZE)
        return ByteConvNet(
            embedding=np.tensordot(grad_tokens, self.filters, axes=([0, 1], [0, 1])),
            filters=grad_tokens @ self.embedding,
            hidden=features.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution feature maps, with shape (pool, position in pool, chunk, filter)."""
        embedded = self.embedding.take(windows, axis=0).reshape(*windows.shape[:2], -1)
        feature_maps = embedded @ np.ascontiguousarray(
            self.filters.reshape(_NUM_FILTERS, -1).T
        )
        return feature_maps.reshape(_NUM_POOLS, -1, *feature_maps.shape[1:])

    def _activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)


def fit(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ByteConvNet:
    """Train a model on texts labelled 0 or 1, using Adam with learning rate decay.

    Sampling is class-balanced so that the minority class is learnt as well as the majority. If
    either class is missing, training is skipped and the model predicts the prior probability of
    label 1, with add-one smoothing, for every text.
    """
    rng = np.random.default_rng(seed)
    model = _init_model(rng, share=(labels.sum() + 1) / (len(labels) + 2))
    if len(np.unique(labels)) < 2:
        return model

    text_bytes = utf8_bytes(texts)
    chunk_counts = _count_chunks(text_bytes)
    sample_probs = 0.5 / np.bincount(labels)[labels]
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step in range(1, steps + 1):
        batch = rng.choice(len(labels), _TRAIN_BATCH_SIZE, p=sample_probs)
        text_indices = batch.repeat(_TRAIN_CHUNKS_PER_TEXT)
        grads = model.gradient(
            _extract_windows(
                text_bytes, text_indices, rng.integers(chunk_counts[text_indices])
            ),
            labels[batch],
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, (exp_avg, exp_avg_sq) in zip(model, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return model


def _init_model(rng: np.random.Generator, share: float) -> ByteConvNet:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return ByteConvNet(
        embedding=sample_normal(0.1, _VOCAB_SIZE, _EMBEDDING_DIM),
        filters=sample_normal(0.2, _NUM_FILTERS, _FILTER_BYTES, _EMBEDDING_DIM),
        hidden=sample_normal(0.2, 2 * _NUM_FILTERS, _HIDDEN_DIM),
        hidden_bias=np.zeros(_HIDDEN_DIM, np.float32),
        output=np.zeros(_HIDDEN_DIM, np.float32),
        output_bias=np.log([share / (1 - share)], dtype=np.float32),
    )


def _pool_features(pooled: np.ndarray) -> np.ndarray:
    """Concatenate, per chunk, each filter's global max and its excess over the mean pooled value."""
    global_max = pooled.max(axis=0)
    return np.hstack([global_max, global_max - pooled.mean(axis=0)])


def _count_chunks(texts: RaggedArray) -> np.ndarray:
    return (
        1
        + (np.maximum(texts.lengths - CHUNK_BYTES, 0) + CHUNK_STRIDE - 1)
        // CHUNK_STRIDE
    )


def _extract_windows(
    texts: RaggedArray, text_indices: np.ndarray, chunk_indices: np.ndarray
) -> np.ndarray:
    """Return filter-sized sliding windows of token IDs for the given texts and chunks.

    The last chunk is aligned with the end of its text, so only texts shorter than a chunk are padded.
    """
    text_starts = texts.bounds[text_indices]
    text_ends = texts.bounds[text_indices + 1]
    chunk_starts = np.maximum(
        np.minimum(text_starts + chunk_indices * CHUNK_STRIDE, text_ends - CHUNK_BYTES),
        text_starts,
    )
    positions = chunk_starts + np.arange(CHUNK_BYTES)[:, None]
    in_bounds = positions < text_ends
    token_ids = np.full(positions.shape, _PADDING_ID)
    token_ids[in_bounds] = texts.values[positions[in_bounds]]
    return sliding_window_view(token_ids, _FILTER_BYTES, axis=0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


register_pickle_by_value(__name__)
