"""A byte-level convolutional network for text classification.

Each text is split into overlapping chunks. The bytes are embedded, convolved with the filters and max-pooled per
chunk. The mean and maximum across chunks feed a single sigmoid output. Pooling is the only non-linearity before the
output: with ReLU, filters die early in training and the model misses whole categories of low-quality text.

A byte's embedding is the sum of a vector for its value, one for its character class (letter, digit, ...), and one
more if it ends a repeat, meaning that the same 8-gram also occurred shortly before. Without this feature, filters only
a few bytes wide could not detect repeated words.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidegauge.llm.texts import GOLDEN_RATIO_64, eight_byte_grams
from tidegauge.llm.training import Adam, Weights, random_snippet, init_weights, sigmoid

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
FILTER_BYTES = 6
FILTERS = 16
EMBEDDING_SIZE = 8
REPEAT_DISTANCE = 32

_PADDING = b"\xff"
_CHUNKS_PER_BLOCK = 32
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    string.whitespace,
)
# One row per symbol (see `_encode_symbols`) encoding its character class and repeat flag. The scale factor encourages
# the model to use these features before it memorises individual byte values.
_SYMBOL_FEATURES = 3 * np.float32(
    [
        [*(chr(symbol % 256) in chars for chars in _CHAR_CLASSES), symbol >= 256]
        for symbol in range(512)
    ]
)


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks, one per row. The last is padded with a byte that UTF-8 never uses."""
    stride = CHUNK_BYTES - OVERLAP_BYTES
    num_chunks = max(1, -((OVERLAP_BYTES - len(text)) // stride))
    padded = text.ljust(num_chunks * stride + OVERLAP_BYTES, _PADDING)
    return np.ndarray((num_chunks, CHUNK_BYTES), np.uint8, padded, strides=(stride, 1))


def _encode_symbols(chunks: np.ndarray) -> np.ndarray:
    """Encode each byte as its value, plus 256 if it ends a recently repeated 8-gram."""
    ngrams = eight_byte_grams(chunks.tobytes() + bytes(7)).reshape(chunks.shape)[:, :-7]
    ngrams = np.ascontiguousarray(
        (ngrams * GOLDEN_RATIO_64 >> np.uint64(32)).astype(np.uint32).T
    )
    is_repeat = np.zeros(chunks.shape[::-1], bool)
    for lag in range(1, REPEAT_DISTANCE + 1):
        is_repeat[7 + lag :] |= ngrams[lag:] == ngrams[:-lag]
    return chunks + is_repeat.T * np.uint16(256)


@dataclass(frozen=True)
class _ChunkBatch:
    """The concatenated chunks of several texts, with each text's start index and chunk count."""

    chunks: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> _ChunkBatch:
        chunks_per_text = [split_into_chunks(text) for text in texts]
        counts = np.array([len(text_chunks) for text_chunks in chunks_per_text])
        return cls(np.concatenate(chunks_per_text), np.cumsum(counts) - counts, counts)

    def blocks(self) -> list[np.ndarray]:
        return np.split(
            self.chunks, range(_CHUNKS_PER_BLOCK, len(self.chunks), _CHUNKS_PER_BLOCK)
        )

    def combine(self, pooled: np.ndarray) -> np.ndarray:
        means = (
            np.add.reduceat(pooled, self.starts, dtype=np.float64)
            / self.counts[:, None]
        )
        return np.hstack([means, np.maximum.reduceat(pooled, self.starts)])


@dataclass(frozen=True)
class ByteCnn:
    """A byte-level CNN with about three thousand parameters, regardless of the training data."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: Sequence[int],
        steps: int = 600,
        batch_size: int = 32,
        seed: int = 0,
    ) -> ByteCnn:
        """Minimise log loss on random snippets of texts labelled 0 or 1. With no training data, every text scores 0.5."""
        rng = np.random.default_rng(seed)
        model = cls(
            {
                "values": init_weights(rng, 256, EMBEDDING_SIZE, scale=0.03),
                "traits": init_weights(
                    rng, _SYMBOL_FEATURES.shape[1], EMBEDDING_SIZE, scale=0.3
                ),
                "filters": init_weights(rng, FILTER_BYTES * EMBEDDING_SIZE, FILTERS),
                "output": np.zeros(2 * FILTERS, np.float32),
                "output_bias": np.zeros(1, np.float32),
            }
        )
        optimiser = Adam(model.weights, 0.02, steps, decay=0.2)
        targets = np.asarray(labels)
        for _ in range(steps if texts else 0):
            batch_indices = rng.integers(len(texts), size=batch_size)
            snippets = [
                random_snippet(texts[i], CHUNK_BYTES, 8 * CHUNK_BYTES, rng)
                for i in batch_indices
            ]
            optimiser.step(model.gradients(snippets, targets[batch_indices]))
        return model

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each full text."""
        batch = _ChunkBatch.of(texts)
        pooled = np.concatenate(
            [
                self._responses(_encode_symbols(block)).max(axis=2).T
                for block in batch.blocks()
            ]
        )
        return self._output(batch.combine(pooled))

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss. They flow only through the positions selected by max pooling."""
        batch = _ChunkBatch.of(texts)
        weights = self.weights
        symbols = _encode_symbols(batch.chunks)
        activations = self._responses(symbols)
        max_positions = activations.argmax(axis=2).T
        pooled = activations.max(axis=2).T
        features = batch.combine(pooled)
        grad_logits = (self._output(features) - labels) / len(texts)

        text_indices = np.repeat(np.arange(len(texts)), batch.counts)
        grad_mean, grad_max = np.hsplit(
            np.outer(grad_logits, weights["output"])[text_indices], 2
        )
        is_max = pooled == features[text_indices, FILTERS:]
        tie_counts = np.add.reduceat(is_max, batch.starts, dtype=np.int64)[text_indices]
        grad_pooled = (
            grad_mean / batch.counts[text_indices, None]
            + grad_max * is_max / tie_counts
        )

        window_symbols = symbols[
            np.arange(len(symbols))[:, None, None],
            max_positions[:, :, None] + np.arange(FILTER_BYTES),
        ]
        embedding = self._embedding()
        inputs = embedding[window_symbols].reshape(len(symbols), FILTERS, -1)
        grad_embedding = np.zeros_like(embedding)
        grad_inputs = (grad_pooled[:, :, None] * weights["filters"].T).astype(
            embedding.dtype
        )
        np.add.at(
            grad_embedding,
            window_symbols.ravel(),
            grad_inputs.reshape(-1, EMBEDDING_SIZE),
        )
        return {
            "values": grad_embedding[:256] + grad_embedding[256:],
            "traits": _SYMBOL_FEATURES.T @ grad_embedding,
            "filters": np.einsum("cfi,cf->if", inputs, grad_pooled),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _embedding(self) -> np.ndarray:
        return (
            np.tile(self.weights["values"], (2, 1))
            + _SYMBOL_FEATURES @ self.weights["traits"]
        )

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (filters, chunks, positions)."""
        embedded = self._embedding().take(symbols, axis=0).reshape(len(symbols), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        inputs = np.ascontiguousarray(windows).reshape(-1, windows.shape[2])
        return (self.weights["filters"].T @ inputs.T).reshape(FILTERS, len(symbols), -1)

    def _output(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            (features * self.weights["output"]).sum(axis=1)
            + self.weights["output_bias"]
        )
