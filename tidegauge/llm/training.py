"""Shared utilities for trained operators: fold assignment, bounded sampling and an optimiser."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]

_DRAWS = 1 << 52


def assign_fold(id_field: str, num_folds: int) -> Column:
    """Return a deterministic fold number: the CRC-32 of the id cast to a string, modulo `num_folds`."""
    return F.crc32(F.col(id_field).cast("string").cast("binary")) % num_folds


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(_DRAWS)) / _DRAWS


def sampling_fraction(sample_size: int, row_count: int) -> float:
    """Return the fraction of `row_count` rows to sample to get at least `sample_size` with very high probability."""
    return min(1.0, (sample_size + 5 * math.sqrt(sample_size)) / max(row_count, 1))


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, row_count: int | None = None
) -> DataFrame:
    """Sample at most `max_rows` of `row_count` rows, selected and ordered by a hash of `key`.

    The result is independent of partitioning. Rows are filtered before sorting, so the tasks emit only slightly more
    than `max_rows` rows in total.
    """
    fraction = sampling_fraction(
        max_rows, df.count() if row_count is None else row_count
    )
    return df.filter(draw(key) < fraction).orderBy(draw(key)).limit(max_rows)


def evenly_spaced_excerpt(data: Column, size: int, num_chunks: int = 4) -> Column:
    """Return `size` bytes of binary `data` from evenly spaced chunks, or all of it if it has at most `size` bytes."""
    length = F.length(data).cast("long")
    width = size // num_chunks
    starts = [
        ((length - width) * i / (num_chunks - 1)).cast("int") + 1
        for i in range(num_chunks)
    ]
    return F.when(length <= size, data).otherwise(
        F.concat(*(data.substr(start, F.lit(width)) for start in starts))
    )


def random_snippet[Text: (str, bytes)](
    text: Text, min_length: int, max_length: int, rng: np.random.Generator
) -> Text:
    """Return a random substring of a training text, with a log-uniformly distributed length."""
    length = int(min_length * (max_length / min_length) ** rng.random())
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def init_weights(
    rng: np.random.Generator, *shape: int, scale: float | None = None
) -> np.ndarray:
    """Initialise weights from a normal distribution, with variance 1 / fan-in by default."""
    return rng.normal(0, shape[0] ** -0.5 if scale is None else scale, shape).astype(
        np.float32
    )


class Adam:
    """Adam optimiser with decoupled weight `decay` and a learning rate that decays linearly to zero over `steps`.

    Updates `weights` in place.
    """

    def __init__(
        self, weights: Weights, learning_rate: float, steps: int, decay: float = 0.0
    ):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._decay = decay
        self._taken = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Apply one gradient update to the weights."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken, decay_factor = self._taken + 1, 1 - learning_rate * self._decay
        learning_rate *= math.sqrt(1 - 0.999**self._taken) / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] *= decay_factor
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
