"""A bidirectional LSTM that predicts a probability for each element of a sequence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tidegauge.llm.training import Adam, Weights, init_weights, sigmoid

_DIRECTIONS = ("forward", "backward")


def _time_step_indices(lengths: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return each time step's row indices into the concatenated sequences, longest sequence first.

    The active sequences at each step are a prefix of the previous step's, so variable-length sequences need no padding.
    """
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    starts, stride = (
        (ends - lengths[order], 1) if direction == "forward" else (ends - 1, -1)
    )
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + stride * step for step, count in enumerate(batch_sizes)]


@dataclass(frozen=True)
class BiLstm:
    """A dense input layer, one LSTM per direction, and a sigmoid output over the concatenation of all three."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        sequences: Sequence[np.ndarray],
        labels: Sequence[Sequence[bool]],
        units: int = 24,
        steps: int = 400,
        batch_size: int = 24,
        seed: int = 0,
    ) -> BiLstm:
        """Train by minimising log loss on sequences of feature rows, with one label per row."""
        rng = np.random.default_rng(seed)
        dense_size = 2 * units
        weights = {
            "input": init_weights(rng, sequences[0].shape[1], dense_size, scale=0.05),
            "input_bias": np.zeros(dense_size, np.float32),
            "output": init_weights(rng, dense_size + 2 * units),
            "output_bias": np.zeros(1, np.float32),
        }
        for direction in _DIRECTIONS:
            weights[f"{direction}_input"] = init_weights(rng, dense_size, 4 * units)
            weights[f"{direction}_state"] = init_weights(rng, units, 4 * units)
            weights[f"{direction}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), units)
        model = cls(weights)
        optimiser = Adam(weights, 0.015, steps, decay=0.2)
        for _ in range(steps):
            batch_indices = rng.integers(len(sequences), size=batch_size)
            targets = np.concatenate([labels[i] for i in batch_indices])
            optimiser.step(
                model.gradients([sequences[i] for i in batch_indices], targets)
            )
        return model

    def probabilities(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Predict a probability for each row of each sequence, using context from both directions."""
        lengths = np.array([len(sequence) for sequence in sequences])
        inputs = np.concatenate([self._dense(sequence) for sequence in sequences])
        hidden_states = [
            self._read(inputs, lengths, direction) for direction in _DIRECTIONS
        ]
        return np.split(
            self._output(np.hstack([inputs, *hidden_states])), np.cumsum(lengths)[:-1]
        )

    def gradients(self, sequences: Sequence[np.ndarray], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss using backpropagation through time."""
        weights = self.weights
        lengths = np.array([len(sequence) for sequence in sequences])
        features = np.concatenate(sequences, dtype=weights["input"].dtype)
        inputs = self._dense(features)
        caches = {direction: [] for direction in _DIRECTIONS}
        concatenated = np.hstack(
            [
                inputs,
                *(
                    self._read(inputs, lengths, name, cache)
                    for name, cache in caches.items()
                ),
            ]
        )
        grad_logits = ((self._output(concatenated) - labels) / len(labels)).astype(
            inputs.dtype
        )
        gradients = {
            "output": concatenated.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs, grad_states = np.hsplit(
            np.outer(grad_logits, weights["output"]), [inputs.shape[1]]
        )
        for direction, grad_hidden in zip(_DIRECTIONS, np.hsplit(grad_states, 2)):
            grad_gates, prev_hidden_states = self._unwind(
                caches[direction], grad_hidden, direction
            )
            gradients[f"{direction}_input"] = inputs.T @ grad_gates
            gradients[f"{direction}_state"] = prev_hidden_states.T @ grad_gates
            gradients[f"{direction}_bias"] = grad_gates.sum(axis=0)
            grad_inputs = grad_inputs + grad_gates @ weights[f"{direction}_input"].T
        grad_inputs *= inputs > 0
        return gradients | {
            "input": features.T @ grad_inputs,
            "input_bias": grad_inputs.sum(axis=0),
        }

    def _dense(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            features @ self.weights["input"] + self.weights["input_bias"], 0
        )

    def _output(self, concatenated: np.ndarray) -> np.ndarray:
        return sigmoid(
            concatenated @ self.weights["output"] + self.weights["output_bias"]
        )

    def _read(
        self,
        inputs: np.ndarray,
        lengths: np.ndarray,
        direction: str,
        cache: list | None = None,
    ) -> np.ndarray:
        """Return each row's hidden state. If given, `cache` collects each step's activations for backpropagation."""
        recurrent_weights = self.weights[f"{direction}_state"]
        units = len(recurrent_weights)
        input_projection = (
            inputs @ self.weights[f"{direction}_input"]
            + self.weights[f"{direction}_bias"]
        )
        hidden_states = np.empty((len(inputs), units), inputs.dtype)
        hidden = cell = np.zeros((len(lengths), units), inputs.dtype)
        for rows in _time_step_indices(lengths, direction):
            prev_hidden = hidden[: len(rows)]
            prev_cell = cell[: len(rows)]
            preactivations = input_projection[rows] + prev_hidden @ recurrent_weights
            input_gate, forget_gate, output_gate = (
                sigmoid(preactivations[:, : 3 * units])
                .reshape(-1, 3, units)
                .swapaxes(0, 1)
            )
            candidate = np.tanh(preactivations[:, 3 * units :])
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden_states[rows] = hidden = output_gate * cell_tanh
            if cache is not None:
                cache.append(
                    (
                        rows,
                        prev_hidden,
                        prev_cell,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        cell_tanh,
                    )
                )
        return hidden_states

    def _unwind(
        self, cache: list, grad_states: np.ndarray, direction: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return each row's gate pre-activation gradients and previous hidden state."""
        recurrent_weights = self.weights[f"{direction}_state"]
        grad_gates = np.empty(
            (len(grad_states), recurrent_weights.shape[1]), grad_states.dtype
        )
        prev_hidden_states = np.empty_like(grad_states)
        grad_next_hidden, grad_next_cell = np.zeros(
            (2, *grad_states.shape), grad_states.dtype
        )
        for (
            rows,
            prev_hidden,
            prev_cell,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            cell_tanh,
        ) in reversed(cache):
            grad_hidden = grad_states[rows] + grad_next_hidden[: len(rows)]
            grad_cell = (
                grad_hidden * output_gate * (1 - cell_tanh**2)
                + grad_next_cell[: len(rows)]
            )
            grad_gates[rows] = grad_step = np.hstack(
                [
                    grad_cell * candidate * input_gate * (1 - input_gate),
                    grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                    grad_hidden * cell_tanh * output_gate * (1 - output_gate),
                    grad_cell * input_gate * (1 - candidate**2),
                ]
            )
            prev_hidden_states[rows] = prev_hidden
            grad_next_hidden[: len(rows)], grad_next_cell[: len(rows)] = (
                grad_step @ recurrent_weights.T,
                grad_cell * forget_gate,
            )
        return grad_gates, prev_hidden_states
