"""Space partitioning learned from a sample of unit vectors (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A small neural network
is then trained to predict which partitions contain a given vector's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidegauge.llm.training import Adam, Weights, init_weights, softmax

GRAPH_DEGREE = 10

_HIDDEN_UNITS = 128
_BATCH_SIZE = 256
_SWAP_PASSES = 30


def build_knn_graph(vectors: np.ndarray, degree: int = GRAPH_DEGREE) -> np.ndarray:
    """Return the row indices of each vector's nearest neighbours, including the vector itself or a duplicate."""
    k = min(degree + 1, len(vectors))
    batches = np.split(vectors, range(_BATCH_SIZE, len(vectors), _BATCH_SIZE))
    return np.concatenate(
        [np.argpartition(batch @ vectors.T, -k)[:, -k:].copy() for batch in batches]
    )


def partition_graph(
    vectors: np.ndarray, graph: np.ndarray, halvings: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition id below 2 ** `halvings` by recursive bisection. Sizes differ by at most one."""
    edges = np.array([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    return _bisect_recursively(vectors, edges[:, edges[0] != edges[1]], halvings, rng)


def _bisect_recursively(
    vectors: np.ndarray, edges: np.ndarray, halvings: int, rng: np.random.Generator
) -> np.ndarray:
    labels = np.zeros(len(vectors), np.int64)
    if halvings and len(vectors) > 1:
        sides = _bisect_graph(vectors, edges, rng)
        for side, mask in enumerate((~sides, sides)):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = (
                2
                * _bisect_recursively(vectors[mask], subgraph_edges, halvings - 1, rng)
                + side
            )
    return labels


def _bisect_graph(
    vectors: np.ndarray, edges: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Split the nodes at the median of their principal axis, then swap pairs of nodes to reduce the edge cut."""
    centred = vectors - vectors.mean(axis=0)
    axis = rng.normal(size=vectors.shape[1]).astype(vectors.dtype)
    for _ in range(10):
        axis = centred.T @ (centred @ axis)
        axis /= np.linalg.norm(axis) or 1
    sides = np.zeros(len(vectors), bool)
    sides[np.argsort(centred @ axis, kind="stable")[len(vectors) // 2 :]] = True
    best_sides, best_cut_size = sides, np.inf
    for _ in range(_SWAP_PASSES):
        is_cut = sides[edges[0]] != sides[edges[1]]
        if is_cut.sum() < best_cut_size:
            best_sides = sides.copy()
            best_cut_size = is_cut.sum()
        gains = np.bincount(edges.ravel(), np.tile(2 * is_cut - 1, 2), len(vectors))
        # Moving adjacent nodes in the same pass cancels their gains, so only a random half of the nodes is eligible.
        is_eligible = rng.random(len(vectors)) < 0.5
        candidates = (np.flatnonzero(is_eligible & side) for side in (sides, ~sides))
        left, right = (
            nodes[np.argsort(-gains[nodes], kind="stable")] for nodes in candidates
        )
        pairs = np.array([left[: len(right)], right[: len(left)]])
        sides[pairs[:, gains[pairs].sum(axis=0) > 0].ravel()] ^= True
    return best_sides


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that ranks the partitions for a unit vector."""

    weights: Weights

    @classmethod
    def fit(
        cls, vectors: np.ndarray, halvings: int, steps: int = 800, seed: int = 0
    ) -> Router:
        """Partition the sample and train the network on the partition distribution of each vector's neighbours."""
        rng = np.random.default_rng(seed)
        n_partitions = 1 << halvings
        vectors = vectors.astype(np.float32)
        weights = {
            "hidden": init_weights(rng, vectors.shape[1], _HIDDEN_UNITS, scale=1),
            "hidden_bias": np.zeros(_HIDDEN_UNITS, np.float32),
            "output": init_weights(rng, _HIDDEN_UNITS, n_partitions, scale=0.01),
            "output_bias": np.zeros(n_partitions, np.float32),
        }
        router = cls(weights)
        optimiser = Adam(weights, 0.02, steps)
        if n_partitions == 1:
            return router
        graph = build_knn_graph(vectors)
        labels = partition_graph(vectors, graph, halvings, rng)
        one_hot = np.eye(n_partitions, dtype=np.float32)
        for _ in range(steps):
            batch_idx = rng.integers(len(vectors), size=_BATCH_SIZE)
            hidden, logits = router._forward(vectors[batch_idx])
            grad_logits = (
                softmax(logits) - one_hot[labels[graph[batch_idx]]].mean(axis=1)
            ) / _BATCH_SIZE
            grad_hidden = grad_logits @ weights["output"].T * (hidden > 0)
            optimiser.step(
                {
                    "hidden": vectors[batch_idx].T @ grad_hidden,
                    "hidden_bias": grad_hidden.sum(axis=0),
                    "output": hidden.T @ grad_logits,
                    "output_bias": grad_logits.sum(axis=0),
                }
            )
        return router

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.weights["output_bias"])

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.weights["hidden"])

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self._forward(vectors)[1], axis=1, kind="stable")

    def _forward(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            vectors @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]
