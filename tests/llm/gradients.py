"""Helpers for checking analytic gradients against finite differences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pytest

from tidegauge.llm.training import Weights


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean negative log-likelihood."""
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def assert_gradients(
    weights: Weights, gradients: Weights, loss_fn: Callable[[], float]
) -> None:
    """Assert that each gradient matches the central difference of the loss along a random direction."""
    rng = np.random.default_rng(0)
    for name, values in weights.items():
        step = 1e-7 * rng.normal(size=values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4, abs=0
        ), name
