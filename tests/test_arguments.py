"""Test that operators reject arguments that would produce incorrect results, before reading any data."""

from __future__ import annotations

import pytest

from tidegauge.functions.windows import DAILY_WINDOWS, Windows
from tidegauge.operators.clipping import clipped_stats
from tidegauge.operators.distribution import distribution_drift
from tidegauge.operators.documents import IndexLayout, daily_rollup
from tidegauge.operators.forecast import forecast_volumes
from tidegauge.operators.sketches import distinct_summaries, heavy_hitters

SLIDING_WINDOWS = Windows.of("2 days", "1 day")


@pytest.mark.parametrize(
    ("operator", "arguments", "complaint"),
    [
        (clipped_stats, (["key"], "value", 0.5), "less than one deviation"),
        (distribution_drift, ("time", SLIDING_WINDOWS, [], "value"), "do not overlap"),
        (daily_rollup, (IndexLayout([], []), "5 hours", []), "do not tile a day"),
        (forecast_volumes, ("time", Windows.of("5 hours"), []), "must divide a day"),
        (forecast_volumes, ("time", DAILY_WINDOWS, [], 1), "two training days"),
        (
            distinct_summaries,
            ("time", SLIDING_WINDOWS, [], ["id"]),
            "cannot be added up",
        ),
        (heavy_hitters, ([], "id", 0.01, 0.02), "no larger than the share"),
    ],
)
def test_rejects_invalid_arguments(operator, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        operator(None, *arguments)
