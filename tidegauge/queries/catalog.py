"""Discover the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidegauge.queries import (
    amounts,
    crosstabs,
    decoding,
    estimates,
    lateness,
    outputs,
    quality,
    streams,
    topic_jobs,
    trends,
    upkeep,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    topic_jobs,
    decoding,
    windows,
    streams,
    crosstabs,
    quality,
    amounts,
    estimates,
    trends,
    lateness,
    outputs,
    upkeep,
)


def discover_queries() -> dict[str, Query]:
    """Return every public query function with the signature `(spark, sf_dir)`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
