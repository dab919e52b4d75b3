"""Grouping and batching utilities for skewed data, where one group may hold much of the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def batch_by_weight[Item](
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing each batch once its total weight reaches or exceeds `limit`."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    **figures: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window over `key`, but salted on `salt_by` to handle skew.

    `figures` maps each output column to an (aggregate function, input column) pair. The function must be able to merge
    its own partial results (sum, min or max). Rows with a null key are dropped.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows)))
    )
    partials = salted.groupBy(key, "salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in figures.items())
    )
    key_window = Window.partitionBy(key)
    aggregates = partials.withColumns(
        {name: agg_fn(name).over(key_window) for name, (agg_fn, _) in figures.items()}
    )
    return salted.join(aggregates, [key, "salt"]).drop("salt")
