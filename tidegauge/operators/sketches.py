"""Approximate profiling with bounded-memory sketches, for cases where exact results need a counter per value."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.windows import Windows
from tidegauge.operators.profile import window_profile
from tidegauge.operators.slices import distinct_value_profile

# By default, object hash aggregation falls back to sorting all input rows once a task exceeds 128 groups.
# Sketches take only a few KB each, so many more fit in memory.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"}

# HyperLogLog with 2^12 registers: at most 4 KB per sketch, and a standard error of 1.6%.
_SKETCH_BITS = 12
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count (Anderson et al., 2017).
_FREQUENT_ITEMS_ERROR = 3.5


def compare_distinct_counts(
    events: DataFrame,
    time_field: str,
    windows: Windows,
    groups: Sequence[str],
    fields: Mapping[str, str],
) -> DataFrame:
    """Compute the distinct counts `exact_<name>` and `approx_<name>` of each named field per window and group.

    The estimate uses `approx_count_distinct`, as the streaming jobs do. Duplicates do not affect it, so it can reuse
    the deduplicated values needed for the exact count, and both are computed in a single scan.
    """
    aggregates = {}
    for name, field in fields.items():
        aggregates |= {
            f"exact_{name}": F.count(field),
            f"approx_{name}": F.approx_count_distinct(field),
        }
    return distinct_value_profile(
        events, time_field, windows, groups, list(fields.values()), aggregates
    )


def distinct_summaries(
    events: DataFrame,
    time_field: str,
    periods: Windows,
    groups: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Compute the exact non-null `f_count` and a mergeable HLL `f_sketch` of each field `f` per period and group."""
    if periods.overlap > 1:
        raise ValueError("summaries of overlapping periods cannot be added up")
    aggregates = []
    for field in fields:
        # Hash the values first, because HLL sketches support few input types and ignore empty strings.
        value_hash = F.when(F.isnotnull(field), F.xxhash64(field))
        aggregates.append(F.count(field).alias(f"{field}_count"))
        aggregates.append(
            F.hll_sketch_agg(value_hash, _SKETCH_BITS).alias(f"{field}_sketch")
        )
    return window_profile(events, time_field, periods, groups, aggregates)


def roll_up_summaries(
    summaries: DataFrame,
    grains: Mapping[str, Windows],
    groups: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Roll up each field `f` into `f_count` and an estimated `f_distinct` per `grain`, `period_start` and group.

    Each grain must be a multiple of the summary period. A value in several summaries counts once in `f_distinct`.
    """
    periods = (
        F.struct(
            F.lit(name).alias("grain"),
            grain.start(grain.last_number("window_start")).alias("period_start"),
        )
        for name, grain in grains.items()
    )
    aggregates = []
    for field in fields:
        aggregates.append(F.sum(f"{field}_count").alias(f"{field}_count"))
        aggregates.append(
            F.hll_sketch_estimate(F.hll_union_agg(f"{field}_sketch")).alias(
                f"{field}_distinct"
            )
        )
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", *groups)
        .agg(*aggregates)
    )


def heavy_hitters(
    rows: DataFrame, keys: Sequence[str], field: str, share: float, tolerance: float
) -> DataFrame:
    """Find the frequent non-null values of `field` per group, with their `approx_rows` and the exact `group_rows`.

    Every value with at least `share` of the group's rows is reported, and none with less than `share - tolerance`.
    The estimation error is below `tolerance` of the group's rows. Memory per group depends only on the tolerance.
    """
    if not 0 < tolerance <= share <= 1:
        raise ValueError("the tolerance must be positive and no larger than the share")
    max_error = tolerance / 4
    threshold = share - tolerance / 2
    k = math.ceil(1 / (threshold - max_error))
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = F.call_function(
        "approx_top_k", F.col(field), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        rows.filter(F.isnotnull(field))
        .groupBy(*keys)
        .agg(top_k.alias("_frequent"), F.count("*").alias("group_rows"))
        .select(*keys, F.inline("_frequent").alias(field, "approx_rows"), "group_rows")
        .filter(F.col("approx_rows") >= F.col("group_rows") * threshold)
    )
