"""Windowed profiling: arbitrary Spark aggregates per event-time window and group, in batch or streaming mode."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import quoted
from tidegauge.functions.windows import Windows


def window_profile(
    events: DataFrame,
    time_field: str,
    windows: Windows,
    groups: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row per non-empty window and group: `window_start`, `window_end`, the groups, then the aggregates.

    Events with a null event time are excluded. Each event is aggregated once for every window that contains it, so
    `sliced_profile` is more efficient for batch input with heavily overlapping windows.
    """
    if events.isStreaming:
        windowed_df = _with_streaming_windows(events, time_field, windows)
        window_number = windows.last_number("_window.start")
    else:
        windowed_df = with_window_number(events, time_field, windows)
        window_number = F.col("_window")
    aggregated_df = windowed_df.groupBy("_window", *groups).agg(*aggregates)
    return aggregated_df.select(*windows.bounds(window_number), "*").drop("_window")


def with_window_number(
    events: DataFrame, time_field: str, windows: Windows
) -> DataFrame:
    """Explode each batch event into one row per window that contains it, adding the window number as `_window`."""
    return events.filter(F.isnotnull(time_field)).select(
        "*", windows.each_number(time_field).alias("_window")
    )


def with_window_start(
    events: DataFrame, time_field: str, windows: Windows
) -> DataFrame:
    """Explode events like `with_window_number`, but add `window_start` instead of the window number."""
    windowed_df = with_window_number(events, time_field, windows)
    return windowed_df.withColumn("window_start", windows.start(F.col("_window"))).drop(
        "_window"
    )


def pivot_column_name(value: object, suffix: str = "") -> str:
    """Return the sanitized column name for a pivot value, e.g. `partner.api` becomes `partner_api`."""
    return re.sub(r"\W", "_", str(value)) + suffix


def pivot_conditions(
    field: str, values: Sequence[object], suffix: str = "", others: str | None = None
) -> list[tuple[str, Column]]:
    """Return the name and row condition of each pivot column. `others` names a column for all remaining rows.

    Values are declared up front because a streaming schema cannot depend on the data. Conditional aggregates also
    pivot within the profile's existing aggregation, whereas `GroupedData.pivot` would add a second one.
    """
    conditions = [
        (pivot_column_name(value, suffix), F.equal_null(field, F.lit(value)))
        for value in values
    ]
    if others is not None:
        conditions.append((others, F.isnull(field) | ~F.col(field).isin(*values)))
    return conditions


def get_latest_rows(
    profile: DataFrame, keys: Sequence[str], limit: int | None
) -> DataFrame:
    """Sort by `keys` with an optional `limit`: `window_start` descending, other keys ascending with nulls first."""
    sort_cols = [
        F.desc(key) if key == "window_start" else F.asc_nulls_first(quoted(key))
        for key in keys
    ]
    return (
        profile.orderBy(*sort_cols)
        if limit is None
        else profile.orderBy(*sort_cols).limit(limit)
    )


def _with_streaming_windows(
    events: DataFrame, time_field: str, windows: Windows
) -> DataFrame:
    """Explode each streaming event into one row per `_window`, preserving watermark-based state eviction."""
    window = F.window(
        time_field, f"{windows.duration} microseconds", f"{windows.slide} microseconds"
    )
    windowed_df = events.select("*", window.alias("_window"))
    # The watermark starts at the epoch, which would close pre-epoch windows before their first event. Clamp their end
    # to just after the epoch to keep them open until the watermark advances. The real end is derived from the start.
    clamped_window = F.col("_window").withField(
        "end", F.expr("greatest(_window.end, timestamp_millis(1))")
    )
    return windowed_df.select(
        *map(quoted, events.columns),
        clamped_window.alias(
            "_window", metadata=windowed_df.schema["_window"].metadata
        ),
    )
