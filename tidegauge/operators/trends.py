"""Volume trends: period-over-period changes, gaps, top groups and anomalies.

Events are first counted per window and group. Later sorts see at most one row per window and group, so their size
scales with the time range rather than the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import null_safe_join
from tidegauge.functions.windows import (
    DAILY_WINDOWS,
    WINDOW_COLUMNS,
    Windows,
    parse_duration_micros,
)


def window_volumes(
    events: DataFrame, time_field: str, windows: Windows, group_cols: Sequence[str]
) -> DataFrame:
    """Return the `row_count` per window `_number` and group, omitting empty windows."""
    df = events.filter(F.isnotnull(time_field)).select(
        windows.each_number(time_field).alias("_number"), *group_cols
    )
    return df.groupBy("_number", *group_cols).agg(F.count("*").alias("row_count"))


def time_of_day(windows: Windows, window_number: Column) -> Column:
    """Return a window's start time in microseconds since midnight UTC."""
    return F.pmod(window_number * windows.slide, F.lit(DAILY_WINDOWS.duration))


def with_previous_count(
    profile_df: DataFrame, group_cols: Sequence[str], metric: str, lag_duration: str
) -> DataFrame:
    """Add `previous_count`, the group's `metric` in the window starting `lag_duration` earlier, or 0 if it is empty.

    Also adds `count_change` and `change_ratio`. The ratio is null when `previous_count` is 0.
    """
    offset = -parse_duration_micros(lag_duration)
    window_spec = (
        Window.partitionBy(*group_cols)
        .orderBy(F.unix_micros("window_start"))
        .rangeBetween(offset, offset)
    )
    return (
        profile_df.withColumn(
            "previous_count", F.coalesce(F.sum(metric).over(window_spec), F.lit(0))
        )
        .withColumn("count_change", F.col(metric) - F.col("previous_count"))
        .withColumn("change_ratio", F.try_divide("count_change", "previous_count"))
    )


def find_window_gaps(
    events: DataFrame, time_field: str, windows: Windows, group_cols: Sequence[str]
) -> DataFrame:
    """Return `gap_start`, `gap_end` and `missing_windows` for each run of empty windows between two non-empty ones."""
    current = F.col("_number")
    previous = F.col("_previous")
    return (
        window_volumes(events, time_field, windows, group_cols)
        .withColumn(
            "_previous",
            F.lag("_number").over(Window.partitionBy(*group_cols).orderBy("_number")),
        )
        .filter(current - previous > 1)
        .select(
            *group_cols,
            windows.end(previous).alias("gap_start"),
            windows.start(current).alias("gap_end"),
            (current - previous - 1).alias("missing_windows"),
        )
    )


def get_top_groups(
    profile_df: DataFrame, group_col: str, metric: str, places: int
) -> DataFrame:
    """Return the top `places` groups by `metric` per window, with their rank (`place`) and `share` of the total.

    Ties are broken by group in ascending order, nulls last. Totals are aggregated separately so that Spark can apply
    the per-window top-N limit before the shuffle.
    """
    window_spec = Window.partitionBy("window_start").orderBy(
        F.desc(metric), F.asc_nulls_last(group_col)
    )
    totals_df = profile_df.groupBy("window_start").agg(F.sum(metric).alias("_total"))
    top_df = profile_df.withColumn("place", F.row_number().over(window_spec)).filter(
        F.col("place") <= places
    )
    return null_safe_join(top_df, totals_df, ["window_start"]).select(
        *WINDOW_COLUMNS,
        "place",
        group_col,
        metric,
        F.try_divide(metric, "_total").alias("share"),
    )


def score_volume_anomalies(
    events: DataFrame,
    time_field: str,
    windows: Windows,
    group_cols: Sequence[str],
    threshold: float = 5.0,
) -> DataFrame:
    """Score each non-empty window against its group's non-empty windows at the same UTC time of day.

    `usual_rows` is their median count and `spread` their median absolute deviation, which makes the baseline robust to
    outliers. `score` is the deviation from the median divided by `max(spread, 1)`. A window is `anomalous` when its
    absolute score exceeds `threshold`.
    """
    window_spec = Window.partitionBy(*group_cols, "_time_of_day")
    return (
        window_volumes(events, time_field, windows, group_cols)
        .withColumn("_time_of_day", time_of_day(windows, F.col("_number")))
        .withColumn("usual_rows", F.median("row_count").over(window_spec))
        .withColumn(
            "spread", F.median(F.expr("abs(row_count - usual_rows)")).over(window_spec)
        )
        .withColumn("score", F.expr("(row_count - usual_rows) / greatest(spread, 1)"))
        .select(
            windows.start(F.col("_number")).alias("window_start"),
            *group_cols,
            "row_count",
            "usual_rows",
            "spread",
            "score",
            (F.abs("score") > threshold).alias("anomalous"),
        )
    )
