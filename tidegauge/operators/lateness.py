"""Measure arrival delays and the late data that a windowed profile drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.windows import Windows, parse_duration_micros
from tidegauge.operators.distribution import exact_percentiles
from tidegauge.operators.lookup import write_lookup

_MINUTE = parse_duration_micros("1 minute")


def compute_arrival_delays(
    events: DataFrame,
    keys: Sequence[str],
    time_field: str,
    arrival_field: str,
    overdue_after: str,
) -> DataFrame:
    """Compute `row_count`, `early_rows`, `overdue_rows`, and the exact `median_delay` and `max_delay` per group.

    Delays are in seconds. A row is early if it arrived before its event time, which suggests clock skew.
    """
    delay_micros = F.unix_micros(arrival_field) - F.unix_micros(time_field)
    conditions = {
        "early_rows": delay_micros < 0,
        "overdue_rows": delay_micros > parse_duration_micros(overdue_after),
    }
    delay_stats = exact_percentiles(
        events, keys, delay_micros / 1e6, {"median_delay": 0.5}, tallies=conditions
    )
    return delay_stats.withColumnsRenamed(
        {"value_count": "row_count", "max_value": "max_delay"}
    )


def count_late_events(
    events: DataFrame,
    keys: Sequence[str],
    time_field: str,
    windows: Windows,
    last_closed: Column,
) -> DataFrame:
    """Count events per group by whether all, some or none of their windows are still open.

    Returns `untimed_rows`, `on_time_rows`, `partly_late_rows`, `dropped_rows`, the total `missed_windows`, and the
    group's `newest_event`. `last_closed` is the number of the last closed window, or null if none has closed.
    """
    first = windows.first_number(time_field)
    last = windows.last_number(time_field)
    event_lateness = events.select(
        *keys,
        F.col(time_field).alias("_time"),
        (last - first + 1).alias("_windows"),
        F.greatest(
            F.least(last, F.coalesce(last_closed, first - 1)) - first + 1, F.lit(0)
        ).alias("_missed"),
    )
    return event_lateness.groupBy(*keys).agg(
        F.expr("count_if(_time IS NULL) AS untimed_rows"),
        F.expr("count_if(_time IS NOT NULL AND _missed = 0) AS on_time_rows"),
        F.expr("count_if(_missed > 0 AND _missed < _windows) AS partly_late_rows"),
        F.expr("count_if(_missed = _windows) AS dropped_rows"),
        F.expr("sum(_missed) AS missed_windows"),
        F.expr("max(_time) AS newest_event"),
    )


def simulate_watermark_losses(
    events: DataFrame,
    time_field: str,
    arrival_field: str,
    windows: Windows,
    delay_minutes: Sequence[int],
) -> DataFrame:
    """Simulate the data loss for each candidate watermark delay, assuming the watermark updates on every arrival.

    For each `delay_minutes`, `affected_rows` counts rows that miss at least one window, `dropped_rows` counts rows that
    miss all of their windows, and `missed_windows` is the total number of misses.

    Tracking the running maximum event time would require a global sort by arrival time. Instead, this builds a lookup
    table with one row per window holding its close time: the earliest arrival of any event that advances the watermark
    past the window's end. A row misses the window if it arrives after that time.
    """
    delays = sorted(set(delay_minutes))
    arrivals = events.filter(
        F.isnotnull(time_field) & F.isnotnull(arrival_field)
    ).select(
        F.col(time_field).alias("_time"),
        F.col(arrival_field).alias("_arrival"),
        windows.first_number(time_field).alias("_first"),
        windows.last_number(time_field).alias("_last"),
    )
    close_times = write_lookup(
        _compute_window_close_times(arrivals, windows, delays),
        ["_first", "_last"],
        "window_closings",
    )
    weighted_df = arrivals.drop("_time").withColumn("_rows", F.lit(1))
    late_df = close_times.join(
        weighted_df, ["_closings", "_first_closing"], ["_rows"]
    ).filter("_arrival > _first_closing")
    miss_counts = (
        late_df.select("*", F.inline("_closings"))
        .filter("closing < _arrival")
        .groupBy("delay", "number", "_first", "_last")
        .agg(F.sum("_rows").alias("_rows"))
    )

    def build_loss_metrics(delay: int) -> Column:
        def count_misses(window_filter: str) -> Column:
            return F.expr(
                f"coalesce(sum(_rows) FILTER (WHERE delay = {delay} AND {window_filter}), 0)"
            )

        # Windows close in order: a late row always misses its first window, and missing the last means missing all.
        return F.struct(
            F.lit(delay).alias("delay_minutes"),
            count_misses("number = _first").alias("affected_rows"),
            count_misses("number = _last").alias("dropped_rows"),
            count_misses("true").alias("missed_windows"),
        )

    return miss_counts.agg(
        F.array(*map(build_loss_metrics, delays)).alias("_losses")
    ).select(F.inline("_losses"))


def _compute_window_close_times(
    arrivals: DataFrame, windows: Windows, delays: Sequence[int]
) -> DataFrame:
    """Compute the close time per window and delay for each `_first` to `_last` window range that has events."""
    last_closed_cols = {
        f"_closes_{delay}": windows.last_closed("_time", delay * _MINUTE)
        for delay in delays
    }
    delay_structs = (
        F.expr(f"struct({delay} AS delay, _closes_{delay} AS closes)")
        for delay in delays
    )
    first_arrivals = (
        arrivals.withColumns(last_closed_cols)
        .groupBy("_first", "_last", *last_closed_cols)
        .agg(F.min("_arrival").alias("_arrival"))
        .select("*", F.inline(F.array(*delay_structs)))
    )
    # Each range emits rows keyed by window number: one per window it contains, and one for the last window it closes.
    range_windows = F.expr(
        "transform(sequence(_first, _last), n -> struct(n AS number, timestamp(NULL) AS closed_at))"
    )
    closed_window = F.expr("struct(closes AS number, _arrival AS closed_at)")
    by_number_desc = Window.partitionBy("delay").orderBy(F.desc("number"))
    return (
        first_arrivals.select(
            "_first",
            "_last",
            "delay",
            F.inline(F.array_append(range_windows, closed_window)),
        )
        .withColumn("closing", F.min("closed_at").over(by_number_desc))
        .filter("closed_at IS NULL AND closing IS NOT NULL")
        .groupBy("_first", "_last")
        .agg(
            F.collect_set(F.struct("delay", "number", "closing")).alias("_closings"),
            F.min("closing").alias("_first_closing"),
        )
    )
