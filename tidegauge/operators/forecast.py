"""Forecast event volume per window from historical data.

The baseline for a group and time of day is its mean count over the training days. That mean is noisy when traffic is
low or includes an incident, so the model shrinks it towards an estimate based on the daily seasonality of all groups
combined. The adjustment is weighted by the variance of the mean and never exceeds its standard error, so a group with
stable seasonality of its own retains it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.windows import DAILY_WINDOWS, Windows
from tidegauge.operators.trends import window_volumes


def forecast_volumes(
    events: DataFrame,
    time_field: str,
    windows: Windows,
    groups: Sequence[str],
    training_days: int = 14,
    test_days: int = 2,
) -> DataFrame:
    """Compute `actual_rows`, `baseline_rows` and `expected_rows` per `window_start` and group in the test period.

    The test period is the `test_days` full UTC days before the day of the latest event. The model uses only the
    preceding `training_days` and omits groups with no events in those days. `windows` must be tumbling windows that
    divide a day evenly.
    """
    if windows.overlap > 1 or DAILY_WINDOWS.duration % windows.duration:
        raise ValueError("the windows must divide a day and lie back to back")
    if training_days < 2:
        raise ValueError("at least two training days are needed")
    latest_day = (
        events.agg(DAILY_WINDOWS.last_number(F.max(time_field))).first()[0] or 0
    )
    first_test_day = latest_day - test_days
    start, end = (
        DAILY_WINDOWS.start(F.lit(day))
        for day in (first_test_day - training_days, latest_day)
    )
    recent_events = events.filter(
        (F.col(time_field) >= start) & (F.col(time_field) < end)
    )

    # `_offset` is relative to the start of the test period, so training windows have negative offsets.
    windows_per_day = DAILY_WINDOWS.duration // windows.duration
    first_test_window = first_test_day * windows_per_day
    volumes = window_volumes(recent_events, time_field, windows, groups)
    volumes = volumes.withColumn("_offset", F.col("_number") - first_test_window)
    history = _history_per_test_window(volumes, groups, windows_per_day, test_days)

    baseline = F.col("_sum") / training_days
    baseline_variance = F.greatest(
        F.col("_squares") / training_days - baseline**2, F.lit(0)
    ) / (training_days - 1)
    seasonal_estimate = F.col("_total") / training_days * F.col("_share")
    return history.select(
        windows.start(F.col("_offset").cast("bigint") + first_test_window).alias(
            "window_start"
        ),
        *groups,
        "actual_rows",
        baseline.alias("baseline_rows"),
        _shrink_estimate(baseline, baseline_variance, towards=seasonal_estimate).alias(
            "expected_rows"
        ),
    )


def _history_per_test_window(
    volumes: DataFrame, groups: Sequence[str], windows_per_day: int, test_days: int
) -> DataFrame:
    """Return training statistics per trained group and test window, including empty windows.

    `_sum` and `_squares` are the sum and sum of squares of the group's counts at that time of day, and `_total` is its
    total training count. `_share` is the fraction of all groups' traffic that occurs at that time of day.
    """
    offset = F.col("_offset")
    count = F.col("row_count")
    training_slots = [
        (offset < 0) & (F.pmod(offset, F.lit(windows_per_day)) == slot)
        for slot in range(windows_per_day)
    ]
    test_windows = [offset == index for index in range(test_days * windows_per_day)]

    def sum_by(value: Column, conditions: Sequence[Column]) -> Column:
        return F.array(
            *(F.sum(F.when(condition, value).otherwise(0)) for condition in conditions)
        )

    group_stats = volumes.groupBy(*groups).agg(
        F.sum(F.when(offset < 0, count)).alias("_total"),
        sum_by(count, training_slots).alias("_sum"),
        sum_by(count**2, training_slots).alias("_squares"),
        sum_by(count, test_windows).alias("_actual"),
    )
    totals = volumes.agg(
        sum_by(count, training_slots).alias("_sum"),
        F.sum(F.when(offset < 0, count)).alias("_total"),
    )
    seasonality = totals.select(
        F.transform("_sum", lambda slot_total: slot_total / F.col("_total"))
    ).scalar()
    return (
        group_stats.filter("_total > 0")
        .withColumn("_share", seasonality)
        .select("*", F.posexplode("_actual").alias("_offset", "actual_rows"))
        .withColumns(
            {
                name: F.get(name, offset % windows_per_day)
                for name in ("_sum", "_squares", "_share")
            }
        )
    )


def _shrink_estimate(estimate: Column, variance: Column, towards: Column) -> Column:
    """Shrink an estimate towards a target, weighting the target less the more standard errors away it is."""
    delta = towards - estimate
    weight = F.coalesce(F.try_divide(variance, variance + (delta / 2) ** 2), F.lit(0))
    return estimate + weight * delta
