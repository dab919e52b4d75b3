"""Sigma clipping: the mean and standard deviation of a measure after iterative outlier removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidegauge.functions.columns import finite
from tidegauge.operators.lookup import LookupTable, write_lookup
from tidegauge.storage import materialize


def clipped_stats(
    rows: DataFrame,
    keys: Sequence[str],
    measure: Column | str,
    deviations: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Compute `passes`, `kept_count`, `removed_count`, and the sigma-clipped `mean` and sample `stddev` per group.

    Each pass removes the finite values more than `deviations` standard deviations from the mean of the remaining
    values. `passes` counts the passes that removed at least one value.

    The input is read once and reduced to distinct values and their frequencies. Groups are never collected: the
    remaining values form an interval, so each pass is one aggregation that produces per-group bounds for the next.
    """
    if deviations < 1:
        raise ValueError("less than one deviation could remove every value")
    values = rows.select(*keys, finite(measure).cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    values = materialize(
        values.groupBy(*keys, "_value").agg(F.count("*").alias("_weight")),
        "clipping_values",
    )
    initial_bounds = values.groupBy(*keys).agg(
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
        F.expr("sum(_weight) AS _total"),
        F.expr("sum(_weight) AS _kept"),
        F.expr("0 AS passes"),
    )
    bounds = write_lookup(initial_bounds, keys, "clipping_limits")
    for iteration in range(max_passes + 1):
        progress = Observation()
        stats = _compute_clipped_stats(values, bounds, deviations).observe(
            progress, F.max("passes").alias("passes")
        )
        bounds = write_lookup(stats, keys, "clipping_limits")
        if progress.get["passes"] != iteration:
            break
    count_exprs = ["_kept AS kept_count", "_total - _kept AS removed_count"]
    return bounds.table.selectExpr(*keys, "passes", *count_exprs, "mean", "stddev")


def count_outliers(
    rows: DataFrame,
    keys: Sequence[str],
    measure: Column | str,
    baselines: DataFrame,
    baseline_keys: Sequence[str],
    deviations: float = 3.0,
) -> DataFrame:
    """Count each group's finite values (`value_count`) and outliers against its baseline (`too_low`, `too_high`).

    `baselines` has a `mean` and `stddev` for each combination of `baseline_keys`, a subset of `keys`. Groups without
    a baseline cannot be evaluated and are omitted.
    """
    tolerance = F.col("stddev") * deviations
    bounds = baselines.filter("stddev IS NOT NULL").select(
        *baseline_keys,
        (F.col("mean") - tolerance).alias("low_limit"),
        (F.col("mean") + tolerance).alias("high_limit"),
    )
    values = rows.select(
        *keys, finite(measure).alias("_value"), F.lit(1).alias("_weight")
    ).filter("_value IS NOT NULL")
    return (
        write_lookup(bounds, baseline_keys, "outlier_limits")
        .join(values, ["low_limit", "high_limit"], ["_weight"])
        .groupBy(*keys, "low_limit", "high_limit")
        .agg(
            F.expr("sum(_weight) AS value_count"),
            F.expr("sum(if(_value < low_limit, _weight, 0)) AS too_low"),
            F.expr("sum(if(_value > high_limit, _weight, 0)) AS too_high"),
        )
    )


def _compute_clipped_stats(
    values: DataFrame, bounds: LookupTable, deviations: float
) -> DataFrame:
    """Compute statistics over each group's in-bounds values and derive the bounds for the next pass.

    Before summing, values are shifted by the point in that range closest to zero. This keeps the variance numerically
    stable for tightly clustered large values and, unlike shifting by the previous mean, is robust to extreme outliers.
    """
    sums = (
        bounds.join(values, ["_low", "_high", "_total", "_kept", "passes"])
        .filter("_value BETWEEN _low AND _high")
        .withColumn("_origin", F.expr("greatest(_low, least(_high, 0))"))
        .groupBy(
            *bounds.keys,
            "_origin",
            "_total",
            F.col("_kept").alias("_kept_before"),
            "passes",
        )
        .agg(
            F.expr("sum(_weight) AS _kept"),
            F.expr("sum(_weight * (_value - _origin)) AS _sum"),
            F.expr(
                "sum(_weight * (_value - _origin) * (_value - _origin)) AS _squares"
            ),
            F.expr("min(_value) AS _least"),
            F.expr("max(_value) AS _greatest"),
        )
    )
    sum_squared_deviations = (
        "if(_least = _greatest, 0, greatest(_squares - _sum * _sum / _kept, 0))"
    )
    tolerance = f"{float(deviations)}D * coalesce(stddev, 0)"
    return sums.selectExpr(
        *bounds.keys,
        "_total",
        "_kept",
        "passes + int(_kept < _kept_before) AS passes",
        "if(_least = _greatest, _least, _origin + _sum / _kept) AS mean",
        f"sqrt(try_divide({sum_squared_deviations}, _kept - 1)) AS stddev",
        f"greatest(_least, mean - {tolerance}) AS _low",
        f"least(_greatest, mean + {tolerance}) AS _high",
    )
