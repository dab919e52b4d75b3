"""Per-group distribution statistics for a measure: exact percentiles, histograms, drift, and first and last values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import finite
from tidegauge.functions.windows import Windows
from tidegauge.operators.ranks import MAX_BAND_ROWS, Sample, rank_values


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    measure: Column | str,
    quantiles: Mapping[str, float],
    max_band_rows: int = MAX_BAND_ROWS,
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `value_count`, each named quantile and `max_value` over each group's finite values.

    For n sorted values, quantile q is the value at zero-based position q * (n - 1), with linear interpolation.
    `tallies` maps output names to conditions; values whose rows match each condition are counted in the same passes.
    """
    full_sample = Sample("value_count", F.lit(True))
    samples = [
        full_sample,
        *(Sample(name, condition) for name, condition in (tallies or {}).items()),
    ]
    first_rank = full_sample.below
    last_rank = full_sample.up_to - 1
    value = F.col("_value")
    has_target_rank, percentiles = F.lit(False), []
    for name, quantile in quantiles.items():
        position = (full_sample.total - 1) * float(quantile)
        has_lower, has_upper = (
            rank.between(first_rank, last_rank)
            for rank in (F.floor(position), F.ceil(position))
        )
        has_target_rank = has_target_rank | has_lower | has_upper
        lower = F.max(F.when(has_lower, value))
        upper = F.max(F.when(has_upper, value))
        percentiles.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return (
        rank_values(
            df,
            keys,
            finite(measure).cast("double"),
            samples,
            has_target_rank,
            max_band_rows,
        )
        .groupBy(*keys, *(sample.total.alias(sample.name) for sample in samples))
        .agg(*percentiles, F.max("_greatest").alias("max_value"))
    )


def distribution_drift(
    events: DataFrame,
    time_field: str,
    periods: Windows,
    groups: Sequence[str],
    measure: Column | str,
    max_band_rows: int = MAX_BAND_ROWS,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov `distance` between each group's finite values in consecutive periods.

    `periods` must be tumbling windows. Returns one row for each `window_start` and group with values in both that
    period and the previous one, with the sample sizes in `value_count` and `previous_count`.

    Within a band of values, the distance between the two empirical CDFs is largest when all values from one period
    sort first. A band is refined only if this upper bound reaches the largest distance at the end of any band.
    """
    if periods.overlap > 1:
        raise ValueError("drift compares periods that do not overlap")
    # Emit each event twice: in the current sample of its own period and in the previous sample of the next.
    exploded = (
        events.filter(F.isnotnull(time_field))
        .withColumn("_age", F.expr("explode(array(0, 1))"))
        .withColumn(
            "window_start",
            periods.start(periods.last_number(time_field) + F.col("_age")),
        )
    )
    keys = ["window_start", *groups]
    curr = Sample("now", F.col("_age") == 0)
    prev = Sample("before", F.col("_age") == 1)

    def upper_bound(left: Sample, right: Sample) -> Column:
        return F.try_divide(left.up_to, left.total) - F.try_divide(
            right.below, right.total
        )

    diff = F.abs(
        F.try_divide(curr.up_to, curr.total) - F.try_divide(prev.up_to, prev.total)
    )
    may_be_max = F.greatest(upper_bound(curr, prev), upper_bound(prev, curr)) >= F.max(
        diff
    ).over(Window.partitionBy(*keys))
    return (
        rank_values(
            exploded,
            keys,
            finite(measure).cast("double"),
            [curr, prev],
            may_be_max,
            max_band_rows,
        )
        .groupBy(
            *keys, curr.total.alias("value_count"), prev.total.alias("previous_count")
        )
        .agg(F.max(diff).alias("distance"))
    )


def histogram(
    df: DataFrame, keys: Sequence[str], measure: Column | str, edges: Sequence[float]
) -> DataFrame:
    """Compute the `value_count` and `share` of finite values per group and `bucket_no`, including empty buckets.

    A value's bucket is the number of edges less than or equal to it.
    """
    bucket = sum((F.col("_value") >= edge).cast("int") for edge in edges)
    counts = F.array(
        *(
            F.count_if(F.col("_bucket") == bucket_no)
            for bucket_no in range(len(edges) + 1)
        )
    )
    return (
        df.select(*keys, finite(measure).cast("double").alias("_value"))
        .filter("_value IS NOT NULL")
        .withColumn("_bucket", bucket)
        .groupBy(*keys)
        .agg(counts.alias("_counts"), F.count("*").alias("_total"))
        .select(
            *keys, "_total", F.posexplode("_counts").alias("bucket_no", "value_count")
        )
        .select(
            *keys, "bucket_no", "value_count", F.expr("value_count / _total AS share")
        )
    )


def first_and_last(
    df: DataFrame, keys: Sequence[str], time_field: str, measure: Column | str
) -> DataFrame:
    """Return `value_count`, `first_time`, `first_value`, `last_time` and `last_value` for each group's finite values.

    Rows are ordered by time with ties broken by value, so the result does not depend on arrival order.
    """
    first = F.min(F.struct("_time", "_value"))
    last = F.max(F.struct("_time", "_value"))
    return (
        df.select(
            *keys,
            F.col(time_field).alias("_time"),
            finite(measure).cast("double").alias("_value"),
        )
        .filter("_time IS NOT NULL AND _value IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            first["_time"].alias("first_time"),
            first["_value"].alias("first_value"),
            last["_time"].alias("last_time"),
            last["_value"].alias("last_value"),
        )
    )
