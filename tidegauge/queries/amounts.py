"""Distribution statistics for transaction amounts. Only finite amounts are included, and all results are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import finite
from tidegauge.functions.windows import DAILY_WINDOWS
from tidegauge.operators.clipping import clipped_stats, count_outliers
from tidegauge.operators.distribution import (
    distribution_drift,
    exact_percentiles,
    first_and_last,
    histogram,
)
from tidegauge.operators.profile import with_window_start
from tidegauge.plans.profile import apply_profile
from tidegauge.queries import sql
from tidegauge.queries.feeds import (
    FOUR_HOURS,
    read_daily_transactions,
    read_transactions,
)
from tidegauge.settings import Profile

_MAGNITUDE_EDGES = [-1000, -100, -10, 0, 10, 100, 1000]


def amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the quartiles and the 99th percentile per day and country."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    daily_stats = exact_percentiles(
        read_daily_transactions(spark, sf_dir),
        ["window_start", "country"],
        "amount",
        quantiles,
    )
    return daily_stats.withColumnRenamed("value_count", "amount_count").drop(
        "max_value"
    )


AMOUNT_PERCENTILES_SQL = f"""
SELECT window_start, country, count(*) AS amount_count, quantile_cont(amount, 0.25) AS p25,
       quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.99) AS p99
FROM {sql.DAILY_AMOUNTS} GROUP BY ALL
"""


def amount_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count signed amounts in eight order-of-magnitude buckets per day and channel."""
    buckets = histogram(
        read_daily_transactions(spark, sf_dir),
        ["window_start", "channel"],
        "amount",
        _MAGNITUDE_EDGES,
    )
    return buckets.withColumnRenamed("value_count", "amount_count")


AMOUNT_HISTOGRAM_SQL = f"""
SELECT window_start, channel, bucket_no::INTEGER AS bucket_no, count(*) FILTER (own_bucket = bucket_no) AS amount_count,
       amount_count / count(*) AS share
FROM (SELECT *, len([edge FOR edge IN {_MAGNITUDE_EDGES} IF edge <= amount]) AS own_bucket,
             unnest(range(8)) AS bucket_no
      FROM {sql.DAILY_AMOUNTS})
GROUP BY window_start, channel, bucket_no
"""


def amount_quantity_relation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation and least-squares regression of amount on quantity, per day and country.

    Constant columns are detected by comparing min and max, since rounding error can produce a nonzero variance.
    """
    varies_sql = "min({0}) < max({0})".format
    stat_names = ("correlation", "slope", "intercept")
    profile = Profile(
        "time_field",
        "1 day",
        group_by_fields=["country"],
        aggregations=[
            "count(*) AS pair_count",
            f"""if({varies_sql("quantity")} AND {varies_sql("amount")},
                   try_divide(covar_pop(quantity, amount), stddev_pop(quantity) * stddev_pop(amount)),
                   NULL) AS correlation""",
            f"if({varies_sql('quantity')}, regr_slope(amount, quantity), NULL) AS slope",
            f"if({varies_sql('quantity')}, regr_intercept(amount, quantity), NULL) AS intercept",
        ],
        select_fields=[
            "window_start",
            "country",
            "pair_count",
            *(f"if(abs({name}) < 1e-9, 0, {name}) AS {name}" for name in stat_names),
        ],
    )
    measures = {
        "amount": finite("amount").cast("double"),
        "quantity": F.col("quantity").cast("double"),
    }
    valid_pairs = (
        read_transactions(spark, sf_dir)
        .withColumns(measures)
        .filter("amount IS NOT NULL AND quantity IS NOT NULL")
    )
    return apply_profile(valid_pairs, profile)


AMOUNT_QUANTITY_RELATION_SQL = f"""
SELECT window_start, country, pair_count, if(abs(r) < 1e-9, 0, r) AS correlation, if(abs(b) < 1e-9, 0, b) AS slope,
       if(abs(a) < 1e-9, 0, a) AS intercept
FROM (SELECT window_start, country, count(*) AS pair_count,
             if(count(DISTINCT x) > 1 AND count(DISTINCT amount) > 1, corr(amount, x), NULL) AS r,
             if(count(DISTINCT x) > 1, regr_slope(amount, x), NULL) AS b,
             if(count(DISTINCT x) > 1, regr_intercept(amount, x), NULL) AS a
      FROM (SELECT *, quantity::DOUBLE AS x FROM {sql.DAILY_AMOUNTS} WHERE quantity IS NOT NULL) GROUP BY ALL)
"""


def first_last_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's first and last amount per day, by event time."""
    daily_stats = first_and_last(
        read_daily_transactions(spark, sf_dir),
        ["window_start", "account_id"],
        "time_field",
        "amount",
    )
    return daily_stats.withColumnsRenamed(
        {
            "value_count": "amount_count",
            "first_value": "first_amount",
            "last_value": "last_amount",
        }
    )


FIRST_LAST_AMOUNT_SQL = f"""
SELECT window_start, account_id, count(*) AS amount_count,
       min(time_field) AS first_time, first(amount ORDER BY time_field, amount) AS first_amount,
       max(time_field) AS last_time, last(amount ORDER BY time_field, amount) AS last_amount
FROM {sql.DAILY_AMOUNTS} GROUP BY ALL
"""


def amount_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure day-over-day drift (Kolmogorov-Smirnov distance) per country, e.g. from a producer changing units."""
    drift = distribution_drift(
        read_transactions(spark, sf_dir),
        "time_field",
        DAILY_WINDOWS,
        ["country"],
        "amount",
    )
    return drift.withColumnRenamed("value_count", "amount_count")


AMOUNT_DRIFT_SQL = f"""
WITH pooled AS (SELECT window_start, country, amount, 1 AS today FROM {sql.DAILY_AMOUNTS}
                UNION ALL SELECT window_start + INTERVAL 1 DAY, country, amount, 0 FROM {sql.DAILY_AMOUNTS}),
     steps AS (SELECT window_start, country, sum(today) OVER whole AS n, sum(1 - today) OVER whole AS m,
                      sum(today) OVER up_to AS i, sum(1 - today) OVER up_to AS j
               FROM pooled WINDOW whole AS (PARTITION BY window_start, country),
                                  up_to AS (PARTITION BY window_start, country ORDER BY amount))
SELECT window_start, country, n::BIGINT AS amount_count, m::BIGINT AS previous_count,
       max(abs(i / n - j / m)) AS distance
FROM steps WHERE n > 0 AND m > 0 GROUP BY ALL
"""


def amount_clipped_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of amounts per country, after up to ten passes of 3-sigma clipping."""
    stats = clipped_stats(
        read_transactions(spark, sf_dir),
        ["country"],
        "amount",
        deviations=3,
        max_passes=10,
    )
    return stats.withColumnsRenamed(
        {"passes": "rounds", "mean": "mean_amount", "stddev": "stddev_amount"}
    )


AMOUNT_CLIPPED_STATS_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, country, amount FROM {sql.TRANSACTIONS} WHERE isfinite(amount)
    UNION ALL
    SELECT pass + 1, country, amount FROM kept WHERE pass < 10
    QUALIFY abs(amount - avg(amount) OVER (PARTITION BY country))
            <= 3 * coalesce(stddev_samp(amount) OVER (PARTITION BY country), 0))
SELECT country, (count(DISTINCT n) - 1)::INTEGER AS rounds, min(n) AS kept_count,
       max(n) - min(n) AS removed_count, max(mean) FILTER (pass = 10) AS mean_amount,
       max(deviation) FILTER (pass = 10) AS stddev_amount
FROM (SELECT country, pass, count(*) AS n, avg(amount) AS mean, stddev_samp(amount) AS deviation
      FROM kept GROUP BY ALL)
GROUP BY country
"""


def amount_limit_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count outliers per four-hour window and country, using limits from the country's sigma-clipped statistics.

    A producer that starts sending cents shows up as a window in which nearly every amount exceeds the upper limit.
    """
    events = read_transactions(spark, sf_dir)
    baseline_stats = clipped_stats(
        events, ["country"], "amount", deviations=3, max_passes=10
    )
    windowed = with_window_start(events, "time_field", FOUR_HOURS)
    outlier_counts = count_outliers(
        windowed,
        ["window_start", "country"],
        "amount",
        baseline_stats,
        ["country"],
        deviations=3,
    )
    return outlier_counts.withColumnRenamed("value_count", "amount_count")


AMOUNT_LIMIT_CHECKS_SQL = f"""
SELECT window_start, t.country, mean_amount - 3 * stddev_amount AS low_limit,
       mean_amount + 3 * stddev_amount AS high_limit, count(*) AS amount_count,
       count(*) FILTER (amount < mean_amount - 3 * stddev_amount) AS too_low,
       count(*) FILTER (amount > mean_amount + 3 * stddev_amount) AS too_high
FROM {sql.windowed(sql.TRANSACTIONS, 4 * 60, 4 * 60)} t
JOIN ({AMOUNT_CLIPPED_STATS_SQL}) norms ON norms.country IS NOT DISTINCT FROM t.country
WHERE isfinite(amount) AND stddev_amount IS NOT NULL GROUP BY ALL
"""
