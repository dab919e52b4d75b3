"""Volume trends per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators.forecast import forecast_volumes
from tidegauge.operators.trends import (
    get_top_groups,
    find_window_gaps,
    score_volume_anomalies,
    with_previous_count,
)
from tidegauge.plans.profile import apply_profile
from tidegauge.queries import sql
from tidegauge.queries.feeds import FOUR_HOURS, standard_profile, read_transactions

_FOUR_HOUR_VOLUMES = f"""(
    SELECT window_start, window_end, country, count(*) AS row_count
    FROM {sql.windowed(sql.TRANSACTIONS, 4 * 60, 4 * 60)} GROUP BY ALL)"""


def window_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the day-over-day change in id count per window and country."""
    profile = apply_profile(
        read_transactions(spark, sf_dir), standard_profile("count(id) AS id_count")
    )
    return with_previous_count(profile, ["country"], "id_count", "24 hours")


WINDOW_CHANGE_SQL = f"""
WITH counts AS (SELECT window_start, window_end, country, count(id) AS id_count
                FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL)
SELECT today.*, coalesce(earlier.id_count, 0) AS previous_count, today.id_count - previous_count AS count_change,
       count_change / nullif(previous_count, 0) AS change_ratio
FROM counts today LEFT JOIN counts earlier
  ON earlier.window_start = today.window_start - INTERVAL 24 HOUR AND earlier.country IS NOT DISTINCT FROM today.country
"""


def window_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each country's runs of empty four-hour windows, which a profile hides because they give no row."""
    return find_window_gaps(
        read_transactions(spark, sf_dir), "time_field", FOUR_HOURS, ["country"]
    )


WINDOW_GAPS_SQL = f"""
SELECT country, lag(window_end) OVER (PARTITION BY country ORDER BY window_start) AS gap_start, window_start AS gap_end,
       date_diff('hour', gap_start, gap_end) // 4 AS missing_windows
FROM {_FOUR_HOUR_VOLUMES} QUALIFY gap_start < gap_end
"""


def top_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five countries by row count in each window, with their share of the window's total."""
    profile = apply_profile(
        read_transactions(spark, sf_dir), standard_profile("count(*) AS row_count")
    )
    return get_top_groups(profile, "country", "row_count", places=5)


TOP_COUNTRIES_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY row_count DESC, country NULLS LAST)::INTEGER AS place,
       country, row_count, row_count / sum(row_count) OVER (PARTITION BY window_start) AS share
FROM (SELECT window_start, window_end, country, count(*) AS row_count FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL)
QUALIFY place <= 5
"""


def volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score four-hour windows against the median volume for their country and time of day, and flag outliers."""
    return score_volume_anomalies(
        read_transactions(spark, sf_dir),
        "time_field",
        FOUR_HOURS,
        ["country"],
        threshold=5,
    )


VOLUME_ANOMALIES_SQL = f"""
SELECT window_start, country, row_count, usual_rows,
       median(abs(row_count - usual_rows)) OVER (PARTITION BY country, hour(window_start)) AS spread,
       (row_count - usual_rows) / greatest(spread, 1) AS score, abs(score) > 5 AS anomalous
FROM (SELECT *, median(row_count) OVER (PARTITION BY country, hour(window_start)) AS usual_rows
      FROM {_FOUR_HOUR_VOLUMES})
"""


def volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare forecast and actual row counts per country for the last two full days, training on the prior 14 days."""
    events = read_transactions(spark, sf_dir)
    return forecast_volumes(
        events, "time_field", FOUR_HOURS, ["country"], training_days=14, test_days=2
    )
