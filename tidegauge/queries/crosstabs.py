"""Crosstabs and association statistics for country and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.stream import replay_job, run_job
from tidegauge.operators.crosstab import (
    compute_association,
    crosstab_cells,
    crosstab_wide,
)
from tidegauge.queries import sql
from tidegauge.queries.feeds import (
    read_daily_transactions,
    standard_profile,
    prepare_transaction_job,
    read_transactions,
)
from tidegauge.settings import Crosstab, Output


def channel_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the country-by-channel crosstab in long format: one row per cell, with zeros for missing pairs."""
    return crosstab_cells(read_transactions(spark, sf_dir), "country", "channel")


CHANNEL_CELLS_SQL = """
WITH cells AS (SELECT coalesce(country, 'null') AS country_channel,
                      replace(coalesce(channel, 'null'), '`', '') AS column_label, count(*) AS pair_count
               FROM txn_records GROUP BY ALL),
     grid AS (SELECT country_channel, unnest((SELECT list(DISTINCT column_label) FROM cells)) AS column_label
              FROM (SELECT DISTINCT country_channel FROM cells))
SELECT country_channel, column_label, coalesce(pair_count, 0) AS pair_count
FROM grid LEFT JOIN cells USING (country_channel, column_label)
"""


def channel_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crosstab in wide format: one row per country and one count column per observed channel."""
    return crosstab_wide(read_transactions(spark, sf_dir), "country", "channel")


def crosstab_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of pair counts from a stream, upserting only the pairs that changed in each micro-batch."""
    job = prepare_transaction_job(
        spark,
        sf_dir,
        "pair_counts",
        crosstab=Crosstab("country", "channel"),
        stats_output=Output("parquet", "update"),
    )
    runner, _ = replay_job(spark, job)
    return runner.read()


CROSSTAB_STREAM_SQL = (
    "SELECT country, channel, count(*) AS pair_count FROM txn_records GROUP BY ALL"
)


def crosstab_windowed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each window's pair counts to the stats output once, when the window closes."""
    job = prepare_transaction_job(
        spark,
        sf_dir,
        "window_pair_counts",
        profile=standard_profile(),
        crosstab=Crosstab("country", "channel", windowed=True),
        stats_output=Output("parquet", target="model/grouped_stats"),
    )
    return run_job(spark, job).read()


CROSSTAB_WINDOWED_STREAM_SQL = f"""
SELECT window_start, window_end, country, channel, count(*) AS pair_count
FROM {sql.WINDOWED_TRANSACTIONS} WHERE {sql.is_closed(sql.TRANSACTIONS)} GROUP BY ALL
"""


def crosstab_association(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily chi-square and Cramer's V for country and channel. Higher values mean a stronger association."""
    daily_stats = compute_association(
        read_daily_transactions(spark, sf_dir), ["window_start"], "country", "channel"
    )
    return daily_stats.withColumnsRenamed(
        {"row_values": "countries", "column_values": "channels"}
    )


CROSSTAB_ASSOCIATION_SQL = f"""
WITH cells AS (SELECT window_start, country, channel, count(*) AS observed FROM {sql.DAILY_TRANSACTIONS}
               WHERE country IS NOT NULL AND channel IS NOT NULL GROUP BY ALL),
     grid AS (SELECT *, of_country * of_channel / n AS expected
              FROM (SELECT window_start, country, sum(observed) AS of_country FROM cells GROUP BY ALL)
              JOIN (SELECT window_start, channel, sum(observed) AS of_channel FROM cells GROUP BY ALL)
                   USING (window_start)
              JOIN (SELECT window_start, sum(observed)::BIGINT AS n FROM cells GROUP BY ALL) USING (window_start)
              LEFT JOIN cells USING (window_start, country, channel))
SELECT window_start, n AS row_count, countries, channels, if(statistic < 1e-6, 0, statistic) AS chi_square,
       sqrt(chi_square / nullif(n * (least(countries, channels) - 1), 0)) AS cramers_v
FROM (SELECT window_start, n, count(DISTINCT country) AS countries, count(DISTINCT channel) AS channels,
             sum(pow(coalesce(observed, 0) - expected, 2) / expected) AS statistic
      FROM grid GROUP BY ALL)
"""
