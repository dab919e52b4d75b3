"""Batch profiles per event-time window and group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.batch import run_batch
from tidegauge.operators.messages import decode_messages
from tidegauge.plans.profile import apply_profile
from tidegauge.queries import sql
from tidegauge.queries.feeds import (
    STANDARD_WINDOWS,
    standard_profile,
    transaction_source,
    read_transactions,
)
from tidegauge.record_types import RecordType
from tidegauge.settings import Job, Pivot, Profile
from tidegauge.sources.tables import read_table


def exact_id_profile(
    df: DataFrame, time: str, dimension: str, id_field: str, quantity: str
) -> DataFrame:
    """Compute the standard job's metrics with exact counts for any DataFrame, using the given column names."""
    profile = standard_profile(
        f"count({id_field}) AS id_count",
        f"count(DISTINCT {id_field}) AS unique_ids",
        f"count(DISTINCT {quantity}) AS unique_quantities",
        by=[dimension],
        window_field=time,
    )
    return apply_profile(df, profile)


def transaction_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact counts of transaction ids, distinct ids and distinct quantities per standard window and country."""
    return exact_id_profile(
        read_transactions(spark, sf_dir), "time_field", "country", "id", "quantity"
    )


TRANSACTION_PROFILE_SQL = f"""
SELECT window_start, window_end, country, count(id) AS id_count, count(DISTINCT id) AS unique_ids,
       count(DISTINCT quantity) AS unique_quantities
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL
"""


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the exact id profile to a different schema: users per event type, with a quantity parsed from JSON."""
    events = read_table(spark, sf_dir, "events")
    records = decode_messages(
        events,
        "props",
        RecordType({"k": "bigint"}),
        keep=["ts", "event_type", "user_id"],
    )
    return exact_id_profile(
        records, time="ts", dimension="event_type", id_field="user_id", quantity="k"
    )


_EVENTS = (
    f"(SELECT *, ts AS time_field, {sql.json_object('props')} AS document FROM events)"
)
TABLE_PROFILE_SQL = f"""
SELECT window_start, window_end, event_type, count(user_id) AS id_count, count(DISTINCT user_id) AS unique_ids,
       count(DISTINCT {sql.json_integer("document", "k")}) AS unique_quantities
FROM {sql.windowed(_EVENTS)} GROUP BY ALL
"""


def group_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row count, id count and total amount per window, country and channel."""
    profile = standard_profile(
        "count(*) AS row_count",
        "count(id) AS id_count",
        "sum(amount) AS sum_amount",
        by=["country", "channel"],
    )
    return apply_profile(read_transactions(spark, sf_dir), profile)


GROUP_DIMENSIONS_SQL = f"""
SELECT window_start, window_end, country, channel, count(*) AS row_count, count(id) AS id_count,
       sum(amount) AS sum_amount
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL
"""


def group_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the id count, distinct id count and total amount per window, country and account."""
    profile = standard_profile(
        "count(id) AS id_count",
        "count(DISTINCT id) AS unique_ids",
        "sum(amount) AS sum_amount",
        group_by_keys=["account_id"],
    )
    return apply_profile(read_transactions(spark, sf_dir), profile)


GROUP_KEYS_SQL = f"""
SELECT window_start, window_end, country, account_id, count(id) AS id_count, count(DISTINCT id) AS unique_ids,
       sum(amount) AS sum_amount
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL
"""


def group_window_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute row and id counts and exact distinct counts of ids, accounts and countries, grouped by window only."""
    profile = standard_profile(
        "count(*) AS row_count",
        "count(id) AS id_count",
        "count(DISTINCT id) AS unique_ids",
        "count(DISTINCT account_id) AS unique_accounts",
        "count(DISTINCT country) AS unique_countries",
        by=[],
    )
    return apply_profile(read_transactions(spark, sf_dir), profile)


GROUP_WINDOW_ONLY_SQL = f"""
SELECT window_start, window_end, count(*) AS row_count, count(id) AS id_count, count(DISTINCT id) AS unique_ids,
       count(DISTINCT account_id) AS unique_accounts, count(DISTINCT country) AS unique_countries
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL
"""


def amount_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, distinct count, min, max, mean and sum of amounts per window and country."""
    profile = standard_profile(
        "count(amount) AS amount_count",
        "count(DISTINCT amount) AS unique_amounts",
        "min(double(amount)) AS min_amount",
        "max(double(amount)) AS max_amount",
        "avg(amount) AS avg_amount",
        "sum(amount) AS sum_amount",
    )
    return apply_profile(read_transactions(spark, sf_dir), profile)


AMOUNT_SUMMARY_SQL = f"""
SELECT window_start, window_end, country, count(amount) AS amount_count, count(DISTINCT amount) AS unique_amounts,
       min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS avg_amount, sum(amount) AS sum_amount
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL
"""


def count_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize a per-country profile: its window count, metric row count, id count and time range.

    Each id falls in several sliding windows, so ids are summed over non-overlapping (tumbling) windows only.
    """
    profile = apply_profile(
        read_transactions(spark, sf_dir), standard_profile("count(id) AS id_count")
    )
    is_tumbling_window = f"unix_micros(window_start) % {STANDARD_WINDOWS.duration} = 0"
    return profile.selectExpr(
        "count(DISTINCT window_start) AS window_count",
        "count(*) AS metric_rows",
        f"coalesce(sum(if({is_tumbling_window}, id_count, 0)), 0) AS id_count",
        "min(window_start) AS first_start",
        "max(window_end) AS last_end",
    )


COUNT_WINDOWS_SQL = f"""
SELECT count(DISTINCT window_start) AS window_count, count(*) AS metric_rows,
       (SELECT count(id) FROM txn_records WHERE time_field IS NOT NULL) AS id_count,
       min(window_start) AS first_start, max(window_end) AS last_end
FROM (SELECT DISTINCT window_start, window_end, country FROM {sql.WINDOWED_TRANSACTIONS})
"""


def custom_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute amount dispersion, gross amount and refunds per window and country using custom SQL aggregations."""
    profile = standard_profile(
        "if(count(amount) > 1, stddev_samp(amount), NULL) AS stddev_amount",
        "sum(abs(amount)) AS gross_amount",
        "double(max(amount)) - double(min(amount)) AS amount_range",
        "count_if(amount < 0) AS refund_count",
        "try_divide(count_if(amount < 0), count(amount)) AS refund_share",
    )
    return apply_profile(read_transactions(spark, sf_dir), profile)


CUSTOM_AGGREGATES_SQL = f"""
SELECT window_start, window_end, country,
       CASE WHEN count(amount) < 2 THEN NULL WHEN NOT bool_and(isfinite(amount)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(amount) FILTER (isfinite(amount)) END AS stddev_amount,
       sum(abs(amount)) AS gross_amount, max(amount) - min(amount) AS amount_range,
       count(*) FILTER (amount < 0) AS refund_count,
       count(*) FILTER (amount < 0) / nullif(count(amount), 0) AS refund_share
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL
"""


def project_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project a per-country profile to only the window end, id count and null id count."""
    profile = standard_profile(
        "count(*) AS row_count",
        "count(id) AS id_count",
        select_fields=("window_end", "id_count", "row_count - id_count AS missing_ids"),
    )
    return apply_profile(read_transactions(spark, sf_dir), profile)


PROJECT_OUTPUT_SQL = f"""
SELECT window_end, count(id) AS id_count, count(*) - count(id) AS missing_ids
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY window_end, country
"""


def window_tumbling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly row count, distinct accounts and total amount per country. Weeks are epoch-aligned (Thursday)."""
    profile = Profile(
        "time_field",
        window_duration="1 week",
        group_by_fields=["country"],
        aggregations=[
            "count(*) AS row_count",
            "count(DISTINCT account_id) AS unique_accounts",
            "sum(amount) AS sum_amount",
        ],
    )
    return apply_profile(read_transactions(spark, sf_dir), profile)


WINDOW_TUMBLING_SQL = f"""
SELECT window_start, window_end, country, count(*) AS row_count, count(DISTINCT account_id) AS unique_accounts,
       sum(amount) AS sum_amount
FROM {sql.windowed(sql.TRANSACTIONS, 7 * 24 * 60, 7 * 24 * 60)} GROUP BY ALL
"""


def window_uneven_slide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute traffic per channel in 5-hour windows with a 2-hour slide. Each record falls in two or three windows."""
    profile = Profile(
        "time_field",
        window_duration="5 hours",
        slide_duration="2 hours",
        group_by_fields=["channel"],
        aggregations=[
            "count(*) AS row_count",
            "count(id) AS id_count",
            "min(time_field) AS first_event",
            "max(time_field) AS last_event",
        ],
    )
    return apply_profile(read_transactions(spark, sf_dir), profile)


WINDOW_UNEVEN_SLIDE_SQL = f"""
SELECT window_start, window_end, channel, count(*) AS row_count, count(id) AS id_count,
       min(time_field) AS first_event, max(time_field) AS last_event
FROM {sql.windowed(sql.TRANSACTIONS, 5 * 60, 2 * 60)} GROUP BY ALL
"""


def window_long_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly trailing seven-day metrics per country, without exploding each record into its 168 windows."""
    profile = Profile(
        "time_field",
        window_duration="7 days",
        slide_duration="1 hour",
        group_by_fields=["country"],
        aggregations=[
            "count(id) AS id_count",
            "count(DISTINCT account_id) AS unique_accounts",
            "avg(amount) AS avg_amount",
            "max(double(amount)) AS max_amount",
        ],
    )
    return apply_profile(read_transactions(spark, sf_dir), profile)


WINDOW_LONG_OVERLAP_SQL = f"""
SELECT window_start, window_end, country, count(id) AS id_count, count(DISTINCT account_id) AS unique_accounts,
       avg(amount) AS avg_amount, max(amount) AS max_amount
FROM {sql.windowed(sql.TRANSACTIONS, 7 * 24 * 60, 60)} GROUP BY ALL
"""


def pivot_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot row counts per window and country into one column per known channel, plus one for all other rows."""
    channel_pivot = Pivot(
        "channel",
        ["web", "app", "store", "phone", "kiosk", "partner.api"],
        others="other_channels",
    )
    return apply_profile(
        read_transactions(spark, sf_dir), standard_profile(pivot=channel_pivot)
    )


PIVOT_WINDOWS_SQL = f"""
SELECT window_start, window_end, country,
       count(*) FILTER (channel = 'web') AS web, count(*) FILTER (channel = 'app') AS app,
       count(*) FILTER (channel = 'store') AS store, count(*) FILTER (channel = 'phone') AS phone,
       count(*) FILTER (channel = 'kiosk') AS kiosk, count(*) FILTER (channel = 'partner.api') AS partner_api,
       count(*) - web - app - store - phone - kiosk - partner_api AS other_channels
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY window_start, window_end, country
"""


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run a job on the full input and return its 20 latest metric rows without writing output."""
    profile = standard_profile(
        "count(id) AS id_count", "count(DISTINCT id) AS unique_ids"
    )
    return run_batch(
        spark, Job("id_preview", transaction_source(sf_dir), profile, preview=True)
    ).read()


PREVIEW_SQL = f"""
SELECT window_start, window_end, country, count(id) AS id_count, count(DISTINCT id) AS unique_ids
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL ORDER BY window_start DESC, country NULLS FIRST LIMIT 20
"""
