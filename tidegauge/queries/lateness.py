"""Late data queries: measure arrival delays, quantify their impact on a streaming profile and repair its results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.jobs.late_repair import RepairableMetrics, recount_closed_windows
from tidegauge.jobs.stream import open_job
from tidegauge.operators.lateness import (
    compute_arrival_delays,
    simulate_watermark_losses,
)
from tidegauge.plans.profile import plan_profile
from tidegauge.queries import sql
from tidegauge.queries.feeds import (
    STANDARD_DELAY,
    STANDARD_WINDOWS,
    read_daily_transactions,
    standard_profile,
    size_state_for_source,
    prepare_transaction_job,
    transaction_source,
    read_transactions,
)
from tidegauge.settings import METRICS, Output
from tidegauge.sources.reader import stream_records
from tidegauge.storage import new_folder
from tidegauge.streaming.monitors import (
    LatenessMonitor,
    observe_max_event_time,
    watermark_report,
)
from tidegauge.streaming.replay import replay
from tidegauge.streaming.runner import Flow, Runner

_CANDIDATE_DELAY_MINUTES = [1, 30, 240, 1440, 10080]


def arrival_delay_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize arrival delays per arrival day and country to detect outages and clock skew."""
    daily_df = read_daily_transactions(spark, sf_dir, "received_at")
    return compute_arrival_delays(
        daily_df,
        ["window_start", "country"],
        "time_field",
        "received_at",
        STANDARD_DELAY,
    )


ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT received_at::DATE::TIMESTAMP AS window_start, country, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 1800) AS overdue_rows,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM (SELECT *, (epoch_us(received_at) - epoch_us(time_field)) / 1e6 AS delay FROM {sql.TRANSACTIONS})
WHERE delay IS NOT NULL GROUP BY ALL
"""


def watermark_delay_choice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate the rows and windows lost with watermark delays of 1 minute, 30 minutes, 4 hours, 1 day and 1 week."""
    events_df = read_transactions(spark, sf_dir)
    return simulate_watermark_losses(
        events_df,
        "time_field",
        "received_at",
        STANDARD_WINDOWS,
        _CANDIDATE_DELAY_MINUTES,
    )


_WITH_FRONTIER = f"""(
    SELECT *, row_number() OVER () AS row_no,
           max(time_field) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS frontier
    FROM {sql.TRANSACTIONS})"""
WATERMARK_DELAY_CHOICE_SQL = " UNION ALL ".join(
    f"""SELECT {minutes} AS delay_minutes, count(*) FILTER (missed > 0) AS affected_rows,
               count(*) FILTER (missed = 3) AS dropped_rows, coalesce(sum(missed), 0)::BIGINT AS missed_windows
        FROM (SELECT count(*) FILTER (window_end <= frontier - INTERVAL {minutes} MINUTE) AS missed
              FROM {sql.windowed(_WITH_FRONTIER)} GROUP BY row_no)"""
    for minutes in _CANDIDATE_DELAY_MINUTES
)


def stream_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report a streaming profile's watermark and its open and evicted state group counts after each delivery.

    Input rows are counted from the table because the stream's own counter includes rows from recomputed tasks.
    """
    profile = standard_profile("count(id) AS id_count")
    job = prepare_transaction_job(
        spark, sf_dir, "watermark_watch", profile=profile, output=Output("parquet")
    )
    with replay(
        spark, transaction_source(sf_dir, "id", "time_field", "country")
    ) as recording:
        events_df = observe_max_event_time(
            stream_records(spark, recording.source), "time_field"
        )
        progress = recording.play(
            open_job(spark, replace(job, source=recording.source), events_df)
        )
    report_df = watermark_report(
        spark,
        {delivery_no: reports[METRICS] for delivery_no, reports in progress.items()},
        STANDARD_DELAY,
    )
    input_counts_df = (
        read_transactions(spark, sf_dir)
        .groupBy("delivery_no")
        .agg(F.count("*").alias("input_rows"))
    )
    return input_counts_df.join(report_df, "delivery_no")


STREAM_WATERMARK_SQL = f"""
WITH groups AS (SELECT window_end, country, min(delivery_no) AS opened
                FROM {sql.windowed_excluding_late(sql.TRANSACTIONS)} GROUP BY ALL)
SELECT delivery_no, (SELECT count(*) FROM txn_records t WHERE t.delivery_no = w.delivery_no) AS input_rows,
       make_timestamp(epoch_us(watermark_after) - (epoch_us(watermark_after) % 1000 + 1000) % 1000) AS watermark,
       (SELECT count(*) FROM groups WHERE opened <= delivery_no AND window_end > watermark_after) AS open_groups,
       (SELECT count(*) FROM groups WHERE window_end <= watermark_after
                                      AND (watermark_before IS NULL OR window_end > watermark_before)) AS closed_groups
FROM {sql.watermarks(sql.TRANSACTIONS)} w
"""


def stream_late_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records that arrive in time for all, some or none of their windows, per delivery and country."""
    group_keys = ["delivery_no", "country"]
    run_dir = new_folder(spark, "late_records")
    with replay(
        spark, transaction_source(sf_dir, "time_field", *group_keys)
    ) as recording:
        events_df = stream_records(spark, recording.source)
        monitor = LatenessMonitor(
            spark,
            f"{run_dir}/log",
            events_df.schema,
            group_keys,
            "time_field",
            STANDARD_WINDOWS,
            STANDARD_DELAY,
        )
        recording.play(
            Runner({"lateness": Flow(events_df, monitor, f"{run_dir}/checkpoint")})
        )
    return monitor.read()


_MISSES = " + ".join(
    f"""coalesce(time_bucket(INTERVAL 4 HOUR, time_field, TIMESTAMP '1970-01-01') + INTERVAL {hours} HOUR
                 <= watermark_before, false)::INTEGER"""
    for hours in (4, 8, 12)
)
STREAM_LATE_DATA_SQL = f"""
SELECT delivery_no, country, count(*) - count(time_field) AS untimed_rows,
       count(time_field) FILTER (missed = 0) AS on_time_rows, count(*) FILTER (missed IN (1, 2)) AS partly_late_rows,
       count(*) FILTER (missed = 3) AS dropped_rows, sum(missed)::BIGINT AS missed_windows
FROM (SELECT *, {_MISSES} AS missed FROM {sql.TRANSACTIONS} JOIN {sql.watermarks(sql.TRANSACTIONS)} USING (delivery_no))
GROUP BY ALL
"""


def late_data_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a stream's closed windows after upserting a batch recount that includes late records."""
    profile = standard_profile("count(*) AS row_count")
    source = transaction_source(sf_dir, "time_field", "country")
    run_dir = new_folder(spark, "repaired_counts")
    with replay(spark, source) as recording:
        plan = plan_profile(stream_records(spark, recording.source), profile)
        metrics_store = RepairableMetrics(
            spark, f"{run_dir}/metrics", plan.rows.schema, plan.keys
        )
        flow = Flow(
            plan.rows,
            metrics_store,
            f"{run_dir}/checkpoint",
            state=size_state_for_source(spark, source),
        )
        recording.play(Runner({METRICS: flow}))
    metrics_store.repair(
        recount_closed_windows(read_transactions(spark, sf_dir), profile)
    )
    return metrics_store.read().withColumnRenamed(
        "streamed_row_count", "streamed_count"
    )


LATE_DATA_REPAIR_SQL = f"""
SELECT window_start, window_end, country, count(*) AS row_count,
       nullif(count(*) FILTER (watermark_before IS NULL OR window_end > watermark_before), 0) AS streamed_count,
       CASE WHEN streamed_count IS NULL THEN 'inserted' WHEN streamed_count < row_count THEN 'updated' ELSE 'kept' END
       AS outcome
FROM {sql.WINDOWED_TRANSACTIONS} JOIN {sql.watermarks(sql.TRANSACTIONS)} USING (delivery_no)
WHERE {sql.is_closed(sql.TRANSACTIONS)} GROUP BY window_start, window_end, country
"""
