"""Streaming profiles of the typed transactions, in each output mode."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.windows import WINDOW_COLUMNS
from tidegauge.jobs.named import run_job_table
from tidegauge.jobs.stream import open_job, replay_job, run_job
from tidegauge.plans.handover import hand_over
from tidegauge.queries import sql
from tidegauge.queries.feeds import (
    STANDARD_DELAY,
    standard_profile,
    size_state_for_source,
    prepare_transaction_job,
    transaction_source,
)
from tidegauge.settings import METRICS, Output, Pivot, Profile, State
from tidegauge.sources.tables import read_table
from tidegauge.storage import new_folder
from tidegauge.streaming.replay import read_log_by_delivery, replay

# Disable row count tracking in the RocksDB state store, which costs an extra lookup before every write or delete.
_UNCOUNTED_STATE = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def _replay_profile(
    spark: SparkSession, sf_dir: str, profile: Profile, mode: str
) -> DataFrame:
    """Replay a profile and return every emitted row, with the `delivery_no` that triggered it as the first column."""
    job = prepare_transaction_job(
        spark,
        sf_dir,
        f"{mode}_log",
        profile=profile,
        output=Output("parquet", mode, layout="log"),
    )
    runner, progress = replay_job(spark, job)
    return read_log_by_delivery(runner, METRICS, progress)


def stream_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each window's id count and total amount exactly once, after the delivery that closes the window."""
    profile = standard_profile("count(id) AS id_count", "sum(amount) AS sum_amount")
    emitted_df = _replay_profile(spark, sf_dir, profile, "append")
    return emitted_df.selectExpr(
        *WINDOW_COLUMNS,
        "country",
        "delivery_no AS emitted_after",
        "id_count",
        "sum_amount",
    )


STREAM_APPEND_SQL = f"""
SELECT window_start, window_end, country,
       (SELECT min(delivery_no) FROM {sql.watermarks(sql.TRANSACTIONS)} WHERE watermark_after >= window_end)
       AS emitted_after, id_count, sum_amount
FROM (SELECT window_start, window_end, country, count(id) AS id_count, sum(amount) AS sum_amount
      FROM {sql.windowed_excluding_late(sql.TRANSACTIONS)} WHERE {sql.is_closed(sql.TRANSACTIONS)} GROUP BY ALL)
"""


def stream_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a changelog of the running metrics for the groups updated by each delivery."""
    profile = standard_profile(
        "count(*) AS row_count",
        "count(id) AS id_count",
        "max(quantity) AS max_quantity",
    )
    return _replay_profile(spark, sf_dir, profile, "update")


STREAM_UPDATE_SQL = f"""
SELECT delivery_no, window_start, window_end, country, (sum(count(*)) OVER so_far)::BIGINT AS row_count,
       (sum(count(id)) OVER so_far)::BIGINT AS id_count, max(max(quantity)) OVER so_far AS max_quantity
FROM {sql.windowed_excluding_late(sql.TRANSACTIONS)} GROUP BY delivery_no, window_start, window_end, country
WINDOW so_far AS (PARTITION BY window_start, country ORDER BY delivery_no)
"""


def stream_complete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a full snapshot of the counts per window and channel after every delivery. Windows never close."""
    profile = standard_profile(
        "count(*) AS row_count",
        "count(id) AS id_count",
        by=["channel"],
        watermark_duration=None,
    )
    return _replay_profile(spark, sf_dir, profile, "complete")


STREAM_COMPLETE_SQL = f"""
SELECT d.delivery_no, window_start, window_end, channel, count(*) AS row_count, count(id) AS id_count
FROM {sql.WINDOWED_TRANSACTIONS} t JOIN (SELECT DISTINCT delivery_no FROM txn_records) d
  ON t.delivery_no <= d.delivery_no
GROUP BY ALL
"""


def stream_trigger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute throughput per arrival hour on a 1-second trigger until the input is consumed. No rows are dropped as late."""
    aggregations = [
        "count(*) AS row_count",
        "count(id) AS id_count",
        "max(time_field) AS newest_event",
    ]
    profile = Profile("received_at", "1 hour", aggregations=aggregations)
    job = prepare_transaction_job(
        spark,
        sf_dir,
        "throughput",
        profile=profile,
        output=Output("parquet", "update"),
        trigger=1000,
    )
    runner = open_job(spark, job)
    runner.run_until_idle()
    return runner.read()


STREAM_TRIGGER_SQL = f"""
SELECT date_trunc('hour', received_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS row_count, count(id) AS id_count, max(time_field) AS newest_event
FROM {sql.TRANSACTIONS} GROUP BY window_start
"""


def stream_duplicate_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact duplicate id counts per closed window, including duplicates across deliveries."""
    profile = standard_profile(
        "count(id) AS id_count",
        "count(DISTINCT id) AS unique_ids",
        select_fields=("*", "id_count - unique_ids AS duplicate_count"),
    )
    job = prepare_transaction_job(
        spark, sf_dir, "duplicate_ids", profile=profile, output=Output("parquet")
    )
    runner, _ = replay_job(spark, replace(job, spark_settings=_UNCOUNTED_STATE))
    return runner.read()


STREAM_DUPLICATE_IDS_SQL = f"""
SELECT window_start, window_end, country, count(id) AS id_count, count(DISTINCT id) AS unique_ids,
       count(id) - count(DISTINCT id) AS duplicate_count
FROM {sql.windowed_excluding_late(sql.TRANSACTIONS)} WHERE {sql.is_closed(sql.TRANSACTIONS)} GROUP BY ALL
"""


def stream_account_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily metrics per channel and account. State is stored on disk because it grows with the account count."""
    profile = Profile(
        "time_field",
        "1 day",
        group_by_fields=["channel"],
        group_by_keys=["account_id"],
        aggregations=[
            "count(id) AS id_count",
            "sum(amount) AS sum_amount",
            "max(time_field) AS last_event",
        ],
        watermark_duration=STANDARD_DELAY,
    )
    job = prepare_transaction_job(
        spark,
        sf_dir,
        "account_days",
        profile=profile,
        output=Output("parquet"),
        state=State(on_disk=True),
    )
    runner, _ = replay_job(spark, job)
    return runner.read()


STREAM_ACCOUNT_PROFILE_SQL = f"""
SELECT window_start, window_end, channel, account_id, count(id) AS id_count, sum(amount) AS sum_amount,
       max(time_field) AS last_event
FROM {sql.windowed_excluding_late(sql.TRANSACTIONS, 24 * 60, 24 * 60)} WHERE {sql.is_closed(sql.TRANSACTIONS)} GROUP BY ALL
"""


def pivot_amounts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot total amounts into one row per closed window and one column per configured channel."""
    channels = ["web", "app", "store", "partner.api"]
    amount_pivot = Pivot(
        "channel", channels, function="sum", measure="amount", suffix="_amount"
    )
    profile = standard_profile("count(*) AS row_count", by=[], pivot=amount_pivot)
    job = prepare_transaction_job(
        spark, sf_dir, "channel_amounts", profile=profile, output=Output("parquet")
    )
    return run_job(spark, job).read()


PIVOT_AMOUNTS_STREAM_SQL = f"""
SELECT window_start, window_end, count(*) AS row_count, sum(amount) FILTER (channel = 'web') AS web_amount,
       sum(amount) FILTER (channel = 'app') AS app_amount, sum(amount) FILTER (channel = 'store') AS store_amount,
       sum(amount) FILTER (channel = 'partner.api') AS partner_api_amount
FROM {sql.WINDOWED_TRANSACTIONS} WHERE {sql.is_closed(sql.TRANSACTIONS)} GROUP BY ALL
"""


def job_settings_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a dimension and an aggregation after a job's first delivery. Each window appears under one settings version."""
    id_count_expr = "count(id) AS id_count"
    job = prepare_transaction_job(
        spark,
        sf_dir,
        "changing",
        profile=standard_profile(id_count_expr),
        output=Output("parquet"),
    )
    with replay(
        spark,
        transaction_source(sf_dir, "id", "time_field", "amount", "country", "channel"),
    ) as recording:
        job = replace(job, source=recording.source)
        if recording.waiting:
            recording.release()
        initial_runner = run_job(spark, job)
        updated_profile = standard_profile(
            id_count_expr, "sum(amount) AS sum_amount", by=["country", "channel"]
        )
        updated_job = hand_over(spark, replace(job, profile=updated_profile))
        updated_runner = run_job(spark, updated_job)
        recording.play(updated_runner)
    before_df = initial_runner.read().withColumn(
        "settings_version", F.lit(job.settings_version)
    )
    after_df = updated_runner.read().withColumn(
        "settings_version", F.lit(updated_job.settings_version)
    )
    combined_df = before_df.unionByName(after_df, allowMissingColumns=True)
    return combined_df.select(
        *WINDOW_COLUMNS,
        "country",
        "channel",
        "settings_version",
        "id_count",
        "sum_amount",
    )


JOB_SETTINGS_CHANGE_SQL = f"""
SELECT window_start, window_end, country, if(is_old, NULL, channel) AS channel, if(is_old, 1, 2) AS settings_version,
       count(id) AS id_count, sum(if(is_old, NULL, amount)) AS sum_amount
FROM (SELECT *, window_end <= (SELECT watermark_after FROM {sql.watermarks(sql.TRANSACTIONS)}
                               ORDER BY delivery_no LIMIT 1) AS is_old
      FROM {sql.windowed_excluding_late(sql.TRANSACTIONS)} WHERE {sql.is_closed(sql.TRANSACTIONS)})
GROUP BY ALL
"""


def run_named_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every valid job in `job_settings` and return the metrics. Log invalid jobs with the offending setting."""
    source = transaction_source(sf_dir)
    definitions_df = read_table(spark, sf_dir, "job_settings")
    return run_job_table(
        definitions_df,
        source,
        new_folder(spark, "named_jobs"),
        size_state_for_source(spark, source),
    ).metrics
