"""End-to-end jobs from a topic of JSON messages to their sinks, run against the recorded topic.

Jobs are configured in `standard_jobs.toml`. It defines no search index, so documents are written to bulk-load files.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import null_safe_join
from tidegauge.jobs.batch import run_batch
from tidegauge.jobs.recovery import OFFSET_COLUMNS, RecoverableProfile
from tidegauge.jobs.stream import open_job, replay_job, run_job
from tidegauge.operators.offsets import find_offset_gaps, summarize_offsets
from tidegauge.operators.records import flatten
from tidegauge.plans.job_file import load_job
from tidegauge.queries import sql
from tidegauge.queries.feeds import (
    STANDARD_JOB,
    STANDARD_WINDOWS,
    prepare_new_run,
    to_recorded_source,
    standard_profile,
    size_state_for_source,
    prepare_topic_job,
    transaction_source,
)
from tidegauge.record_types import TRANSACTION
from tidegauge.settings import METRICS, STATS, Output
from tidegauge.sinks.versions import SnapshotSink
from tidegauge.sources.tables import read_table
from tidegauge.sources.topics import load_topic
from tidegauge.storage import new_folder
from tidegauge.streaming.quarantine import LandingZone, land_messages
from tidegauge.streaming.replay import replay
from tidegauge.streaming.runner import Flow, Runner


def profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the standard job: id counts and approximate distinct ids and quantities per window and country."""
    return flatten(
        run_job(spark, prepare_topic_job(spark, sf_dir, STANDARD_JOB)).read()
    )


def profile_job_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standard job's documents as dashboards read them, with their fields and all leaf field paths."""
    documents = (
        run_job(spark, prepare_topic_job(spark, sf_dir, STANDARD_JOB))
        .flows[METRICS]
        .sink.documents()
    )

    def get_leaf_paths(entry: Column) -> Column:
        path = F.concat(F.lit("/"), entry.key)
        inner_keys = F.json_object_keys(F.to_json(entry.value))
        return F.coalesce(
            F.transform(inner_keys, lambda key: F.concat(path, F.lit("/"), key)),
            F.array(path),
        )

    entries = F.map_entries(F.from_json("_document", "map<string, variant>"))
    return documents.select(
        F.col("_document").alias("document"),
        F.unix_millis("window.start").alias("start_millis"),
        F.unix_millis("window.end").alias("end_millis"),
        "country",
        "count",
        "countUniqueId",
        "countUniqueQty",
        F.array_sort(F.flatten(F.transform(entries, get_leaf_paths))).alias(
            "field_paths"
        ),
    )


def standard_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the standard job as a batch over a table of typed records instead of its topic, emitting all windows."""
    return flatten(
        run_batch(
            spark,
            prepare_new_run(
                spark, replace(STANDARD_JOB, source=transaction_source(sf_dir))
            ),
        ).read()
    )


def profile_job_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the standard job's id metrics, restarting from the checkpoint after every delivery.

    The job is restarted once more at the end, with no new input.
    """
    profile = standard_profile(
        "count(id) AS count", "approx_count_distinct(id) AS countUniqueId"
    )
    runner, _ = replay_job(
        spark,
        prepare_topic_job(spark, sf_dir, replace(STANDARD_JOB, profile=profile)),
        restart=True,
    )
    runner.run_available()
    return runner.read()


def profile_job_from_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ids per closed window, starting from the latest offsets after the first delivery to skip that backlog."""
    id_count_job = replace(
        STANDARD_JOB,
        profile=standard_profile("count(id) AS count"),
        output=Output("parquet"),
    )
    job = prepare_topic_job(spark, sf_dir, id_count_job, starting_offsets="latest")
    with replay(spark, job.source) as recording:
        if recording.waiting:
            recording.release()
        runner = open_job(spark, replace(job, source=recording.source))
        runner.run_available()
        while recording.waiting:
            recording.release()
        runner.run_available()
    return runner.read()


_AFTER_BACKLOG = f"""(
    SELECT * FROM {sql.MESSAGES}
    WHERE delivery_no > (SELECT min(delivery_no) FROM topic_messages WHERE topic = 'models'))"""
PROFILE_JOB_FROM_LATEST_SQL = f"""
SELECT window_start, window_end, country, count(id) AS count
FROM {sql.windowed(_AFTER_BACKLOG)} WHERE {sql.is_closed(_AFTER_BACKLOG)} GROUP BY ALL
"""


def live_job_rehearsal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a live run of the standard job: subscribe once and keep running as deliveries arrive.

    The recorded topic replaces the broker, and the job stops when the replay ends. `python -m tidegauge stream job1`
    runs the same settings indefinitely against the broker and index configured in a job file.
    """
    runner, _ = replay_job(
        spark,
        prepare_topic_job(
            spark, sf_dir, STANDARD_JOB, STANDARD_JOB.source.starting_offsets
        ),
    )
    return flatten(runner.read())


def profile_job_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max, mean and total amount per country and ten-minute window, appending to Parquet."""
    return run_job(
        spark, prepare_topic_job(spark, sf_dir, load_job("amount_metrics"))
    ).read()


PROFILE_JOB_AMOUNTS_SQL = f"""
SELECT window_start, window_end, country, count(id) AS id_count, min(amount::DOUBLE) AS min_amount,
       max(amount::DOUBLE) AS max_amount, avg(amount::DOUBLE) AS avg_amount, sum(amount::DOUBLE) AS sum_amount
FROM {sql.windowed(sql.MESSAGES, 10, 5)} WHERE {sql.is_closed(sql.MESSAGES, "1 minute")} GROUP BY ALL
"""


def profile_job_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the groups changed by each delivery, keeping the metrics table current while windows are still open."""
    upsert_job = replace(
        STANDARD_JOB,
        source=replace(STANDARD_JOB.source, envelope=["delivery_no"]),
        profile=standard_profile(
            "count(*) AS message_count",
            "count(id) AS id_count",
            "max(delivery_no) AS last_delivery",
        ),
        output=Output("parquet", "update"),
    )
    runner, _ = replay_job(spark, prepare_topic_job(spark, sf_dir, upsert_job))
    return runner.read()


PROFILE_JOB_UPSERT_SQL = f"""
SELECT window_start, window_end, country, count(*) AS message_count, count(id) AS id_count,
       max(delivery_no) AS last_delivery
FROM {sql.windowed_excluding_late(sql.MESSAGES)} GROUP BY ALL
"""


def profile_job_nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the basket topic into basket count, exact total and entry count per closed window and buyer country."""
    return run_job(
        spark, prepare_topic_job(spark, sf_dir, load_job("basket_metrics"))
    ).read()


_BASKETS = f"""(
    SELECT {sql.epoch_millis(sql.json_integer("document", "placedAt"))} AS time_field,
           document ->> '$.buyer.country' AS country, {sql.json_number("document", "total", "DECIMAL(12, 2)")} AS total,
           coalesce(json_array_length(document, '$.entries'), 0) AS entries
    FROM {sql.topic_documents("topic = 'baskets'")})"""
PROFILE_JOB_NESTED_SQL = f"""
SELECT window_start, window_end, country, count(*) AS basket_count, sum(total)::DECIMAL(22, 2) AS total_sum,
       sum(entries)::BIGINT AS entry_count
FROM {sql.windowed(_BASKETS)} WHERE {sql.is_closed(_BASKETS)} GROUP BY ALL
"""


def stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running counts by country and channel for the whole topic in the statistics sink."""
    return run_job(
        spark, prepare_topic_job(spark, sf_dir, load_job("pair_stats"))
    ).read()


STATS_JOB_SQL = (
    f"SELECT country, channel, count(*) AS pair_count FROM {sql.MESSAGES} GROUP BY ALL"
)


def profile_and_stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one job that writes to both the metrics and statistics sinks, and summarize each output per country."""
    job = replace(
        load_job("pair_stats"),
        profile=standard_profile("count(id) AS count"),
        output=STANDARD_JOB.output,
    )
    runner = run_job(spark, prepare_topic_job(spark, sf_dir, job))

    def summarize_output(
        output_name: str, count_alias: str, sum_alias: str
    ) -> DataFrame:
        output = runner.read(output_name)
        return output.groupBy("country").agg(
            F.count("*").alias(count_alias), F.sum(output.columns[-1]).alias(sum_alias)
        )

    metrics = summarize_output(METRICS, "metric_rows", "metric_ids")
    stats = summarize_output(STATS, "stats_pairs", "stats_messages")
    joined = null_safe_join(stats, metrics, ["country"], "left").fillna(0)
    return joined.select(
        "country", "metric_rows", "metric_ids", "stats_pairs", "stats_messages"
    )


PROFILE_AND_STATS_JOB_SQL = f"""
SELECT stats.country, coalesce(metric_rows, 0) AS metric_rows, coalesce(metric_ids, 0) AS metric_ids, stats_pairs,
       stats_messages
FROM (SELECT country, count(*) AS stats_pairs, sum(pair_count)::BIGINT AS stats_messages
      FROM ({STATS_JOB_SQL}) GROUP BY ALL) stats
LEFT JOIN (SELECT country, count(DISTINCT window_start) AS metric_rows, count(id) AS metric_ids
           FROM {sql.windowed(sql.MESSAGES)} WHERE {sql.is_closed(sql.MESSAGES)} GROUP BY ALL) metrics
       ON metrics.country IS NOT DISTINCT FROM stats.country
"""


def _land_topic(spark: SparkSession, sf_dir: str) -> LandingZone:
    messages = load_topic(
        spark, to_recorded_source(STANDARD_JOB.source, sf_dir), streaming=True
    )
    return land_messages(
        messages,
        TRANSACTION,
        "time_field",
        ["delivery_no", *OFFSET_COLUMNS],
        new_folder(spark, "landing"),
    )


def validate_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the topic's usable records, quarantine the other messages, and count both by delivery and status."""
    landing_zone = _land_topic(spark, sf_dir)
    return (
        landing_zone.read()
        .groupBy("delivery_no", "status", "quarantined")
        .agg(F.count("*").alias("message_count"))
    )


VALIDATE_MESSAGES_SQL = rf"""
SELECT delivery_no, status, status IN ('empty', 'malformed', 'no_time') AS quarantined, count(*) AS message_count
FROM (SELECT delivery_no,
             CASE WHEN msg_value IS NULL OR regexp_full_match(try(decode(msg_value)), '[ \t\r\n]*') THEN 'empty'
                  WHEN document IS NULL THEN 'malformed'
                  WHEN time_field IS NULL THEN 'no_time'
                  WHEN amount IS NULL AND json_type(document, '$.amount') != 'NULL'
                    OR quantity IS NULL AND json_type(document, '$.quantity') != 'NULL'
                    OR account_id IS NULL AND json_type(document, '$.accountId') != 'NULL' THEN 'mistyped'
                  ELSE 'ok' END AS status
      FROM {sql.MESSAGES})
GROUP BY ALL
"""


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landing zone's stored profile after replaying quarantined messages with other timestamp formats."""
    folder = new_folder(spark, "recovered_profile")
    landing_zone = _land_topic(spark, sf_dir)
    profile = RecoverableProfile(
        spark, folder, landing_zone, "time_field", STANDARD_WINDOWS, ["country"]
    )
    profile.catch_up()
    profile.replay(replace(TRANSACTION, time_form="any"))
    return profile.read()


_ISO_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
_RECOVERED = f"""(
    SELECT id, country, time_field IS NULL AS recovered,
           coalesce(time_field, make_timestamp(CASE WHEN micros BETWEEN 1 AND 99999999999999999 THEN micros END),
                    CASE WHEN regexp_full_match(written, '{_ISO_TIME}')
                         THEN make_timestamp(epoch_us(try_cast(written AS TIMESTAMPTZ))) END) AS time_field
    FROM (SELECT *, {sql.json_integer("document", "timeField")} AS micros, document ->> '$.timeField' AS written
          FROM {sql.MESSAGES}))"""
QUARANTINE_REPLAY_SQL = f"""
SELECT window_start, window_end, country, count(*) AS message_count, count(*) FILTER (recovered) AS recovered_count,
       count(DISTINCT id) AS unique_ids
FROM {sql.windowed(_RECOVERED)} GROUP BY ALL
"""


def source_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume all topics from their earliest offsets and report progress, lost offsets and volume per partition."""
    source = replace(to_recorded_source(STANDARD_JOB.source, sf_dir), topic=None)
    offset_summary = summarize_offsets(
        load_topic(spark, source, streaming=True), source.fail_on_data_loss
    )
    folder = new_folder(spark, "offsets")
    sink = SnapshotSink(spark, f"{folder}/report", offset_summary.schema)
    flow = Flow(
        offset_summary,
        sink,
        f"{folder}/checkpoint",
        "complete",
        size_state_for_source(spark, source),
    )
    Runner({"offsets": flow}).run_available()
    return sink.read()


SOURCE_OFFSETS_SQL = """
SELECT topic, partition_no, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS lost_offsets,
       count(*) - count(msg_value) AS null_payloads, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM topic_messages GROUP BY topic, partition_no
"""


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition, so the producer can be asked to resend them."""
    return find_offset_gaps(read_table(spark, sf_dir, "topic_messages"))


OFFSET_GAPS_SQL = """
SELECT topic, partition_no, msg_offset + 1 AS first_lost,
       lead(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - 1 AS last_lost,
       last_lost - first_lost + 1 AS lost_offsets
FROM topic_messages QUALIFY lost_offsets > 0
"""
