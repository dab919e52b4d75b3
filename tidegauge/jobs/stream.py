"""Run a job with Structured Streaming."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import empty_dataframe
from tidegauge.operators.offsets import summarize_offsets
from tidegauge.plans.destinations import (
    resolve_output,
    requires_rollup,
    create_sink,
    prepare_output_rows,
)
from tidegauge.plans.distinct import RollupSink, plan_value_stream
from tidegauge.plans.handover import get_checkpoint, get_handover_cutoff, state_settings
from tidegauge.plans.profile import (
    Result,
    to_event_timestamp,
    prune_source_fields,
    plan_result,
    profile_windows,
)
from tidegauge.plans.validation import trigger_millis, validate_job
from tidegauge.settings import CONSOLE, PREVIEW_ROWS, RECORDED_TOPIC, Job, Output
from tidegauge.sinks.base import Sink
from tidegauge.sinks.connector import ConnectorSink
from tidegauge.sources.reader import stream_records
from tidegauge.sources.topics import load_topic
from tidegauge.storage import session_folder
from tidegauge.streaming.replay import replay
from tidegauge.streaming.runner import Flow, ProgressByFlow, Runner


def open_job(spark: SparkSession, job: Job, events: DataFrame | None = None) -> Runner:
    """Validate a job and build its `metrics` and `stats` flows without starting them.

    If provided, the streaming DataFrame `events` overrides the job's source.
    """
    result_names = validate_job(spark, job)
    if job.preview:
        console_output = Output(
            CONSOLE, "update", options={"numRows": str(PREVIEW_ROWS)}
        )
        job = replace(
            job,
            output=console_output,
            stats_output=console_output,
            checkpoint_location=session_folder(spark, "preview"),
        )
    flows = {
        name: _build_result_flow(spark, job, name, events) for name in result_names
    }
    if job.source.format == RECORDED_TOPIC and job.source.fail_on_data_loss:
        # The Kafka connector detects missing offsets itself; a recorded topic needs a separate flow to check them.
        records = load_topic(
            spark, job.source, streaming=True, checkpoint=job.checkpoint_location
        )
        offsets_df = summarize_offsets(records, fail_on_data_loss=True)
        flows["offsets"] = _build_flow(
            job, "offsets", offsets_df, ConnectorSink("noop", None, {}), "update"
        )
    return Runner(flows)


def run_job(spark: SparkSession, job: Job) -> Runner:
    """Process the data that arrived since the job's last run, then stop. Return the runner for reading its outputs."""
    runner = open_job(spark, job)
    runner.run_available()
    return runner


def replay_job(
    spark: SparkSession, job: Job, restart: bool = False
) -> tuple[Runner, dict[int, ProgressByFlow]]:
    """Replay a recording through a job, one delivery at a time. Return the runner and the progress per delivery.

    If `restart` is set, the job is stopped after each delivery and resumed from its checkpoint for the next.
    """
    validate_job(spark, job)
    with replay(spark, prune_source_fields(job)) as recording:
        runner = open_job(spark, replace(job, source=recording.source, trigger=0))
        return runner, recording.play(runner, restart)


def _build_result_flow(
    spark: SparkSession, job: Job, name: str, events: DataFrame | None
) -> Flow:
    """Build the flow for one result, decoding only the fields that it needs."""
    cutoff_millis = get_handover_cutoff(spark, job, name)
    if events is None:
        events = stream_records(
            spark, prune_source_fields(job, name), job.checkpoint_location
        )
    if cutoff_millis:
        lower_bound = F.timestamp_micros(
            F.lit(cutoff_millis * 1000 - profile_windows(job.profile).duration)
        )
        events = events.filter(
            to_event_timestamp(events, job.profile.window_field, "window_field")
            > lower_bound
        )

    output = resolve_output(job, name, streaming=True)

    def prepare_output(result: Result) -> DataFrame:
        if cutoff_millis:
            result = replace(
                result,
                rows=result.rows.filter(
                    F.unix_micros("window_end") > cutoff_millis * 1000
                ),
            )
        return prepare_output_rows(result, output, job.name)

    if requires_rollup(job, name):
        sink = create_sink(
            plan_result(empty_dataframe(spark, events.schema), job, name),
            output,
            job.name,
        )
        value_stream = plan_value_stream(events, job.profile)
        values_path = (
            f"{get_checkpoint(spark, job, name).path}/values"
            if output.mode == "update"
            else None
        )
        df = value_stream.rows
        sink = RollupSink(value_stream, prepare_output, sink, values_path)
        # Store state on disk: it has one entry per distinct value, so it grows with data volume.
        job = replace(job, state=replace(job.state, on_disk=True))
    else:
        result = plan_result(events, job, name)
        df = prepare_output(result)
        sink = create_sink(result, output, job.name)
    return replace(
        _build_flow(job, name, df, sink, output.mode),
        state_settings=state_settings(job, name),
    )


def _build_flow(
    job: Job, name: str, df: DataFrame, sink: Sink, output_mode: str
) -> Flow:
    checkpoint_path = get_checkpoint(df.sparkSession, job, name).path
    return Flow(
        df,
        sink,
        checkpoint_path,
        output_mode,
        job.state,
        trigger_millis(job.trigger),
        job.spark_settings,
    )
