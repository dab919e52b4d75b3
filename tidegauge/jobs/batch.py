"""Batch execution of a job over its entire source, using the same settings as the streaming job."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators.profile import get_latest_rows
from tidegauge.plans.destinations import (
    resolve_output,
    create_sink,
    prepare_output_rows,
)
from tidegauge.plans.profile import needs_key_count_pass, prune_source_fields, plan_job
from tidegauge.plans.validation import validate_job
from tidegauge.session import session_settings
from tidegauge.settings import METRICS, PREVIEW_ROWS, Job
from tidegauge.sinks.base import Sink
from tidegauge.sources.reader import read_records
from tidegauge.storage import materialize, scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """What a batch run did. `records_dropped` are those without an event time, which no window holds."""

    records_read: int
    records_dropped: int
    sinks: Mapping[str, Sink]

    def read(self, name: str = METRICS) -> DataFrame:
        """Read the `metrics` or `stats` output from its sink."""
        return self.sinks[name].read()


@dataclass(frozen=True)
class PreviewResult:
    """The latest rows of each job result, computed over the full input."""

    results: Mapping[str, DataFrame]

    def read(self, name: str = METRICS) -> DataFrame:
        """Return the preview rows for `metrics` or `stats`."""
        return self.results[name]


def run_batch(spark: SparkSession, job: Job) -> BackfillResult | PreviewResult:
    """Compute all of a job's windows, including late records, and overwrite its outputs.

    If `job.preview` is set, nothing is written to the outputs.
    """
    validate_job(spark, job, streaming=False)
    events = read_records(spark, prune_source_fields(job))
    if job.preview:
        return _run_preview(events, job)
    count_exprs = F.count("*").alias("read"), F.count(
        job.profile.window_field if job.profile else "*"
    ).alias("timed")
    if not job.source.holds_messages:
        return _run_backfill(events, job, *events.agg(*count_exprs).first())
    # Parse and count messages once, staging them as Parquet so that each output reads only the columns it needs.
    with scratch_folder(spark, "decoded_records") as staging_dir:
        observation = Observation()
        events.observe(observation, *count_exprs).write.parquet(
            f"{staging_dir}/records"
        )
        return _run_backfill(
            spark.read.schema(events.schema).parquet(f"{staging_dir}/records"),
            job,
            **observation.get,
        )


def _run_preview(events: DataFrame, job: Job) -> PreviewResult:
    if job.source.holds_messages and job.profile and needs_key_count_pass(job.profile):
        events = materialize(events, "decoded_records")
    return PreviewResult(
        {
            name: replace(
                result, rows=get_latest_rows(result.rows, result.keys, PREVIEW_ROWS)
            ).published()
            for name, result in plan_job(events, job).items()
        }
    )


def _run_backfill(events: DataFrame, job: Job, read: int, timed: int) -> BackfillResult:
    destinations = {}
    for name, result in plan_job(events, job).items():
        output = resolve_output(job, name, streaming=False)
        destinations[name] = prepare_output_rows(result, output, job.name), create_sink(
            result, output, job.name
        )
    with session_settings(events.sparkSession, job.spark_settings):
        for df, sink in destinations.values():
            sink.write(df, sink.next_version())
    log.info(
        "Job %s read %d records and dropped %d without an event time",
        job.name,
        read,
        read - timed,
    )
    return BackfillResult(
        read, read - timed, {name: sink for name, (_, sink) in destinations.items()}
    )
