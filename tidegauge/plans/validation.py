"""Validate a job's settings against its record type, without reading data or touching any output."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import AtomicType, StructType

from tidegauge.functions.columns import empty_dataframe
from tidegauge.functions.windows import parse_duration_micros
from tidegauge.plans.errors import blame, require
from tidegauge.plans.metrics import uses_window_functions
from tidegauge.plans.profile import Result, has_window_watermark, plan_job
from tidegauge.settings import (
    CONSOLE,
    FILE_FORMATS,
    JSON_LINES,
    KAFKA,
    LAYOUTS,
    METRICS,
    RECORDED_TOPIC,
    SEARCH_INDEX,
    STATS,
    Job,
    Output,
    Source,
)
from tidegauge.sinks.versions import reject_reserved_names
from tidegauge.sources.tables import BROKER_RECORD
from tidegauge.sources.topics import envelope_columns


def validate_job(
    spark: SparkSession, job: Job, streaming: bool = True
) -> dict[str, Result]:
    """Validate a job for streaming or batch execution, raising `SettingError` for the first invalid setting.

    Returns the job's results planned over an empty DataFrame, so callers can inspect their columns and keys.
    """
    require(job.name, "name", "a job needs a name")
    require(
        job.profile or job.crosstab, "profile", "a job needs a profile or a crosstab"
    )
    require(
        job.profile or not job.output, "profile", "the output has no profile to write"
    )
    require(
        job.crosstab or not job.stats_output,
        "crosstab",
        "the stats output has no crosstab to write",
    )
    results = plan_job(empty_dataframe(spark, _input_schema(job.source)), job)
    if streaming:
        _validate_stream(job)
    if job.preview:
        return results
    require(
        job.stats_output or not job.crosstab,
        "stats_output",
        "the crosstab has nowhere to go",
    )
    require(results, "output", "the profile has nowhere to go")
    for name, setting, output in (
        (METRICS, "output", job.output),
        (STATS, "stats_output", job.stats_output),
    ):
        if name in results:
            _validate_destination(spark, results[name], output, setting)
            if streaming:
                _validate_mode(job, results[name], output, setting)
    if job.output and job.stats_output and job.output.path:
        require(
            job.output.path != job.stats_output.path,
            "stats_output.path",
            "each output needs a path of its own",
        )
    return results


def trigger_millis(trigger: int | str) -> int:
    """Return the trigger interval in milliseconds, given a number of milliseconds or an interval string."""
    if re.fullmatch(r"\s*[0-9]+\s*", str(trigger)):
        return int(trigger)
    with blame("trigger"):
        return parse_duration_micros(trigger) // 1000


def _input_schema(source: Source) -> StructType:
    require(source.format, "source.format", "a format is needed")
    if source.format in (KAFKA, RECORDED_TOPIC):
        require(source.topic, "source.topic", "a topic is needed")
    if source.format == KAFKA:
        require(
            source.options.get("kafka.bootstrap.servers"),
            "source.options",
            "kafka.bootstrap.servers is needed",
        )
    if source.format == RECORDED_TOPIC:
        require(
            source.starting_offsets in ("earliest", "latest"),
            "source.starting_offsets",
            "use earliest or latest",
        )
    if source.format in (RECORDED_TOPIC, JSON_LINES, *FILE_FORMATS):
        require(source.path, "source.path", "a path is needed")
    unknown_columns = set(source.envelope) - set(envelope_columns(source))
    require(
        not unknown_columns,
        "source.envelope",
        f"this source has no {', '.join(sorted(unknown_columns))}",
    )
    with blame("source.record_type"):
        envelope_fields = (
            BROKER_RECORD.only(*source.envelope).schema if source.envelope else ()
        )
        return StructType([*envelope_fields, *source.record_type.schema])


def _validate_stream(job: Job) -> None:
    trigger_millis(job.trigger)
    require(
        job.checkpoint_location or job.preview,
        "checkpoint_location",
        "a stream needs a checkpoint",
    )
    require(
        job.state.partitions is None or job.state.partitions > 0,
        "state.partitions",
        "must be positive",
    )
    require(
        isinstance(job.settings_version, int) and job.settings_version > 0,
        "settings_version",
        "must be positive",
    )
    if not (job.profile and (job.output or job.preview)):
        return
    for setting in ("aggregations", "select_fields"):
        require(
            not uses_window_functions(getattr(job.profile, setting)),
            setting,
            "a stream cannot compute an OVER clause",
        )


def _validate_destination(
    spark: SparkSession, result: Result, output: Output, setting: str
) -> None:
    require(
        _is_known_format(spark, output.format),
        f"{setting}.format",
        f"unknown format {output.format!r}",
    )
    if output.format == SEARCH_INDEX:
        target_match = re.fullmatch(r"[^/\s]+(/[^/\s]+)?", output.target or "")
        require(
            target_match, f"{setting}.target", "an index or an index/type is needed"
        )
    if output.format not in FILE_FORMATS:
        return
    require(output.path, f"{setting}.path", "a path is needed")
    schema = result.published().schema
    with blame("select_fields"):
        reject_reserved_names(schema)
    require(
        set(output.partition_by) < set(schema.names),
        f"{setting}.partition_by",
        "name some published columns",
    )
    if output.format == "csv":
        nested_columns = [
            column.name
            for column in schema
            if not isinstance(column.dataType, AtomicType)
        ]
        require(
            not nested_columns,
            f"{setting}.format",
            f"CSV cannot hold {', '.join(nested_columns)}",
        )


def _validate_mode(job: Job, result: Result, output: Output, setting: str) -> None:
    require(output.mode in LAYOUTS, f"{setting}.mode", f"unknown mode {output.mode!r}")
    layouts = LAYOUTS[output.mode]
    require(
        output.file_layout in layouts,
        f"{setting}.layout",
        f"{output.mode} mode takes {' or '.join(layouts)}",
    )
    if output.mode == "append":
        require(
            "window_start" in result.keys,
            f"{setting}.mode",
            "counts without a window are never final",
        )
        require(
            job.profile.watermark_duration,
            "watermark_duration",
            "append mode needs a watermark",
        )
        require(
            has_window_watermark(job.profile),
            "watermark_field",
            "append mode needs the watermark on the window field",
        )
    if output.format in FILE_FORMATS and output.file_layout == "table":
        missing_keys = [
            key
            for key in result.published_keys
            if key not in result.published().columns
        ]
        require(
            not missing_keys,
            "select_fields",
            f"a table needs its key columns, but lacks {', '.join(missing_keys)}",
        )
        require(
            not output.partition_by,
            f"{setting}.partition_by",
            "an upsert could move a row to another partition",
        )


def _is_known_format(spark: SparkSession, format_name: str | None) -> bool:
    if format_name in (*FILE_FORMATS, SEARCH_INDEX, CONSOLE, "memory", "noop"):
        return True
    # Spark cannot list its connectors, so try a read. Installed ones also fail, but on a missing path or options.
    try:
        spark.read.format(str(format_name)).load()
    except (PySparkException, Py4JJavaError) as error:
        return not re.search(r"Failed to find (the )?data source", str(error))
    return True
