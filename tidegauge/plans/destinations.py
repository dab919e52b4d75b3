"""Create sinks from `Output` settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegauge.plans.errors import require
from tidegauge.plans.metrics import uses_distinct
from tidegauge.plans.profile import Result
from tidegauge.settings import CONSOLE, FILE_FORMATS, METRICS, SEARCH_INDEX, Job, Output
from tidegauge.sinks.base import Sink
from tidegauge.sinks.connector import ConnectorSink
from tidegauge.sinks.console import ConsoleSink
from tidegauge.sinks.files import AppendFileSink, FileFormat
from tidegauge.sinks.keyed_table import UpsertTableSink
from tidegauge.sinks.search_index import (
    BulkFileSink,
    BufferedIndexSink,
    SearchIndexSink,
    document_id,
    index_is_reachable,
)
from tidegauge.sinks.versions import ChangeLogSink, SnapshotSink
from tidegauge.storage import session_folder


def resolve_output(job: Job, output_name: str, streaming: bool) -> Output:
    """Return the effective output settings for a batch or streaming run."""
    output = job.outputs[output_name]
    if not streaming:
        return replace(output, mode="complete", layout=None)
    if output.path and job.settings_version > 1:
        output = replace(output, path=job.versioned(output.path))
    if (
        requires_rollup(job, output_name)
        and output.format in FILE_FORMATS
        and output.file_layout == "files"
    ):
        # Spark's file sink only accepts a streaming DataFrame, but the rollup is computed per micro-batch.
        return replace(output, layout="log")
    return output


def requires_rollup(job: Job, output_name: str) -> bool:
    """Return whether streaming this output requires state per distinct value and a rollup before the sink."""
    return output_name == METRICS and uses_distinct(job.profile.aggregations)


def prepare_output_rows(result: Result, output: Output, job_name: str) -> DataFrame:
    """Return the result rows to write, with a document ID for search index outputs."""
    if output.format == SEARCH_INDEX:
        return result.published(document_id(job_name, result.keys))
    return result.published()


def create_sink(result: Result, output: Output, job_name: str) -> Sink:
    """Create the sink for a job's result without writing any data."""
    spark = result.rows.sparkSession
    schema = result.published().schema
    if output.format == SEARCH_INDEX:
        return _create_index_sink(spark, output, schema)
    if output.format in FILE_FORMATS:
        return _create_file_sink(spark, output, schema, result.published_keys)
    if output.format == CONSOLE:
        row_limit = (
            int(output.options["numRows"]) if "numRows" in output.options else None
        )
        sink_cls = ChangeLogSink if output.layout == "log" else SnapshotSink
        backing_sink = sink_cls(
            spark, output.path or session_folder(spark, "console"), schema
        )
        return ConsoleSink(job_name, backing_sink, result.published_keys, row_limit)
    return ConnectorSink(output.format, output.path, output.options)


def _create_file_sink(
    spark: SparkSession, output: Output, schema: StructType, keys: Sequence[str]
) -> Sink:
    file_format = FileFormat(output.format, output.options, output.partition_by)
    if output.file_layout == "table":
        return UpsertTableSink(spark, output.path, schema, keys, file_format)
    sink_cls = {
        "files": AppendFileSink,
        "snapshot": SnapshotSink,
        "log": ChangeLogSink,
    }[output.file_layout]
    return sink_cls(spark, output.path, schema, file_format)


def _create_index_sink(spark: SparkSession, output: Output, schema: StructType) -> Sink:
    if not output.path:
        reason = (
            f"no index is reachable for {output.target}, and no path is set for files"
        )
        require(index_is_reachable(spark, output.options), "output.path", reason)
        return SearchIndexSink(output.target, output.options)
    file_sink = BulkFileSink(spark, output.path, schema, output.target, output.mode)
    if not output.options.get("es.nodes"):
        return file_sink
    return BufferedIndexSink(
        spark, output.path, file_sink, output.target, output.options
    )
