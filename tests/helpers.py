"""Helpers for building small test inputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge import Job, Output, Profile, Source, State
from tidegauge.record_types import TRANSACTION
from tidegauge.sinks.base import BatchSink

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(hours: float) -> datetime:
    """Return the timestamp that is the given number of hours after `BASE_TIME`."""
    return BASE_TIME + timedelta(hours=hours)


def frame(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


class FailAfterWriteSink(BatchSink):
    """Sink wrapper that fails after writing a given version but before the stream commits, forcing a batch replay."""

    def __init__(self, sink, version):
        self.sink, self.version = sink, version

    def write(self, df, version):
        self.sink.write(df, version)
        if version == self.version:
            raise OSError("lost the machine")


class FileStreamHarness:
    """Manages a streaming source directory of JSON Lines files and builds jobs that read from it."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.files = folder / "inbox"
        self.files.mkdir()

    def deliver(self, *events: float | dict) -> None:
        """Write the events to a new input file. Each is an event time in hours, or a dict with that time as `hours`."""
        lines = []
        for event in events:
            fields = dict(event) if isinstance(event, dict) else {"hours": event}
            if "hours" in fields:
                fields["timeField"] = int(at(fields.pop("hours")).timestamp() * 1000)
            lines.append(json.dumps(fields))
        staging_path = self.folder / "draft"
        staging_path.write_text("\n".join(lines))
        staging_path.rename(self.files / f"{len(list(self.files.iterdir()))}.jsonl")

    def job(
        self, *aggregations: str, by: Sequence[str] = (), **overrides: object
    ) -> Job:
        """Build a job with 12-hour windows, a 4-hour slide and a 30-minute watermark. Appends row counts by default."""
        profile = Profile(
            "time_field",
            "12 hours",
            "4 hours",
            group_by_fields=by,
            aggregations=aggregations or ["count(*) AS n"],
            watermark_duration="30 minutes",
        )
        defaults = {
            "profile": profile,
            "output": Output("parquet"),
            "state": State(partitions=2),
        }
        source = Source("jsonl", TRANSACTION, str(self.files))
        return Job("inbox", source, **{**defaults, **overrides}).under(
            str(self.folder / "job")
        )
