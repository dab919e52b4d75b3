"""Generic sink for any other Spark data source format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidegauge.sinks.base import BatchSink


class ConnectorSink(BatchSink):
    """Passes the format and its options through to Spark. Whether writes are idempotent depends on the format."""

    def __init__(self, sink_format: str, path: str | None, options: Mapping[str, str]):
        self._format = sink_format
        self._options = {**options, "path": path} if path else dict(options)

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format(self._format).options(**self._options)

    def write(self, rows: DataFrame, version: int) -> None:
        rows.write.format(self._format).options(**self._options).mode("append").save()
