"""File formats configured for lossless round trips, and the append-only file sink."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidegauge.functions.columns import empty_dataframe, quoted
from tidegauge.functions.json_objects import TIMESTAMP_OPTIONS, LOSSLESS_JSON_OPTIONS
from tidegauge.sinks.base import Sink
from tidegauge.storage import SharedPath

# CSV escapes quotes by doubling them, per RFC 4180, and preserves whitespace and line breaks in values.
_LOSSLESS_OPTIONS = {
    "json": LOSSLESS_JSON_OPTIONS,
    "csv": {
        **TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format, with options that override the lossless defaults."""

    name: str = "parquet"
    overrides: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    @property
    def options(self) -> dict[str, str]:
        """The options shared by the reader and the writer."""
        return {**_LOSSLESS_OPTIONS.get(self.name, {}), **self.overrides}

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        base: str | None = None,
    ) -> DataFrame:
        """Read `paths` with an explicit schema, using `base` as the base path for partition discovery."""
        if not paths:
            return empty_dataframe(spark, schema)
        reader = spark.read.format(self.name).schema(schema)
        if self.name == "csv":
            # Null is written as an empty field and '' as a pair of quotes. The reader distinguishes them only if
            # `nullValue` is a sentinel that never appears in the data.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        if base is not None:
            reader = reader.option("basePath", base)
        return (
            reader.options(**self.options)
            .load(list(paths))
            .select(*map(quoted, schema.names))
        )


PARQUET = FileFormat()


class AppendFileSink(Sink):
    """An append-only file sink. Spark's metadata log ensures that each batch is committed exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        writer = (
            writer.format(self._format.name)
            .options(**self._format.options)
            .option("path", self._path)
        )
        return writer.partitionBy(*self._format.partition_by)

    def read(self) -> DataFrame:
        metadata_paths = SharedPath(self._spark, self._path).glob("_spark_metadata")
        return self._format.read(
            self._spark, [self._path] if metadata_paths else [], self._schema
        )
