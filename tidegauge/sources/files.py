"""Batch and streaming file readers that always use an explicit schema."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions.columns import quoted
from tidegauge.operators.messages import parse_messages
from tidegauge.record_types import RecordType
from tidegauge.storage import SharedPath


def load_files(
    spark: SparkSession,
    file_format: str,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str],
    streaming: bool,
) -> DataFrame:
    """Load a file, directory or glob as a batch DataFrame, or as a stream that reads each file once."""
    if streaming and SharedPath(spark, path).is_file():
        # The streaming file source accepts only directories and globs, so use a glob that matches just this file.
        directory, filename = posixpath.split(path)
        path = posixpath.join(directory, "{" + _escape_glob(filename) + "}")
    reader = spark.readStream if streaming else spark.read
    return reader.format(file_format).schema(schema).options(**options).load(path)


def infer_file_schema(
    spark: SparkSession, file_format: str, path: str, options: Mapping[str, str]
) -> StructType | None:
    """Infer the schema from the first file under `path`, plus partition columns. Return None if there are no files."""
    listing_df = load_files(
        spark, file_format, path, "_unused string", options, streaming=False
    )
    if not (files := listing_df.inputFiles()):
        return None
    file_schema = (
        spark.read.format(file_format)
        .options(**options)
        .load(_escape_glob(unquote(min(files))))
        .schema
    )
    return StructType(
        [
            *file_schema,
            *(
                field
                for field in listing_df.schema[1:]
                if field.name not in file_schema.names
            ),
        ]
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


def load_lines(
    spark: SparkSession, path: str, options: Mapping[str, str], streaming: bool
) -> DataFrame:
    """Load text lines as `value`, plus any partition columns. Skip lines that are empty or only spaces and tabs."""
    return load_files(spark, "text", path, "value string", options, streaming).filter(
        F.col("value").rlike(r"[^ \t]")
    )


def read_json_lines(
    spark: SparkSession,
    path: str,
    record_type: RecordType,
    partition_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each non-blank JSON line into a row of partition columns, a `readable` flag and the record's fields.

    `partition_types` maps each Hive-style (`name=value`) partition column to its data type.
    """
    partition_types = partition_types or {}
    df = load_lines(spark, path, {}, streaming=False)
    df = df.withColumns(
        {
            name: (F.col(name) if name in df.columns else F.lit(None)).cast(data_type)
            for name, data_type in partition_types.items()
        }
    )
    parsed_df = parse_messages(df, "value", record_type, keep=list(partition_types))
    return parsed_df.select(
        *partition_types,
        F.col("_readable").alias("readable"),
        *map(quoted, record_type.fields),
    )
