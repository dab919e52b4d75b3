"""Read typed records from any `Source`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructType

from tidegauge.functions.columns import quoted
from tidegauge.operators.messages import decode_messages
from tidegauge.operators.records import conform_to_schema
from tidegauge.plans.errors import require
from tidegauge.settings import JSON_LINES, KAFKA, RECORDED_TOPIC, Source
from tidegauge.sources.files import infer_file_schema, load_files, load_lines
from tidegauge.sources.topics import PAYLOAD, load_topic, filter_topics


def read_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read the current contents of the source as a batch DataFrame."""
    return _load(spark, source, streaming=False)


def stream_records(
    spark: SparkSession, source: Source, checkpoint: str | None = None
) -> DataFrame:
    """Read the source as a streaming DataFrame. A recorded topic saves its starting position in `checkpoint`."""
    return _load(spark, source, streaming=True, checkpoint=checkpoint)


def _load(
    spark: SparkSession, source: Source, streaming: bool, checkpoint: str | None = None
) -> DataFrame:
    if source.format in (KAFKA, RECORDED_TOPIC):
        messages_df = load_topic(spark, source, streaming, checkpoint)
        return decode_messages(
            messages_df, PAYLOAD, source.record_type, keep=source.envelope
        )
    if source.format == JSON_LINES:
        return decode_messages(
            load_lines(spark, source.path, source.options, streaming),
            "value",
            source.record_type,
        )
    if source.payload is not None:
        return decode_messages(
            _load_archived_messages(spark, source, streaming),
            quoted(source.payload),
            source.record_type,
        )
    if source.path is not None:
        return load_files(
            spark,
            source.format,
            source.path,
            source.record_type.schema,
            source.options,
            streaming,
        )
    df = _load_from_connector(spark, source, streaming)
    matching_columns = {*map(str.lower, df.columns)} & {
        *map(str.lower, source.record_type.fields)
    }
    require(
        matching_columns,
        "source.payload",
        "the source has none of the record's fields; name the column of its messages",
    )
    return conform_to_schema(df, source.record_type)


def _load_from_connector(
    spark: SparkSession, source: Source, streaming: bool
) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    return reader.format(source.format).options(**source.options).load()


def _load_archived_messages(
    spark: SparkSession, source: Source, streaming: bool
) -> DataFrame:
    """Load a source that specifies a payload column. Assume a string payload if its directory has no files yet."""
    if source.path is None:
        df = _load_from_connector(spark, source, streaming)
    else:
        default_schema = (
            StructType().add(source.payload, StringType()).add("topic", StringType())
        )
        schema = (
            infer_file_schema(spark, source.format, source.path, source.options)
            or default_schema
        )
        df = load_files(
            spark, source.format, source.path, schema, source.options, streaming
        )
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    has_payload_column = isinstance(
        column_types.get(source.payload.lower()), (StringType, BinaryType)
    )
    require(
        has_payload_column,
        "source.payload",
        f"the source has no column {source.payload} of text or bytes",
    )
    require(
        source.topic is None or "topic" in column_types,
        "source.topic",
        "the source has no column topic",
    )
    return filter_topics(df, source.topic)
