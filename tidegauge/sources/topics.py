"""Read broker records from a live or recorded Kafka topic, using the same column names for both."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.settings import KAFKA, RECORDED_TOPIC, Source
from tidegauge.sources.files import load_files
from tidegauge.sources.tables import BROKER_RECORD
from tidegauge.storage import SharedPath

PAYLOAD = "msg_value"
CONNECTOR = "kafka"

_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": PAYLOAD,
    "topic": "topic",
    "partition": "partition_no",
    "offset": "msg_offset",
    "timestamp": "broker_time",
    "timestampType": "timestamp_type",
}


def envelope_columns(source: Source) -> list[str]:
    """Return the source's broker columns. Only recorded topics track which fetch delivered each message."""
    return {
        KAFKA: list(_KAFKA_COLUMNS.values()),
        RECORDED_TOPIC: list(BROKER_RECORD.fields),
    }.get(source.format, [])


def kafka_options(source: Source, streaming: bool = True) -> dict[str, str]:
    """Build the Kafka connector options. Batch reads cannot wait for new messages, so `latest` becomes `earliest`."""
    return {
        "subscribe": source.topic,
        "startingOffsets": (
            source.starting_offsets
            if streaming or source.starting_offsets != "latest"
            else "earliest"
        ),
        "failOnDataLoss": str(source.fail_on_data_loss).lower(),
        **source.options,
    }


def from_kafka(df: DataFrame) -> DataFrame:
    """Select the Kafka connector's columns and rename them to match the broker record schema."""
    return df.select(
        *(
            F.col(kafka_name).alias(alias)
            for kafka_name, alias in _KAFKA_COLUMNS.items()
        )
    )


def filter_topics(df: DataFrame, topics: str | None) -> DataFrame:
    """Filter records to a comma-separated list of topics. Return all records if `topics` is None."""
    if topics is None:
        return df
    return df.filter(F.col("topic").isin([name.strip() for name in topics.split(",")]))


def load_topic(
    spark: SparkSession, source: Source, streaming: bool, checkpoint: str | None = None
) -> DataFrame:
    """Load broker records for the source's comma-separated topics. A recorded source may omit them to read all."""
    if source.format == KAFKA:
        reader = spark.readStream if streaming else spark.read
        return from_kafka(
            reader.format(CONNECTOR).options(**kafka_options(source, streaming)).load()
        )
    df = load_files(
        spark, "parquet", source.path, BROKER_RECORD.schema, source.options, streaming
    )
    df = filter_topics(df, source.topic)
    if streaming and source.starting_offsets == "latest":
        backlog_end = _get_last_backlog_delivery(spark, source, checkpoint)
        if backlog_end is not None:
            df = df.filter(F.col("delivery_no") > backlog_end)
    return df


def _get_last_backlog_delivery(
    spark: SparkSession, source: Source, checkpoint: str | None
) -> int | None:
    """Return the highest `delivery_no` as of the job's first start. It is saved in the checkpoint for restarts."""
    position_file = (
        SharedPath(spark, f"{checkpoint}/starting_position.json")
        if checkpoint
        else None
    )
    if position_file and position_file.is_file():
        return json.loads(position_file.read_text())["after_delivery"]
    last_delivery = (
        load_topic(spark, source, streaming=False).agg(F.max("delivery_no")).first()[0]
    )
    if position_file:
        position_file.write_text(json.dumps({"after_delivery": last_delivery}))
    return last_delivery
