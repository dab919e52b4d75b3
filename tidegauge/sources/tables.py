"""Recorded feeds used by the built-in queries, each stored as a Parquet file or directory under a common base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.record_types import BASKET, RECEIVED_TRANSACTION, RecordType

BROKER_RECORD = RecordType(
    {
        "msg_key": "binary",
        "msg_value": "binary",
        "topic": "string",
        "partition_no": "int",
        "msg_offset": "bigint",
        "broker_time": "timestamp",
        "timestamp_type": "int",
        "delivery_no": "int",
    }
)

# Feeds with a fixed schema. Declaring it avoids a Spark job for schema inference.
_TABLE_RECORD_TYPES = {
    "topic_messages": BROKER_RECORD,
    "txn_records": RECEIVED_TRANSACTION,
    "basket_records": BASKET,
}


def table_path(base_path: str, name: str) -> str:
    """Return the path of table `name` under `base_path`."""
    return f"{str(base_path).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read table `name` from `base_path`."""
    reader = (
        spark.read.schema(_TABLE_RECORD_TYPES[name].schema)
        if name in _TABLE_RECORD_TYPES
        else spark.read
    )
    return reader.parquet(table_path(base_path, name))
