"""Convert messages and loosely typed rows to typed records, and back. None of these queries needs a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from tidegauge.functions.event_time import (
    date_from_offset_text,
    parse_variant_timestamp,
    from_epoch,
)
from tidegauge.functions.json_objects import decode_payload, with_json_object
from tidegauge.operators.messages import decode_messages, encode_message
from tidegauge.operators.records import conform_to_schema, flatten
from tidegauge.queries import sql
from tidegauge.queries.feeds import read_transaction_messages, read_transactions
from tidegauge.record_types import TRANSACTION
from tidegauge.sources.tables import read_table
from tidegauge.sources.topics import PAYLOAD

_POSITION = ("partition_no", "msg_offset")


def decoded_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode transaction messages into typed records with their partition and offset. Unparseable values are null."""
    return decode_messages(
        read_transaction_messages(spark, sf_dir), PAYLOAD, TRANSACTION, keep=_POSITION
    )


DECODED_TRANSACTIONS_SQL = f"""
SELECT partition_no, msg_offset, id, time_field, amount, country, quantity, channel, account_id FROM {sql.MESSAGES}
"""


def flatten_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each basket's nested buyer fields into dimension columns and replace its entries with their count."""
    baskets = flatten(read_table(spark, sf_dir, "basket_records"))
    return baskets.withColumn("entry_count", F.array_size("entries")).drop("entries")


FLATTEN_RECORD_SQL = """
SELECT id, make_timestamp(epoch_us(placed_at)) AS placed_at, account_id, buyer.country AS buyer_country,
       buyer.loyal AS buyer_loyal, buyer.device.kind AS buyer_device_kind, buyer.device.build AS buyer_device_build,
       total, marks, len(entries)::INTEGER AS entry_count
FROM basket_records
"""


def conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast exported rows to the transaction schema and count the failed casts in each row."""
    record_type = TRANSACTION.only(
        "id", "time_field", "amount", "country", "quantity", "channel"
    )
    return conform_to_schema(
        read_table(spark, sf_dir, "txn_exports"),
        record_type,
        ["row_id"],
        failure_count="failed_fields",
    )


CONFORM_SCHEMA_SQL = rf"""
SELECT row_id, id::VARCHAR AS id, typed_time AS time_field, typed_amount AS amount, country, typed_quantity AS quantity,
       NULL::VARCHAR AS channel,
       (time_field IS NOT NULL AND typed_time IS NULL)::INTEGER + (amount IS NOT NULL AND typed_amount IS NULL)::INTEGER
       + (quantity IS NOT NULL AND typed_quantity IS NULL)::INTEGER AS failed_fields
FROM (SELECT *, {sql.epoch_millis("time_field")} AS typed_time,
             CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   AND isfinite(try_cast(amount AS FLOAT)) THEN try_cast(amount AS FLOAT) END AS typed_amount,
             CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *')
                  THEN try_cast(quantity AS BIGINT) END AS typed_quantity
      FROM txn_exports)
"""


def event_time_millis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert exported epoch milliseconds to timestamps and flag out-of-range values. The unit is never inferred."""
    event_time = from_epoch(F.col("time_field"))
    return read_table(spark, sf_dir, "txn_exports").select(
        "row_id",
        event_time.alias("event_time"),
        (F.isnotnull("time_field") & F.isnull(event_time)).alias("out_of_range"),
    )


EVENT_TIME_MILLIS_SQL = f"""
SELECT row_id, {sql.epoch_millis("time_field")} AS event_time,
       time_field IS NOT NULL AND event_time IS NULL AS out_of_range
FROM txn_exports
"""


def event_time_mixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each message's event time and report its detected format: seconds, millis, micros, ISO text or none."""
    time_key = TRANSACTION.json_key("time_field")
    variant_schema = StructType().add(time_key, VariantType())
    parsed = with_json_object(
        read_transaction_messages(spark, sf_dir),
        decode_payload(PAYLOAD),
        variant_schema,
    )
    return parsed.withColumn(
        "sent", parse_variant_timestamp(F.col("_object")[time_key])
    ).selectExpr(
        *_POSITION,
        "coalesce(sent.form, 'none') AS time_form",
        "sent.instant AS event_time",
    )


EVENT_TIME_MIXED_SQL = rf"""
SELECT partition_no, msg_offset,
       CASE WHEN n < 0 THEN 'none' WHEN n < 100000000000 THEN 'seconds' WHEN n < 100000000000000 THEN 'millis'
            WHEN n < 100000000000000000 THEN 'micros' WHEN written IS NOT NULL THEN 'text' ELSE 'none' END AS time_form,
       make_timestamp(CASE time_form WHEN 'seconds' THEN n * 1000000 WHEN 'millis' THEN n * 1000 WHEN 'micros' THEN n
                                     ELSE epoch_us(written) END) AS event_time
FROM (SELECT *, {sql.json_integer("document", "timeField")} AS n,
             CASE WHEN regexp_full_match(document ->> '$.timeField',
                           '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?(Z|[+-](0\d|1[0-8]):[0-5]\d)')
                  THEN try_cast(document ->> '$.timeField' AS TIMESTAMPTZ) END AS written
      FROM {sql.topic_documents("topic = 'models'")})
"""


def event_date_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each exported local timestamp string to a UTC date, or null if it does not match the format exactly."""
    exports = read_table(spark, sf_dir, "txn_exports")
    return exports.select(
        "row_id", date_from_offset_text(F.col("date_text")).alias("event_date")
    )


EVENT_DATE_TEXT_SQL = r"""
SELECT row_id,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]((0\d|1[0-7])[0-5]\d|1800)')
            THEN make_timestamp(epoch_us(try_strptime(date_text[:19], '%Y-%m-%dT%H:%M:%S'))
                                - (date_text[20] || '1')::BIGINT * 60000000
                                  * (date_text[21:22]::BIGINT * 60 + date_text[23:24]::BIGINT))::DATE
       END AS event_date
FROM txn_exports
"""


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each transaction to a JSON `document` for a topic or index, and include its round-tripped values."""
    message = encode_message(TRANSACTION.only("id", "time_field", "amount", "country"))
    documents = read_transactions(spark, sf_dir).select(message.alias("document"))
    return documents.withColumn(
        "sent", F.from_json("document", "map<string, string>")
    ).selectExpr(
        "document",
        "sent.id AS id",
        "bigint(sent.timeField) AS time_millis",
        "float(sent.amount) AS amount",
        "sent.country AS country",
        "size(sent) AS key_count",
    )
