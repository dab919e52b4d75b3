"""Conversion between JSON messages and typed records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F, types as T

from tidegauge.functions.columns import finite, quoted
from tidegauge.functions.event_time import date_from_offset_text
from tidegauge.functions.json_objects import (
    LOSSLESS_JSON_OPTIONS,
    decode_payload,
    with_json_object,
)
from tidegauge.functions.nested import map_scalars, map_types
from tidegauge.record_types import RecordType


def parse_messages(
    messages: DataFrame,
    payload_field: str,
    record_type: RecordType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each message into a row with the `keep` columns, the record's fields, and `_readable`/`_mistyped` flags.

    A payload is readable if it is a single UTF-8 JSON object; otherwise all fields are null. Keys are case-sensitive
    and unknown keys are ignored. A missing or mistyped field becomes null without affecting the others, except that a
    string field accepts any JSON value as text. Quoted numbers and fractions in integer fields count as mistyped.
    """
    schema = record_type.schema
    timestamp_codec = record_type.times

    def get_wire_type(data_type: T.DataType) -> T.DataType:
        match data_type:
            case T.TimestampType():
                return timestamp_codec.wire_type
            case T.DateType():
                return T.StringType()
            # Spark's decimal parser also accepts quoted numbers. A variant preserves both precision and JSON type.
            case T.DecimalType():
                return T.VariantType()
        return data_type

    def get_decoder(data_type: T.DataType) -> Callable[[Column], Column] | None:
        match data_type:
            case T.TimestampType():
                return timestamp_codec.read
            case T.DateType():
                return date_from_offset_text
            case T.DecimalType():
                return lambda value: F.when(
                    _is_number(value), value.try_cast(data_type)
                )
        return None

    wire_schema, fields = T.StructType(), []
    for field in schema:
        key = record_type.json_key(field.name)
        wire_schema.add(key, map_types(field.dataType, get_wire_type))
        fields.append(
            map_scalars(
                F.col(f"_object.{quoted(key)}"), field.dataType, get_decoder
            ).alias(field.name)
        )
    parsed_df = with_json_object(messages, decode_payload(payload_field), wire_schema)
    return parsed_df.select(
        *keep, *fields, F.isnotnull("_object").alias("_readable"), "_mistyped"
    )


def _is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def decode_messages(
    messages: DataFrame,
    payload_field: str,
    record_type: RecordType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse messages with `parse_messages` and drop the validation flags."""
    return parse_messages(messages, payload_field, record_type, keep).drop(
        "_readable", "_mistyped"
    )


def encode_message(record_type: RecordType) -> Column:
    """Serialize the record's columns to single-line JSON that `decode_messages` can parse.

    Nulls are written explicitly, timestamps are rounded down to the codec's precision, and NaN and infinite values
    become null.
    """

    def get_encoder(data_type: T.DataType) -> Callable[[Column], Column] | None:
        match data_type:
            case T.TimestampType():
                return record_type.times.write
            case T.DateType():
                return lambda date: F.concat(
                    date.cast("string"), F.lit("T00:00:00+0000")
                )
            case T.FloatType() | T.DoubleType():
                return finite
        return None

    fields = (
        map_scalars(F.col(quoted(field.name)), field.dataType, get_encoder).alias(
            record_type.json_key(field.name)
        )
        for field in record_type.schema
    )
    return F.to_json(F.struct(*fields), LOSSLESS_JSON_OPTIONS)
