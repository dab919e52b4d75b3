"""Event-time parsing for the timestamp formats that producers send.

Every function returns null for invalid input, so a bad timestamp never fails a job or defaults to the current time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, VariantType

from tidegauge.functions.columns import floor_div
from tidegauge.functions.windows import DAILY_WINDOWS

_EPOCH_UNIT_MICROS = {"seconds": 1_000_000, "millis": 1_000, "micros": 1}

# 9999-01-01 UTC. One year below the maximum timestamp, to leave room for window end times.
_EPOCH_LIMIT_MICROS = 253_370_764_800_000_000
# An unknown epoch unit is inferred as the coarsest one that keeps the timestamp below this limit (in the year 5138).
_UNIT_INFERENCE_LIMIT_MICROS = 10**17

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_OFFSET_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"[+-]\d{4}\z"
_ISO_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def from_epoch(epoch: Column, unit: str = "millis") -> Column:
    """Convert an epoch value in `unit` to a timestamp, or null if it is outside the years 1970 to 9998."""
    unit_micros = _EPOCH_UNIT_MICROS[unit]
    return F.timestamp_micros(
        F.when(epoch.between(0, _EPOCH_LIMIT_MICROS // unit_micros - 1), epoch)
        * unit_micros
    )


def parse_variant_timestamp(value: Column) -> Column:
    """Parse a JSON variant into a struct of its format (`form`) and timestamp (`instant`), or null if invalid.

    The format is `text` for ISO 8601 strings. For integers it is the epoch unit inferred from the magnitude.
    """
    epoch = value.try_cast("bigint")
    iso_timestamp = from_iso_text(value.try_cast("string"))

    def build_result(time_format: str, timestamp: Column) -> Column:
        return F.struct(F.lit(time_format).alias("form"), timestamp.alias("instant"))

    epoch_candidates = (
        F.when(
            epoch.between(0, _UNIT_INFERENCE_LIMIT_MICROS // unit_micros - 1),
            build_result(unit, F.timestamp_micros(epoch * unit_micros)),
        )
        for unit, unit_micros in _EPOCH_UNIT_MICROS.items()
    )
    is_integer = F.schema_of_variant(value) == "BIGINT"
    return F.when(is_integer, F.coalesce(*epoch_candidates)).when(
        F.isnotnull(iso_timestamp), build_result("text", iso_timestamp)
    )


def from_iso_text(text: Column) -> Column:
    """Parse an ISO 8601 timestamp such as `2024-03-20T09:15:00.25Z` or `2024-03-20T09:15:00+02:00`."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def date_from_offset_text(text: Column) -> Column:
    """Return the UTC date of a timestamp string such as `2024-03-20T09:15:00+0530`."""
    return utc_date(
        F.when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(DAILY_WINDOWS.last_number(timestamp).cast("int"))


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` in UTC to a timestamp, regardless of the session time zone."""
    since_epoch = timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


@dataclass(frozen=True)
class TimestampCodec:
    """A timestamp encoding for JSON messages: the wire type and the functions to decode and encode it."""

    wire_type: DataType
    read: Callable[[Column], Column]
    write: Callable[[Column], Column] = lambda timestamp: timestamp


def _make_epoch_codec(unit: str) -> TimestampCodec:
    return TimestampCodec(
        LongType(),
        lambda epoch: from_epoch(epoch, unit),
        lambda timestamp: floor_div(F.unix_micros(timestamp), _EPOCH_UNIT_MICROS[unit]),
    )


TIMESTAMP_CODECS = {
    "seconds": _make_epoch_codec("seconds"),
    "millis": _make_epoch_codec("millis"),
    "micros": _make_epoch_codec("micros"),
    "signed_millis": TimestampCodec(LongType(), F.timestamp_millis, F.unix_millis),
    "text": TimestampCodec(StringType(), from_iso_text),
    "any": TimestampCodec(
        VariantType(), lambda value: parse_variant_timestamp(value)["instant"]
    ),
}
