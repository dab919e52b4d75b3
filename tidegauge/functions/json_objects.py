"""Strict parsing of single JSON objects, and options for lossless JSON serialization."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# By default Spark omits null fields and writes timestamps in the session time zone, truncated to milliseconds.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
LOSSLESS_JSON_OPTIONS = {**TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Random suffixes prevent collisions with payload keys.
_CONTENT = f"content_{secrets.token_hex(4)}"
_MARKER = f"end_{secrets.token_hex(4)}"


def with_json_object(
    df: DataFrame, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `text` once per row and add the `_object` and `_mistyped` columns.

    `_object` is the parsed value, or null unless the text is exactly one JSON object. `_mistyped` flags rows where a
    field was set to null because of a type mismatch. A struct schema gets one extra field, which is always null.

    `from_json` ignores anything after the first value and reports malformed JSON the same way as a type mismatch.
    Wrapping the text in an array, with a marker object as the second element, distinguishes these cases in one parse:
    input that adds an element or closes the array displaces the marker. A malformed string can still look like a type
    mismatch, so the few rows flagged as corrupt are parsed again to check only their syntax.
    """
    parsed_object, marker = (F.get(f"_parsed.{_CONTENT}", index) for index in (0, 1))
    if isinstance(schema, StructType):
        schema = StructType([*schema]).add(_MARKER, StringType())
    wrapper_schema = (
        StructType().add(_CONTENT, ArrayType(schema)).add("fault", StringType())
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_CONTENT}":['), text, F.lit(f',{{"{_MARKER}":0}}]}}')
    )
    is_single_object = (F.size(f"_parsed.{_CONTENT}") == 2) & F.isnotnull(
        marker[_MARKER]
    )
    has_parse_error = F.isnotnull("_parsed.fault")
    is_well_formed = ~has_parse_error | F.isnull(
        F.from_json("_parsed.fault", "fault string", _STRICT_JSON_OPTIONS)["fault"]
    )
    result = F.struct(
        F.when(is_single_object & is_well_formed, parsed_object).alias("_object"),
        has_parse_error.alias("_mistyped"),
    )
    # The `inline` generator stops Catalyst from duplicating `from_json` in every downstream filter.
    parsed_df = df.withColumn(
        "_parsed", F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.select("*", F.inline(F.array(result))).drop("_parsed")


def decode_payload(payload: Column | str) -> Column:
    """Decode message bytes as a string, or return null if they are not valid UTF-8."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.try_validate_utf8(payload.cast("string"))


def prefix_string_values(text: Column) -> Column:
    """Prefix every string value of a JSON object with a space, leaving keys unchanged.

    When parsed as strings, `12` and `"12"` are identical. The prefix lets `marked_type` distinguish them. The pattern
    also matches at the end of a string that ends in a colon, where the extra space is harmless.
    """
    return F.regexp_replace(text, r':\s*+"', "$0 ")


def marked_type(value: Column) -> Column:
    """Infer the JSON type of a value that was parsed as a string after `prefix_string_values`."""
    first_char = F.ascii(value)
    return (
        F.when(F.isnull(value), "null")
        .when(first_char == ord(" "), "string")
        .when(first_char == ord("{"), "object")
        .when(first_char == ord("["), "array")
        .when(first_char.isin(ord("t"), ord("f")), "boolean")
        .otherwise("number")
    )
