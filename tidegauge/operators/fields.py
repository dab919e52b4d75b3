"""Field-level profiling: completeness, cardinality, most frequent values, spelling variants and schema drift.

Each operator profiles all of its fields in a single scan.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F, types as T

from tidegauge.functions.columns import finite
from tidegauge.functions.json_objects import (
    prefix_string_values,
    marked_type,
    decode_payload,
    with_json_object,
)
from tidegauge.functions.windows import DAILY_WINDOWS


def compute_completeness(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compute `row_count`, `null_count`, `blank_count` and `filled_share` per group and `field_name`.

    A string is blank if it is empty or only spaces. `filled_share` is the fraction that is neither null nor blank.
    """

    def build_field_counts(field: str) -> Column:
        is_string = isinstance(df.schema[field].dataType, T.StringType)
        return F.struct(
            F.lit(field).alias("field_name"),
            F.count_if(F.isnull(field)).alias("null_count"),
            (F.count_if(F.trim(field) == "") if is_string else F.expr("0L")).alias(
                "blank_count"
            ),
        )

    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(build_field_counts, fields)).alias("_fields"),
        )
        .select(*keys, "row_count", F.inline("_fields"))
        .select(
            *keys,
            "field_name",
            "row_count",
            "null_count",
            "blank_count",
            F.expr(
                "(row_count - null_count - blank_count) / row_count AS filled_share"
            ),
        )
    )


def count_value_frequencies(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Count the rows per group, field and value as `_rows`.

    Each value stays in its original column to preserve its type; the other fields are null.
    """
    return df.groupingSets([[*keys, field] for field in fields], *keys, *fields).agg(
        F.count("*").alias("_rows")
    )


def summarize_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute `null_count`, `value_count`, the exact `distinct_count` and min/max statistics per `field_name`.

    `top_count` is the row count of the most frequent value, which indicates skew. `min_measure` and `max_measure` use
    the length for strings, the epoch day for timestamps, and the value itself for finite numbers.
    """
    total_rows = F.expr(f"coalesce(sum(_rows), 0) div {len(fields)}")

    def build_field_summary(field: str) -> Column:
        non_null_frequency = F.when(F.isnotnull(field), F.col("_rows"))
        value_count = F.coalesce(F.sum(non_null_frequency), F.lit(0))
        measure = _measure(field, df.schema[field].dataType).cast("double")
        return F.struct(
            F.lit(field).alias("field_name"),
            (total_rows - value_count).alias("null_count"),
            value_count.alias("value_count"),
            F.count(field).alias("distinct_count"),
            F.coalesce(F.max(non_null_frequency), F.lit(0)).alias("top_count"),
            F.min(measure).alias("min_measure"),
            F.max(measure).alias("max_measure"),
        )

    summaries = count_value_frequencies(df, [], fields).agg(
        F.array(*map(build_field_summary, fields)).alias("_fields")
    )
    return summaries.select(F.inline("_fields"))


def get_most_frequent_values(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    listed: Sequence[str] = (),
) -> DataFrame:
    """Return the most frequent non-null value `top_f` and its count `top_f_rows` per group, for each field `f`.

    Ties resolve to the smallest value. For the categorical fields in `listed`, `f_values` holds the group's distinct
    values in ascending order.
    """
    aggregates = [
        F.sort_array(F.collect_list(field)).alias(f"{field}_values") for field in listed
    ]
    for field in fields:
        mode = F.min(
            F.when(
                F.isnotnull(field),
                F.struct(F.expr("-_rows AS rank"), F.col(field).alias("value")),
            )
        )
        aggregates.append(mode["value"].alias(f"top_{field}"))
        aggregates.append(
            F.coalesce(-mode["rank"], F.lit(0)).alias(f"top_{field}_rows")
        )
    return count_value_frequencies(df, keys, fields).groupBy(*keys).agg(*aggregates)


def find_spelling_variants(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find the spellings that share a `normal_form` within a string field, each with its `row_count`.

    Values are normalized to Unicode NFC, trimmed of spaces and uppercased. `is_main` flags the most frequent spelling
    of each normal form; ties resolve to the one that sorts first.
    """

    # Spark has no built-in Unicode normalization. This UDF runs once per distinct spelling, not once per row.
    @F.arrow_udf("string")
    def normalize(spellings: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFC", text).strip(" ").upper()
            for text in spellings.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    spelling_counts = (
        df.unpivot([], list(fields), "field_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("field_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .select(
            "field_name",
            "spelling",
            normalize(F.make_valid_utf8("spelling")).alias("normal_form"),
            "row_count",
        )
    )
    by_frequency = Window.partitionBy("field_name", "normal_form").orderBy(
        F.desc("row_count"), "spelling"
    )
    return (
        spelling_counts.withColumns(
            {
                "is_main": F.row_number().over(by_frequency) == 1,
                "_next": F.lead("spelling").over(by_frequency),
            }
        )
        .filter("NOT is_main OR _next IS NOT NULL")
        .drop("_next")
    )


def count_json_keys(
    messages: DataFrame, keys: Sequence[str], payload_field: str
) -> DataFrame:
    """Compute the `message_count` per group, top-level `key_name` and JSON `value_type`.

    Only payloads that are a single JSON object are counted. A duplicate key counts once, using its last value. Messages
    have few distinct schemas, so they are aggregated by schema before the keys are exploded.
    """
    string_map_type = T.MapType(T.StringType(), T.StringType())
    value_types = F.transform(F.map_values("_object"), marked_type)
    schema_counts = (
        with_json_object(
            messages,
            prefix_string_values(decode_payload(payload_field)),
            string_map_type,
        )
        .select(
            *keys, F.map_keys("_object").alias("_keys"), value_types.alias("_types")
        )
        .groupBy(*keys, "_keys", "_types")
        .agg(F.count("*").alias("_messages"))
    )
    return (
        schema_counts.withColumn(
            "_repeating",
            F.expr(
                "if(size(array_distinct(_keys)) < size(_keys), reverse(_keys), NULL)"
            ),
        )
        .selectExpr("*", "posexplode(_keys) AS (_position, key_name)")
        .filter(
            "_repeating IS NULL OR array_position(_repeating, key_name) = size(_repeating) - _position"
        )
        .groupBy(*keys, "key_name", F.expr("_types[_position] AS value_type"))
        .agg(F.sum("_messages").alias("message_count"))
    )


def _measure(field: str, data_type: T.DataType) -> Column:
    match data_type:
        case T.StringType():
            return F.length(field)
        case T.TimestampType():
            return DAILY_WINDOWS.last_number(field)
        case T.NumericType():
            return finite(F.col(field).cast("double"))
    return F.lit(None)
