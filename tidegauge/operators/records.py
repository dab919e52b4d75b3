"""Flatten nested records and conform them to a declared schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F, types as T

from tidegauge.functions.columns import finite, quoted
from tidegauge.functions.event_time import (
    TimestampCodec,
    date_from_offset_text,
    from_iso_text,
    from_utc_ntz,
)
from tidegauge.record_types import RecordType

# Stricter than Spark's casts, which also accept non-space padding, type suffixes such as `1f`, and hexadecimal floats.
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)? *\z"


def flatten(records: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into top-level columns named by their path. Arrays and maps are left unchanged."""

    def iter_leaf_exprs(
        schema: T.StructType, parent_path: tuple[str, ...]
    ) -> Iterator[str]:
        for field in schema:
            field_path = (*parent_path, field.name)
            if isinstance(field.dataType, T.StructType):
                yield from iter_leaf_exprs(field.dataType, field_path)
            else:
                yield f"{'.'.join(map(quoted, field_path))} AS {quoted(separator.join(field_path))}"

    return records.selectExpr(*iter_leaf_exprs(records.schema, ()))


def conform_to_schema(
    df: DataFrame,
    record_type: RecordType,
    keep: Sequence[str] = (),
    failure_count: str | None = None,
) -> DataFrame:
    """Cast columns to the record type's schema, matching by name regardless of case and position.

    Undeclared columns are dropped unless listed in `keep`, and missing columns are null. A value that cannot be cast
    becomes null instead of failing the job; `failure_count` names a column that counts these failures per row.
    """
    source_fields = {
        source_field.name.lower(): source_field for source_field in df.schema
    }
    output_cols, cast_failures = [], []
    for field in record_type.schema:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            output_cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw_value = F.col(quoted(source_field.name))
        if source_field.dataType == field.dataType:
            output_cols.append(raw_value.alias(field.name))
            continue
        value = _cast_value(
            raw_value, source_field.dataType, field.dataType, record_type.times
        )
        output_cols.append(value.alias(field.name))
        cast_failures.append((F.isnull(value) & F.isnotnull(raw_value)).cast("int"))
    if failure_count is not None:
        output_cols.append(sum(cast_failures, F.lit(0)).alias(failure_count))
    return df.select(*keep, *output_cols)


def _cast_value(
    value: Column,
    source_type: T.DataType,
    target_type: T.DataType,
    codec: TimestampCodec,
) -> Column:
    match source_type, target_type:
        case T.IntegralType(), T.TimestampType():
            return codec.read(value.cast(codec.wire_type))
        case T.TimestampNTZType(), T.TimestampType():
            return from_utc_ntz(value)
        case T.StringType(), T.TimestampType():
            return from_iso_text(value)
        case T.StringType(), T.DateType():
            return date_from_offset_text(value)
        case T.StringType(), T.IntegralType():
            return F.when(value.rlike(_INTEGER_PATTERN), value).try_cast(target_type)
        case T.StringType(), T.DecimalType():
            return F.when(value.rlike(_DECIMAL_PATTERN), value).try_cast(target_type)
        case T.StringType(), T.FloatType() | T.DoubleType():
            return finite(
                F.when(value.rlike(_DECIMAL_PATTERN), value).try_cast(target_type)
            )
    return value.try_cast(target_type)
