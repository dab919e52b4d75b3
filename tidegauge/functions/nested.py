"""Recursive transformations of scalars nested in structs, arrays and maps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

# Returns the converter for a scalar type, or None if no conversion is needed.
ConverterFactory = Callable[[DataType], Callable[[Column], Column] | None]


def map_types(
    data_type: DataType, convert_type: Callable[[DataType], DataType]
) -> DataType:
    """Recursively apply `convert_type` to every scalar type in `data_type`, except map keys."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, map_types(field.dataType, convert_type))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(map_types(data_type.elementType, convert_type))
        case MapType():
            return MapType(
                data_type.keyType, map_types(data_type.valueType, convert_type)
            )
    return convert_type(data_type)


def map_scalars(
    value: Column, data_type: DataType, get_converter: ConverterFactory
) -> Column:
    """Convert the scalars in a column structured like `data_type`. Parts that need no conversion are not rebuilt."""
    if not _needs_conversion(data_type, get_converter):
        return value
    match data_type:
        case StructType():
            fields = (
                map_scalars(value[field.name], field.dataType, get_converter).alias(
                    field.name
                )
                for field in data_type
            )
            return F.when(F.isnotnull(value), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value,
                lambda element: map_scalars(
                    element, data_type.elementType, get_converter
                ),
            )
        case MapType():
            return F.transform_values(
                value,
                lambda _, element: map_scalars(
                    element, data_type.valueType, get_converter
                ),
            )
    return get_converter(data_type)(value)


def _needs_conversion(data_type: DataType, get_converter: ConverterFactory) -> bool:
    match data_type:
        case StructType():
            return any(
                _needs_conversion(field.dataType, get_converter) for field in data_type
            )
        case ArrayType():
            return _needs_conversion(data_type.elementType, get_converter)
        case MapType():
            return _needs_conversion(data_type.valueType, get_converter)
    return get_converter(data_type) is not None
