"""Model persistence, so that later jobs can reuse a trained model without retraining.

A model is stored as a small Parquet table with one NumPy array per row. Nothing is pickled, so loading runs no code.
"""

from __future__ import annotations

import dataclasses
import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tidegauge.llm.texts import to_record_batch

_MODEL_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "field": pa.string(),
        "name": pa.string(),
        "array": pa.binary(),
    }
)


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a block labeller, quality network, language model or router to `path`, which must not already exist."""
    rows = []
    for field in dataclasses.fields(model):
        value = getattr(model, field.name)
        arrays = value if isinstance(value, dict) else {None: value}
        rows += [
            (type(model).__name__, field.name, name, _serialize_array(array))
            for name, array in arrays.items()
        ]
    spark.createDataFrame(pa.table(to_record_batch(rows, _MODEL_SCHEMA))).coalesce(
        1
    ).write.parquet(path)


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load the model that `save_model` wrote to `path`. Raise `ValueError` if its class is not `model_class`."""
    fields = {}
    for row in spark.read.parquet(path).select(*_MODEL_SCHEMA.names).collect():
        if row.kind != model_class.__name__:
            raise ValueError(f"{path} holds a {row.kind}, not a {model_class.__name__}")
        if row.name is None:
            fields[row.field] = _deserialize_array(row.array)
        else:
            fields.setdefault(row.field, {})[row.name] = _deserialize_array(row.array)
    return model_class(**fields)


def _serialize_array(values: np.ndarray | tuple[str, ...]) -> bytes:
    buffer = io.BytesIO()
    np.save(
        buffer,
        values if isinstance(values, np.ndarray) else np.array(values, str),
        allow_pickle=False,
    )
    return buffer.getvalue()


def _deserialize_array(data: bytes) -> np.ndarray | tuple[str, ...]:
    array = np.load(io.BytesIO(data), allow_pickle=False)
    return tuple(array.tolist()) if array.dtype.kind == "U" else array
