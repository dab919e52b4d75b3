"""Row keys and helpers for joining per-text results back to their source documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.texts import utf8_bytes

ROW_KEY = ("id_hash", "owner")


def _row_key_columns() -> list[Column]:
    return [F.xxhash64("doc_id"), F.xxhash64("doc_id", utf8_bytes("text"))]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the two `ROW_KEY` columns and the text's UTF-8 bytes as `data`.

    The key hashes both id and text, so it is never null and distinguishes different texts with the same id.
    """
    return documents.select(*_row_key_columns(), utf8_bytes("text")).toDF(
        *ROW_KEY, "data"
    )


def attach(documents: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join the array column `name` from `results`, which must have at most one row per `ROW_KEY`.

    Unmatched rows get an empty array. An existing column called `name` is replaced; all others are preserved.
    """
    join_keys = [temp_column_name(key) for key in ROW_KEY]
    lookup = results.select(*ROW_KEY, name).toDF(*join_keys, name)
    joined = (
        documents.withColumns(dict(zip(join_keys, _row_key_columns())))
        .drop(name)
        .join(lookup, join_keys, "left")
    )
    return joined.withColumn(name, F.coalesce(name, F.array())).drop(*join_keys)


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that won't collide with the input columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame that grows with the corpus as the build side of a shuffle hash join with the texts.

    The hash table is built per partition regardless of size, so the texts are streamed and never sorted or spilled.
    """
    return df.hint("shuffle_hash")
