"""Exact metrics for duplicate ids. Duplicates are counted, never removed.

Approximate counts are never used, because their error would look like duplicates. Aggregating by id first partitions
the work by id, so neither a large group nor a hot id is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.windows import Windows
from tidegauge.operators.skew import aggregate_by_key
from tidegauge.operators.slices import with_window_masks

# Consecutive windows per block. Each id is shuffled once per block, with a counter per window, not once per window.
_COUNTERS = 8


def count_duplicates(
    df: DataFrame,
    time_field: str,
    windows: Windows,
    group_keys: Sequence[str],
    id_field: str,
) -> DataFrame:
    """Compute `id_count`, `unique_ids`, `duplicate_count`, `repeated_ids` and `max_copies` per window and group.

    Null ids are not counted, so a group with only null ids reports zeros.
    """
    count_exprs = ", ".join(
        f"count_if(bit_get(_mask, {bit}) = 1)" for bit in range(_COUNTERS)
    )
    per_id = (
        with_window_masks(
            df,
            time_field,
            windows,
            group_keys,
            {"_id": F.col(id_field)},
            block_size=_COUNTERS,
        )
        .groupBy(*group_keys, "_id", "_block")
        .agg(F.expr(f"array({count_exprs}) AS _counters"))
        .selectExpr("*", "posexplode(_counters) AS (_bit, _rows)")
        .filter("_rows > 0")
        .selectExpr(
            *group_keys,
            f"_block * {_COUNTERS} + _bit AS _number",
            "if(_id IS NULL, 0, _rows) AS _copies",
        )
    )
    per_group = per_id.groupBy("_number", *group_keys).agg(
        F.expr("sum(_copies) AS id_count"),
        F.expr("count_if(_copies > 0) AS unique_ids"),
        F.expr("sum(_copies) - count_if(_copies > 0) AS duplicate_count"),
        F.expr("count_if(_copies > 1) AS repeated_ids"),
        F.expr("max(_copies) AS max_copies"),
    )
    return per_group.select(*windows.bounds(F.col("_number")), "*").drop("_number")


def find_duplicate_ids(
    df: DataFrame, id_field: str, content_fields: Sequence[str], arrival_field: str
) -> DataFrame:
    """Return one row per duplicate id with its `copies`, `versions`, `first_received` and `last_received`.

    `versions` counts the distinct combinations of `content_fields`: 1 indicates a redelivery, and more a reused id.
    The input is scanned more than once, so it should come from a materialized table.
    """
    per_id = aggregate_by_key(
        df.filter(F.isnotnull(id_field)),
        [id_field],
        in_place=lambda subset_df: _count_duplicates_by_rank(
            subset_df, id_field, content_fields, arrival_field
        ),
        in_steps=lambda subset_df: _count_duplicates_two_stage(
            subset_df, id_field, content_fields, arrival_field
        ),
    )
    return per_id.filter("copies > 1")


def _count_duplicates_by_rank(
    df: DataFrame, id_field: str, content_fields: Sequence[str], arrival_field: str
) -> DataFrame:
    """Count copies per id over a window ordered by content, using the last row's dense rank as the version count."""
    content_window = Window.partitionBy(id_field).orderBy(
        *(content_fields or [id_field])
    )
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.select(
        id_field,
        F.count("*").over(unbounded_window).alias("copies"),
        F.dense_rank().over(content_window).cast("long").alias("versions"),
        F.min(arrival_field).over(unbounded_window).alias("first_received"),
        F.max(arrival_field).over(unbounded_window).alias("last_received"),
        F.row_number().over(content_window).alias("_position"),
    )
    return ranked.filter("_position = copies").drop("_position")


def _count_duplicates_two_stage(
    df: DataFrame, id_field: str, content_fields: Sequence[str], arrival_field: str
) -> DataFrame:
    """Count copies per version, then per id.

    This combines a hot id's redeliveries before the shuffle and distributes its other rows across partitions.
    """
    per_version = df.groupBy(id_field, *content_fields).agg(
        F.count("*").alias("_copies"),
        F.min(arrival_field).alias("_first"),
        F.max(arrival_field).alias("_last"),
    )
    return per_version.groupBy(id_field).agg(
        F.sum("_copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
