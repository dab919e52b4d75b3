"""Consumed offset ranges and data loss detection per topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_KEYS = ("topic", "partition_no")

# Gap boundaries are first paired within buckets of this many offsets.
OFFSETS_PER_BUCKET = 1 << 20


def summarize_offsets(records: DataFrame, fail_on_data_loss: bool = False) -> DataFrame:
    """Compute the message count, offset range, lost offset count and payload size per topic and partition.

    If `fail_on_data_loss` is set, a lost offset fails the query instead of being reported.
    """
    lost_expr = "last_offset - first_offset + 1 - message_count"
    if fail_on_data_loss:
        error_expr = f"format_string('%d offsets were lost in partition %d of %s', {lost_expr}, partition_no, topic)"
        lost_expr = f"if({lost_expr} > 0, raise_error({error_expr}), 0L)"
    return (
        records.groupBy(*_PARTITION_KEYS)
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr("count_if(msg_value IS NULL) AS null_payloads"),
            F.expr("coalesce(sum(octet_length(msg_value)), 0) AS payload_bytes"),
        )
        .select(
            *_PARTITION_KEYS,
            "message_count",
            "first_offset",
            "last_offset",
            F.expr(f"{lost_expr} AS lost_offsets"),
            "null_payloads",
            "payload_bytes",
        )
    )


def find_offset_gaps(
    records: DataFrame, bucket_size: int = OFFSETS_PER_BUCKET
) -> DataFrame:
    """Find each contiguous range of missing offsets between two messages, from `first_lost` to `last_lost`.

    Sorting all offsets would send a large partition to a single task. Instead, offsets are packed into 64-bit bitmaps
    and XORed with a copy shifted up by one. The differing bits mark gap boundaries, and only those are sorted.
    """
    bitmaps = (
        records.selectExpr(
            *_PARTITION_KEYS,
            "posexplode(array(msg_offset, msg_offset + 1)) AS (_moved, _offset)",
        )
        .groupBy(*_PARTITION_KEYS, F.expr("_offset >> 6 AS _word"))
        .agg(
            F.expr("bit_or(if(_moved = 0, 1L << int(_offset & 63), 0)) AS _present"),
            F.expr("bit_or(if(_moved = 1, 1L << int(_offset & 63), 0)) AS _follows"),
        )
    )
    gap_boundaries = (
        bitmaps.filter("_present != _follows")
        .selectExpr("*", "explode(sequence(0, 63)) AS _bit")
        .filter("bit_get(_present ^ _follows, _bit) = 1")
        .selectExpr(
            *_PARTITION_KEYS,
            "_word * 64 + _bit AS _offset",
            "bit_get(_present, _bit) = 0 AS _begins",
        )
    )
    bucket_window = Window.partitionBy(
        *_PARTITION_KEYS, F.expr(f"_offset div {bucket_size}")
    ).orderBy("_offset")
    paired_boundaries = gap_boundaries.withColumns(
        {
            "_previous": F.lag("_offset").over(bucket_window),
            "_next": F.lead("_offset").over(bucket_window),
        }
    )
    # Only the first and last boundary of a bucket can be unpaired. Pair those across the topic partition,
    # while each completed pair stays in its own window partition.
    cross_bucket_window = Window.partitionBy(
        *_PARTITION_KEYS, F.expr("if(_begins, _next, NULL)")
    ).orderBy("_offset")
    return (
        paired_boundaries.filter("_begins OR _previous IS NULL")
        .withColumn(
            "_next", F.coalesce("_next", F.lead("_offset").over(cross_bucket_window))
        )
        .filter("_begins AND _next IS NOT NULL")
        .selectExpr(
            *_PARTITION_KEYS,
            "_offset AS first_lost",
            "_next - 1 AS last_lost",
            "_next - _offset AS lost_offsets",
        )
    )
