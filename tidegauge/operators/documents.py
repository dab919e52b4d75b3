"""Deduplicate and roll up stored metric documents. Retries and reruns can leave several per window and group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.event_time import utc_date
from tidegauge.functions.windows import (
    DAILY_WINDOWS,
    WINDOW_COLUMNS,
    parse_duration_micros,
)


@dataclass(frozen=True)
class IndexLayout:
    """Column names of a metrics index: grouping `keys`, metrics (`figures`) and the metadata added on each write."""

    keys: Sequence[str]
    figures: Sequence[str]
    doc_id: str = "doc_id"
    written_at: str = "indexed_at"


def get_latest_documents(documents: DataFrame, layout: IndexLayout) -> DataFrame:
    """Return the most recently written document for each group, breaking ties by highest id.

    `copies` is the group's document count, and `conflicting` indicates whether its documents differ in any metric.
    """
    metrics = F.struct(*layout.figures)
    latest = F.max(F.struct(layout.written_at, layout.doc_id, *layout.figures))
    return documents.groupBy(*layout.keys).agg(
        *(latest[name].alias(name) for name in (layout.doc_id, *layout.figures)),
        F.count("*").alias("copies"),
        (~F.min(metrics).eqNullSafe(F.max(metrics))).alias("conflicting"),
    )


def daily_rollup(
    documents: DataFrame,
    layout: IndexLayout,
    window_duration: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate the latest documents by UTC `metric_day` and group, counting them as `windows_found`.

    Sliding windows overlap, so only those that form midnight-aligned tumbling windows of `window_duration` are used.
    """
    duration = parse_duration_micros(window_duration)
    if DAILY_WINDOWS.duration % duration:
        raise ValueError(f"windows of {window_duration} do not tile a day")
    start = F.unix_micros("window_start")
    aligned_df = documents.filter(
        (F.unix_micros("window_end") - start == duration) & (start % duration == 0)
    )
    group_keys = [key for key in layout.keys if key not in WINDOW_COLUMNS]
    return (
        get_latest_documents(aligned_df, layout)
        .groupBy(utc_date("window_start").alias("metric_day"), *group_keys)
        .agg(F.count("*").alias("windows_found"), *aggregates)
    )
