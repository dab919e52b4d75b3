"""Streaming monitors for late records and watermark progress."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from tidegauge.functions.columns import empty_dataframe
from tidegauge.functions.windows import Windows, parse_duration_micros
from tidegauge.operators.lateness import count_late_events
from tidegauge.sinks.base import BatchSink
from tidegauge.sinks.versions import ChangeLogSink
from tidegauge.streaming.notes import BatchMetadataLog

_MAX_EVENT_TIME_METRIC = "newest_event"
_REPORT_COLUMNS = pa.schema(
    {
        "delivery_no": pa.int32(),
        "watermark": pa.timestamp("us", "UTC"),
        "open_groups": pa.int64(),
        "closed_groups": pa.int64(),
    }
)


class LatenessMonitor(BatchSink):
    """Sink that logs, per micro-batch and group, how many records arrived too late for some or all of their windows.

    It consumes raw records because Spark only reports a total of dropped rows, counted after partial aggregation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        time_field: str,
        windows: Windows,
        watermark_delay: str,
    ):
        self._keys = keys
        self._time_field = time_field
        self._windows = windows
        self._delay = parse_duration_micros(watermark_delay)
        self._notes = BatchMetadataLog(spark, f"{folder}/notes")
        self._log = ChangeLogSink(
            spark,
            f"{folder}/counts",
            self._count(empty_dataframe(spark, schema), None).schema,
        )

    def write(self, df: DataFrame, version: int) -> None:
        if self._notes.read(version):
            return
        prev_closed = self._notes.read(version - 1).get("last_closed")
        self._log.write(self._count(df, prev_closed), version)
        last_closed = F.greatest(
            self._windows.last_closed(F.max("newest_event"), self._delay),
            F.lit(prev_closed),
        )
        self._notes.write(
            version, last_closed=self._log.batches(version).agg(last_closed).first()[0]
        )

    def read(self) -> DataFrame:
        return self._log.read().drop("newest_event")

    def _count(self, df: DataFrame, last_closed: int | None) -> DataFrame:
        return count_late_events(
            df,
            self._keys,
            self._time_field,
            self._windows,
            F.lit(last_closed).cast("bigint"),
        )


def observe_max_event_time(events_df: DataFrame, time_field: str) -> DataFrame:
    """Report each micro-batch's maximum event time as an observed metric.

    Spark's built-in metric treats a null event time as the epoch.
    """
    return events_df.observe(
        _MAX_EVENT_TIME_METRIC, F.unix_millis(F.max(time_field)).alias("millis")
    )


def watermark_report(
    spark: SparkSession,
    progress: Mapping[int, Sequence[StreamingQueryProgress]],
    watermark_delay: str,
) -> DataFrame:
    """Return one row per replayed delivery with the resulting `watermark`, `open_groups` and `closed_groups`.

    Group counts come from the state store metrics. The stream must be instrumented with `observe_max_event_time`.
    """
    delay_millis = parse_duration_micros(watermark_delay) // 1000
    rows, max_event_time = [], None
    for delivery_no, reports in sorted(progress.items()):
        event_times = [
            report.observedMetrics[_MAX_EVENT_TIME_METRIC]["millis"]
            for report in reports
            if report.observedMetrics
        ]
        max_event_time = max(
            (time for time in (max_event_time, *event_times) if time is not None),
            default=None,
        )
        rows.append(
            {
                "delivery_no": delivery_no,
                "watermark": (
                    None
                    if max_event_time is None
                    else (max_event_time - delay_millis) * 1000
                ),
                "open_groups": reports[-1].stateOperators[0].numRowsTotal,
                "closed_groups": sum(
                    report.stateOperators[0].numRowsRemoved for report in reports
                ),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_COLUMNS))
