"""Replay a recorded feed in arrival order, one delivery at a time.

Which windows are still open for a record depends on the records that preceded it. A replay preserves that order, so a
job's settings can be tested against historical traffic.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.settings import RECORDED_TOPIC, Source
from tidegauge.sinks.versions import VERSION, ChangeLogSink
from tidegauge.sources.files import load_files
from tidegauge.sources.topics import load_topic
from tidegauge.storage import SharedPath, scratch_folder
from tidegauge.streaming.runner import ProgressByFlow, Runner

DELIVERY = "delivery_no"

_ATOMIC_FOLDER_MOVES = ("file", "hdfs")
_ROW_GROUPS_PER_CORE = 32
_MIN_ROW_GROUP_BYTES = 1024**2
_MAX_ROW_GROUP_BYTES = 128 * 1024**2


class Replay:
    """A staged recording whose deliveries can be moved into the input directory that `source` reads."""

    def __init__(self, spark: SparkSession, source: Source, folder: str):
        self._spark = spark
        self._folder = folder
        self.source = replace(
            source, path=f"{folder}/arrived", options={"recursiveFileLookup": "true"}
        )
        SharedPath(spark, self.source.path).make_folder()
        recording_df = _read_recording(spark, source)
        writer = recording_df.withColumn("staged", F.col(DELIVERY)).write.partitionBy(
            "staged"
        )
        writer.option("parquet.block.size", _row_group_bytes(spark, source)).parquet(
            f"{folder}/waiting"
        )
        staged_paths = SharedPath(spark, f"{folder}/waiting").glob("staged=*")
        self.waiting = sorted(int(path.rpartition("=")[2]) for path in staged_paths)

    def release(self) -> int:
        """Move the next pending delivery into the input directory and return its number."""
        delivery_no = self.waiting.pop(0)
        SharedPath(self._spark, self._staged(delivery_no)).move_to(
            f"{self.source.path}/delivery_{delivery_no}"
        )
        return delivery_no

    def play(self, runner: Runner, restart: bool = False) -> dict[int, ProgressByFlow]:
        """Process each pending delivery as one micro-batch and return the flows' progress by delivery.

        With `restart`, the flows stop between deliveries and resume from their checkpoints. They are also restarted on
        storage without atomic directory renames, where a running flow could read a partial delivery.
        """
        keep_running = (
            not restart
            and SharedPath(self._spark, self._folder).scheme in _ATOMIC_FOLDER_MOVES
        )
        progress = {}
        with (
            runner.running() if keep_running else nullcontext(runner.run_available)
        ) as process_available:
            while self.waiting:
                delivery_no = self.release()
                progress[delivery_no] = process_available()
        return progress

    def _staged(self, delivery_no: int) -> str:
        return f"{self._folder}/waiting/staged={delivery_no}"


@contextmanager
def replay(spark: SparkSession, source: Source) -> Iterator[Replay]:
    """Stage a recorded topic, or a Parquet table with a `delivery_no` column, for the duration of a `with` block."""
    with scratch_folder(spark, "replay") as folder:
        yield Replay(spark, source, folder)


def read_log_by_delivery(
    runner: Runner, name: str, progress: Mapping[int, ProgressByFlow]
) -> DataFrame:
    """Read a flow's change log from a replay, tagging each row with the `delivery_no` after which it was written."""
    sink = runner.flows[name].sink
    if not isinstance(sink, ChangeLogSink):
        raise ValueError(f"{name} does not keep a log")
    history_df = sink.history()
    delivery_by_batch = {
        report.batchId: delivery_no
        for delivery_no, reports in progress.items()
        for report in reports[name]
    }
    batch_lookup = pa.table(
        {
            VERSION: pa.array(delivery_by_batch.keys(), pa.int64()),
            DELIVERY: pa.array(delivery_by_batch.values(), pa.int32()),
        }
    )
    return (
        history_df.sparkSession.createDataFrame(batch_lookup)
        .join(history_df, VERSION)
        .drop(VERSION)
    )


def _read_recording(spark: SparkSession, source: Source) -> DataFrame:
    """Read the recorded rows and columns that `source` selects, along with their delivery numbers."""
    if source.format == RECORDED_TOPIC:
        return load_topic(spark, source, streaming=False)
    if source.format != "parquet":
        raise ValueError(f"a {source.format} source does not record its deliveries")
    record_type = replace(
        source.record_type, fields={**source.record_type.fields, DELIVERY: "int"}
    )
    return load_files(
        spark,
        source.format,
        source.path,
        record_type.schema,
        source.options,
        streaming=False,
    )


def _row_group_bytes(spark: SparkSession, source: Source) -> int:
    """Return a row group size small enough to read one delivery across all cores, even if few tasks wrote it."""
    target_bytes = SharedPath(spark, source.path).size() // (
        spark.sparkContext.defaultParallelism * _ROW_GROUPS_PER_CORE
    )
    return min(max(target_bytes, _MIN_ROW_GROUP_BYTES), _MAX_ROW_GROUP_BYTES)
