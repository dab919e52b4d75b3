"""Start, await and stop a job's streaming queries as a group."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tidegauge.session import session_settings
from tidegauge.settings import State
from tidegauge.sinks.base import Sink
from tidegauge.storage import SharedPath
from tidegauge.streaming.checkpoints import Checkpoint

ProgressByFlow = dict[str, list[StreamingQueryProgress]]

_POLL_SECONDS = 0.2
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Filter late records with the latest watermark. By default Spark uses the previous one to support chained aggregations,
# so whether a late record is dropped would depend on whether a no-data micro-batch happened to run in between.
_STRICT_LATENESS_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}
# Closing a window emits nothing in update mode, so no-data micro-batches are unnecessary.
_SKIP_NO_DATA_BATCH_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}
# A plain rename is atomic on a mounted file system. Spark's default manager spawns several subprocesses per rename.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Flow:
    """A streaming query definition: a DataFrame with at most one aggregation, a sink and a dedicated checkpoint.

    `state_settings` are saved to the checkpoint on the first start so that later changes can be detected.
    """

    rows: DataFrame
    sink: Sink
    checkpoint: str
    mode: str = "append"
    state: State = State()
    trigger_millis: int = 0
    spark_settings: Mapping[str, str] = field(default_factory=dict)
    state_settings: Mapping[str, object] = field(default_factory=dict)

    def start(self, available_now: bool = False) -> StreamingQuery:
        """Start the query from its checkpoint with either a processing-time or an available-now trigger."""
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode(self.mode).option(
            "checkpointLocation", self.checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.trigger_millis} milliseconds"
            )
        settings = dict(_STRICT_LATENESS_SETTINGS)
        if self.state.partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state.partitions)
        if self.state.on_disk:
            settings |= _ROCKSDB_STATE_SETTINGS
        if self.mode == "update":
            settings |= _SKIP_NO_DATA_BATCH_SETTINGS
        if SharedPath(spark, self.checkpoint).scheme == "file":
            settings |= _CHECKPOINT_MANAGER_SETTINGS
        # A query copies the session configuration on start, so the overrides only need to apply during this call.
        with session_settings(spark, {**settings, **self.spark_settings}):
            return self.sink.attach(writer).start()


class Runner:
    """Run named flows concurrently. If one fails, the others are stopped and its error is raised."""

    def __init__(self, flows: Mapping[str, Flow]):
        self.flows = dict(flows)

    def run_available(self) -> ProgressByFlow:
        """Process new input since the last run, then stop and return each flow's recent progress reports."""
        with self._started(available_now=True) as queries:
            _await_all(queries)
            return {
                name: _get_progress_after(query, -1) for name, query in queries.items()
            }

    def run_until_idle(self) -> ProgressByFlow:
        """Run with a processing-time trigger until a trigger finds no new input, then stop."""
        with self.running() as process_available:
            return process_available()

    def run_forever(self) -> None:
        """Run with a processing-time trigger until a flow fails or all flows are stopped."""
        with self._started(available_now=False) as queries:
            _await_all(queries)

    @contextmanager
    def running(self) -> Iterator[Callable[[], ProgressByFlow]]:
        """Keep the flows running for the duration of a `with` block.

        Yields a function that blocks until all available input is processed and returns the flows' progress since its
        previous call.
        """
        last_batch_ids = dict.fromkeys(self.flows, -1)

        def process_available() -> ProgressByFlow:
            progress = {}
            for name, query in queries.items():
                query.processAllAvailable()
                progress[name] = _get_progress_after(query, last_batch_ids[name])
                last_batch_ids[name] = max(
                    (report.batchId for report in progress[name]),
                    default=last_batch_ids[name],
                )
            return progress

        with self._started(available_now=False) as queries:
            yield process_available

    def read(self, name: str | None = None) -> DataFrame:
        """Read the current contents of a flow's sink, defaulting to the first flow."""
        return self.flows[name or next(iter(self.flows))].sink.read()

    def superseded(self) -> list[str]:
        """Return the sink directories that are no longer needed by any flow."""
        return [
            folder for flow in self.flows.values() for folder in flow.sink.superseded()
        ]

    @contextmanager
    def _started(self, available_now: bool) -> Iterator[dict[str, StreamingQuery]]:
        queries: dict[str, StreamingQuery] = {}
        try:
            for name, flow in self.flows.items():
                queries[name] = flow.start(available_now)
                Checkpoint(flow.rows.sparkSession, flow.checkpoint).remember(
                    flow.state_settings
                )
            yield queries
        finally:
            for query in queries.values():
                query.stop()


def _get_progress_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return progress reports for batches after `batch_id`, excluding those emitted while the query is idle."""
    return [
        report
        for report in query.recentProgress
        if report.batchId > batch_id and "addBatch" in report.durationMs
    ]


def _await_all(queries: Mapping[str, StreamingQuery]) -> None:
    """Wait for all queries to terminate, polling round-robin to detect a failure while others are still running."""
    active_queries = list(queries.values())
    while active_queries:
        active_queries = [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]
