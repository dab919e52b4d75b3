"""Base classes for sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


class Sink(ABC):
    """An output destination for a streaming query."""

    @abstractmethod
    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure a stream writer to write to this sink."""

    def read(self) -> DataFrame:
        """Return the current contents of the sink."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read back")

    def superseded(self) -> list[str]:
        """List obsolete directories for a retention policy to delete. A run cleans up only those it wrote."""
        return []


class BatchSink(Sink):
    """A sink that writes one versioned batch at a time, from a streaming query or a scheduled run."""

    @abstractmethod
    def write(self, rows: DataFrame, version: int) -> None:
        """Write `rows` as batch `version`. Writes are idempotent, so replaying a batch has no effect."""

    def next_version(self) -> int:
        """Return the version to use for the next batch."""
        return 0

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.write)


def consume_batch(df: DataFrame) -> None:
    """Evaluate a batch and discard the output. A stream commits its state only if the batch is fully evaluated."""
    df.write.format("noop").mode("append").save()
