"""Temporary storage for the intermediate tables of multi-pass operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidegauge.session import session_settings
from tidegauge.storage import materialize, scratch_folder

SaveFn = Callable[[DataFrame], DataFrame]

_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several off-heap copies, and allocators retain that memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
}


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[SaveFn]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. Tables are deleted on exit.

    A saved table survives executor loss and gives the query planner size statistics.
    """
    table_ids = itertools.count()
    with scratch_folder(spark, label) as temp_dir:

        def save(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            with session_settings(spark, _WRITE_SETTINGS):
                df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield save


def persist_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize a result that must outlive its workspace, for the lifetime of the Spark application."""
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        return materialize(df, label)
