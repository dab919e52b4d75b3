"""Sink metadata passed between micro-batches, persisted to shared storage to survive restarts."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from tidegauge.storage import SharedPath


class BatchMetadataLog:
    """Metadata log with one small JSON file per micro-batch.

    Spark replays only its latest batch, so retaining the last two entries is sufficient.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._written: list[SharedPath] = []

    def read(self, version: int) -> dict[str, Any]:
        """Return a batch's metadata, or an empty dict if the batch has not been committed."""
        path = self._path(version)
        return json.loads(path.read_text()) if path.is_file() else {}

    def write(self, version: int, **metadata: Any) -> None:
        """Write a batch's metadata, marking the batch as committed."""
        path = self._path(version)
        path.write_text(json.dumps(metadata))
        self._written.append(path)
        if len(self._written) > 2:
            self._written.pop(0).remove()

    def _path(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{version}.json")
