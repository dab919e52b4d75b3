"""Inspect streaming checkpoints for the progress and settings of previous runs."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tidegauge.storage import SharedPath


class Checkpoint:
    """A checkpoint directory containing Spark's logs and a record of the settings that define the query's state."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._note = SharedPath(spark, f"{path}/state_settings.json")

    def was_started(self) -> bool:
        """Return whether a streaming query has been started from this checkpoint."""
        return SharedPath(self._spark, f"{self.path}/metadata").is_file()

    def remember(self, settings: Mapping[str, object]) -> None:
        """Save the settings on first start. Previously saved settings are never overwritten."""
        if settings and not self._note.is_file():
            self._note.write_text(json.dumps(settings))

    def changed(self, settings: Mapping[str, object]) -> list[str]:
        """Return the names of the settings that differ from those saved on first start."""
        saved = json.loads(self._note.read_text()) if self._note.is_file() else {}
        return [
            name
            for name, value in json.loads(json.dumps(settings)).items()
            if saved.get(name, value) != value
        ]

    def is_between_batches(self) -> bool:
        """Return whether the latest batch in the offset log, if any, has been committed."""
        return self._last_batch("offsets") == self._last_batch("commits")

    def watermark_millis(self) -> int:
        """Return the watermark used by the last committed batch in epoch milliseconds, or 0 until it first advances."""
        batch_id = self._last_batch("commits")
        if batch_id is None:
            return 0
        _, metadata, *_ = (
            SharedPath(self._spark, f"{self.path}/offsets/{batch_id}")
            .read_text()
            .splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]

    def _last_batch(self, log_name: str) -> int | None:
        filenames = map(
            posixpath.basename, SharedPath(self._spark, self.path).glob(f"{log_name}/*")
        )
        return max((int(name) for name in filenames if name.isdigit()), default=None)
