"""Versioned file sinks for results that are updated after their first write.

Batch `n` is written to a new directory, `output_version=n/write_attempt=<writer>_<random>`, and committed by adding a
`_SUCCESS` marker. Nothing is ever overwritten, so readers never see a partial write, a failed write leaves the last
result intact, and a replayed batch is detected by its version. An empty batch leaves no directory unless the sink
treats empty results as meaningful (`keep_empty`).
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tidegauge.sinks.base import BatchSink, consume_batch
from tidegauge.sinks.files import PARQUET, FileFormat
from tidegauge.storage import SharedPath

VERSION = "output_version"
ATTEMPT = "write_attempt"
VERSION_FIELD = StructField(VERSION, LongType())

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_VERSION_FOLDER = re.compile(rf"/{VERSION}=(-?\d+)/[^/]+$")


class VersionedFolderSink(BatchSink):
    """Base class for changelog, snapshot and upsert sinks. Set `keep_empty` to also commit empty batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
        keep_empty: bool = False,
    ):
        reject_reserved_names(schema)
        self._spark = spark
        self._path = path.rstrip("/")
        self._folder = SharedPath(spark, path)
        self._schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        ).toNullable()
        self._format = file_format
        self._keep_empty = keep_empty
        self._written: dict[int, str] = {}

    def versions(self) -> list[int]:
        """Return the committed batch versions in ascending order."""
        return list(self._committed())

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def write(self, rows: DataFrame, version: int) -> None:
        if not self._written:
            self._refuse_foreign_batches(version)
        if self._committed(version):
            consume_batch(rows)
        else:
            self._add(rows, version)

    def read(self) -> DataFrame:
        return self._load(self._in_use())

    def history(self) -> DataFrame:
        """Return the rows of all active batches, with each row's batch version in `output_version`."""
        return self._load(self._in_use(), VERSION_FIELD)

    def batches(self, *versions: int) -> DataFrame:
        """Read the committed batches with the given versions."""
        committed = self._committed(versions[0] if len(versions) == 1 else "*")
        return self._load(
            [committed[version] for version in versions if version in committed]
        )

    def superseded(self) -> list[str]:
        in_use = self._in_use()
        return [
            attempt
            for attempt in self._committed().values()
            if not _contains_attempt(attempt, in_use)
        ]

    def _discard(self, *versions: int) -> None:
        """Delete the given batches if this instance wrote them. Batches from earlier runs are retained."""
        for version in self._written.keys() & versions:
            attempt = self._written.pop(version)
            is_only_attempt = len(self._folder.glob(f"{VERSION}={version}/*")) == 1
            SharedPath(
                self._spark,
                f"{self._path}/{posixpath.dirname(attempt) if is_only_attempt else attempt}",
            ).remove()

    def _in_use(self) -> list[str]:
        """Return the directories that make up the current result."""
        return list(self._committed().values())

    def _add(self, rows: DataFrame, version: int) -> None:
        self._commit(rows, version)

    def _commit(self, rows: DataFrame, version: int, suffix: str = "") -> None:
        attempt = f"{VERSION}={version}/{self._attempt_prefix()}{uuid.uuid4().hex[:12]}{suffix}"
        writer = rows.write.format(self._format.name).options(
            **self._format.options, **_NO_SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy(*self._format.partition_by).save(f"{self._path}/{attempt}")
        self._written[version] = attempt
        if self._keep_empty or self._has_rows(attempt):
            SharedPath(self._spark, f"{self._path}/{attempt}/_SUCCESS").write_text("")
        else:
            self._discard(version)

    def _has_rows(self, attempt: str) -> bool:
        """Return whether a write attempt produced any rows.

        Spark writes at most one file for an empty DataFrame, so the data is read only if there is exactly one entry.
        """
        entry_count = len(self._folder.glob(f"{attempt}/{{part-*,*=*}}"))
        return (
            entry_count > 1
            or entry_count == 1
            and not self._load([f"{self._path}/{attempt}"]).isEmpty()
        )

    def _attempt_prefix(self) -> str:
        """Return a prefix identifying the writer: a streaming query ID (stable per checkpoint) or a batch run."""
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        return f"{ATTEMPT}=stream-{query_id[:8]}_" if query_id else f"{ATTEMPT}=batch_"

    def _refuse_foreign_batches(self, version: int) -> None:
        """Raise if another writer has already committed this version or a later one.

        Batch IDs restart at 0 with a new checkpoint, so new batches could otherwise be mistaken for replays.
        """
        prefix = self._attempt_prefix()
        if any(
            batch_id >= version and prefix not in attempt
            for batch_id, attempt in self._committed().items()
        ):
            raise FileExistsError(
                f"{self._path} holds the output of another run; a new checkpoint needs a new folder"
            )

    def _committed(self, version: int | str = "*") -> dict[int, str]:
        """Map each committed version to its directory, in ascending version order."""
        attempts = map(
            posixpath.dirname, self._folder.glob(f"{VERSION}={version}/*/_SUCCESS")
        )
        return dict(
            sorted(
                (int(_VERSION_FOLDER.search(attempt)[1]), attempt)
                for attempt in attempts
            )
        )

    def _load(self, paths: Sequence[str], *extra_fields: StructField) -> DataFrame:
        return self._format.read(
            self._spark,
            paths,
            StructType([*self._schema, *extra_fields]),
            base=self._path,
        )

    def _release(self, in_use: Collection[str]) -> None:
        """Delete this instance's batches that are not referenced by `in_use`, always retaining the latest one."""
        earlier_writes = list(self._written.items())[:-1]
        self._discard(
            *(
                version
                for version, attempt in earlier_writes
                if not _contains_attempt(attempt, in_use)
            )
        )


class ChangeLogSink(VersionedFolderSink):
    """Retains every batch as an append-only changelog."""


class SnapshotSink(VersionedFolderSink):
    """Replaces the whole result with each batch. The previous snapshot is retained for in-flight readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, path, schema, file_format, keep_empty=True)

    def _in_use(self) -> list[str]:
        return super()._in_use()[-1:]

    def _add(self, rows: DataFrame, version: int) -> None:
        previous_paths = self._in_use()
        super()._add(rows, version)
        self._release(in_use=previous_paths)


def reject_reserved_names(schema: StructType) -> None:
    """Reject names that collide with the sink's partition columns, whose values would shadow the data on read."""
    for name in schema.names:
        if name.lower() in (VERSION, ATTEMPT):
            raise ValueError(
                f"the column name {name} is reserved for the output's folders"
            )


def _contains_attempt(attempt: str, paths: Collection[str]) -> bool:
    return any(attempt in path for path in paths)
