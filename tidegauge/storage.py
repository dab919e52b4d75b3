"""Path and directory utilities for the cluster's shared file system."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A path on any Hadoop-compatible file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as `hdfs`, `s3a` or `file`."""
        return self._fs.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is an existing file rather than a directory or glob."""
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the file, directory or glob matches."""
        statuses = self._fs.globStatus(self._path)
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses or ()
        )

    def glob(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a relative glob pattern."""
        statuses = self._fs.globStatus(self._hadoop.Path(self._path, pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        """Rename the path within its file system."""
        if not self._fs.rename(self._path, self._hadoop.Path(target)):
            raise OSError(f"could not move {self._path.toString()} to {target}")

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark a directory created by this run for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._path)


def shared_root(spark: SparkSession) -> str:
    """Return the shared root: `spark.checkpoint.dir` or the SparkContext's checkpoint directory.

    If neither is set, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidegauge-"))
    return sc.getCheckpointDir()


def encode_folder_name(label: str) -> str:
    """Encode a label as a safe path segment. Sanitized labels get a hash suffix to avoid collisions."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,63}", label):
        return label
    slug = re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")[:40] or "unnamed"
    return f"{slug}-{hashlib.sha256(label.encode()).hexdigest()[:16]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{encode_folder_name(label)}-{uuid.uuid4().hex}"


def session_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary shared directory that is deleted when the Spark application exits."""
    directory = new_folder(spark, label)
    path = SharedPath(spark, directory)
    path.make_folder()
    path.remove_on_exit()
    return directory


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary shared directory that is deleted when the `with` block exits."""
    directory = new_folder(spark, label)
    path = SharedPath(spark, directory)
    path.make_folder()
    try:
        yield directory
    finally:
        path.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate size statistics, so
    a join broadcasts the data only if it is under `spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = f"{session_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
