"""Sinks that write metric rows as Elasticsearch documents, either to a live index or to bulk-load files.

A document ID depends only on the job and the row's key, so rewriting a document replaces it instead of duplicating it.
Null fields are written explicitly, and timestamps are serialized as epoch milliseconds.
"""

from __future__ import annotations

import logging
import socket
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from tidegauge.functions.columns import quoted
from tidegauge.functions.json_objects import LOSSLESS_JSON_OPTIONS
from tidegauge.functions.nested import map_scalars
from tidegauge.operators.messages import decode_messages, encode_message
from tidegauge.record_types import RecordType
from tidegauge.sinks.base import BatchSink
from tidegauge.sinks.files import FileFormat
from tidegauge.sinks.versions import VERSION, ChangeLogSink, SnapshotSink
from tidegauge.storage import SharedPath

log = logging.getLogger(__name__)

DOC_ID = "_doc_id"

# The Elasticsearch connector's Spark format name, and default options that a job can override.
CONNECTOR = "org.elasticsearch.spark.sql"
CONNECTOR_DEFAULTS = {
    "es.port": "9200",
    "es.index.auto.create": "true",
    "es.spark.dataframe.write.null": "true",
    "es.nodes.wan.only": "true",
}

# Keeps each file small enough for a single bulk request.
_DOCUMENTS_PER_FILE = 20_000
_ACTION_START = '{"index":{"_index":'
_CONNECT_SECONDS = 5


def document_id(job_name: str, keys: Sequence[str]) -> Column:
    """Build a deterministic ID from the job name and row key. Hashing as JSON distinguishes null, 'null' and ''."""
    parts = [F.lit(job_name), *(F.col(quoted(key)) for key in keys)]
    key_struct = F.struct(
        *(part.alias(str(position)) for position, part in enumerate(parts))
    )
    return F.sha2(F.to_json(key_struct, LOSSLESS_JSON_OPTIONS), 256).alias(DOC_ID)


def connector_options(target: str, options: Mapping[str, str]) -> dict[str, str]:
    """Build the connector options for writing rows to `target`, keyed by document ID."""
    required_options = {
        "es.resource": target,
        "es.mapping.id": DOC_ID,
        "es.mapping.exclude": DOC_ID,
    }
    return {**CONNECTOR_DEFAULTS, **options, **required_options}


def index_is_reachable(spark: SparkSession, options: Mapping[str, str]) -> bool:
    """Return whether the connector is installed and at least one node in `es.nodes` accepts a connection."""
    nodes = [
        node.strip() for node in options.get("es.nodes", "").split(",") if node.strip()
    ]
    default_port = int({**CONNECTOR_DEFAULTS, **options}["es.port"])
    return (
        bool(nodes)
        and _has_connector(spark)
        and any(_is_reachable(node, default_port) for node in nodes)
    )


class SearchIndexSink(BatchSink):
    """Writes to a live Elasticsearch index.

    Uses the connector's batch writer to support all three output modes, as its streaming sink is append-only.
    """

    def __init__(self, target: str, options: Mapping[str, str]):
        self._options = connector_options(target, options)

    def write(self, rows: DataFrame, version: int) -> None:
        def get_converter(data_type: DataType) -> Callable[[Column], Column] | None:
            return F.unix_millis if isinstance(data_type, TimestampType) else None

        columns = (
            map_scalars(F.col(quoted(f.name)), f.dataType, get_converter).alias(f.name)
            for f in rows.schema
        )
        rows.select(*columns).write.format(CONNECTOR).options(**self._options).mode(
            "append"
        ).save()


class BulkFileSink(BatchSink):
    """Writes bulk-load files. Each document has an action line with its target and ID, followed by a source line.

    In `complete` output mode, only the latest batch applies. In other modes, batches must be loaded in order.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, target: str, mode: str
    ):
        self._mode = mode
        self._record_type = RecordType.of(schema, time_form="signed_millis")
        target_fields = (
            F.lit(value).alias(key)
            for key, value in zip(("_index", "_type"), target.split("/"))
        )
        action = F.to_json(
            F.struct(
                F.struct(*target_fields, F.col(DOC_ID).alias("_id")).alias("index")
            )
        )
        self._entry = F.concat(
            action, F.lit("\n"), encode_message(self._record_type)
        ).alias("value")
        text_schema = StructType().add("value", StringType())
        sink_cls = SnapshotSink if mode == "complete" else ChangeLogSink
        self._writer = sink_cls(
            spark,
            path,
            text_schema,
            FileFormat("text", {"maxRecordsPerFile": str(_DOCUMENTS_PER_FILE)}),
        )
        # Delimit records by the action prefix so an action and its document stay in one row across file splits.
        self._reader = sink_cls(
            spark,
            path,
            text_schema,
            FileFormat("text", {"lineSep": "\n" + _ACTION_START}),
        )

    def versions(self) -> list[int]:
        """Return the committed batch versions in ascending order."""
        return self._writer.versions()

    def next_version(self) -> int:
        return self._writer.next_version()

    def write(self, rows: DataFrame, version: int) -> None:
        self._writer.write(rows.select(self._entry), version)

    def documents(self, after: int | None = None) -> DataFrame:
        """Return the documents that an index would contain after loading the files.

        Each row has `_doc_id`, `_target`, the raw `_document` and its parsed fields. If `after` is set, only batches
        with a later version are included.
        """
        entries = self._reader.history()
        documents_df = _parse_bulk_entries(
            entries if after is None else entries.filter(F.col(VERSION) > after)
        )
        if self._mode == "update":
            documents_df = documents_df.groupBy(DOC_ID, "_target").agg(
                F.max_by("_document", VERSION).alias("_document")
            )
        return decode_messages(
            documents_df,
            "_document",
            self._record_type,
            keep=[DOC_ID, "_target", "_document"],
        )

    def read(self) -> DataFrame:
        return self.documents().drop(DOC_ID, "_target", "_document")

    def superseded(self) -> list[str]:
        return self._writer.superseded()


class BufferedIndexSink(BatchSink):
    """Writes to a live index, buffering documents in bulk-load files while the index is unreachable.

    Connectivity is checked for each batch. Once the index is reachable, the backlog is flushed before any newer
    documents are sent, and a marker file records the last flushed version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        backlog: BulkFileSink,
        target: str,
        options: Mapping[str, str],
    ):
        self._spark = spark
        self._markers = f"{path.rstrip('/')}/_sent"
        self._backlog = backlog
        self._index = SearchIndexSink(target, options)
        self._options = options

    def next_version(self) -> int:
        return self._backlog.next_version()

    def write(self, rows: DataFrame, version: int) -> None:
        if index_is_reachable(self._spark, self._options):
            self._send_backlog()
            self._index.write(rows, version)
        else:
            log.warning(
                "No index is reachable at %s; batch %d waits in files",
                self._options["es.nodes"],
                version,
            )
            self._backlog.write(rows, version)

    def read(self) -> DataFrame:
        """Return the buffered documents that have not been sent yet."""
        return self._backlog.documents(self._last_sent()).drop(
            DOC_ID, "_target", "_document"
        )

    def _send_backlog(self) -> None:
        latest_version = max(self._backlog.versions(), default=None)
        sent_version = self._last_sent()
        if latest_version is not None and latest_version != sent_version:
            self._index.write(
                self._backlog.documents(sent_version).drop("_target", "_document"),
                latest_version,
            )
            SharedPath(
                self._spark, f"{self._markers}/through={latest_version}"
            ).write_text("")

    def _last_sent(self) -> int | None:
        versions = (
            marker.rpartition("=")[2]
            for marker in SharedPath(self._spark, self._markers).glob("through=*")
        )
        return max(
            (int(version) for version in versions if version.isdigit()), default=None
        )


def _parse_bulk_entries(entries: DataFrame) -> DataFrame:
    lines = F.split("value", "\n")
    # The reader consumes the prefix as part of `lineSep`, so only the first action in each file still has it.
    missing_prefix = F.when(lines[0].startswith(_ACTION_START), "").otherwise(
        _ACTION_START
    )
    action = F.from_json(
        F.concat(missing_prefix, lines[0]), "index map<string, string>"
    )["index"]
    return entries.select(
        "*", action.alias("_action"), lines[1].alias("_document")
    ).selectExpr(
        "*",
        f"_action['_id'] AS {DOC_ID}",
        "concat_ws('/', _action['_index'], _action['_type']) AS _target",
    )


def _has_connector(spark: SparkSession) -> bool:
    try:
        spark._jvm.Thread.currentThread().getContextClassLoader().loadClass(
            f"{CONNECTOR}.DefaultSource"
        )
    except Py4JJavaError:
        return False
    return True


def _is_reachable(node: str, default_port: int) -> bool:
    address = urlsplit(node if "//" in node else f"//{node}")
    try:
        socket.create_connection(
            (address.hostname, address.port or default_port), _CONNECT_SECONDS
        ).close()
    except OSError:
        return False
    return True
