"""Read and write web archives as seekable Zstandard bundles.

An archive is a directory. `bundles/*.warc.zst` are standard compressed WARC files, with records grouped into
independent frames and a seek table as the footer. `index` is a Parquet table that maps each record id to its bundle,
frame and offset within that frame, so reading a record decompresses only one frame.

Bundles are named by content hash, and Spark commits the index last. Task retries are therefore idempotent, and orphaned
bundles from failed attempts are never read. Executors access the directory through PyArrow, which supports mounted
file systems, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidegauge.llm.groups import with_group_aggregates, batch_by_weight
from tidegauge.llm.seekable_zstd import SeekableFile, compress_frame, build_seek_table
from tidegauge.llm.texts import (
    to_record_batch,
    make_row_udf,
    iter_batch_rows,
    utf8_bytes,
)
from tidegauge.llm.warc_records import (
    RESPONSE,
    REVISIT,
    WarcRecord,
    decode_record,
    encode_record,
    payload_digest,
)
from tidegauge.llm.workspace import workspace
from tidegauge.operators.lookup import write_lookup
from tidegauge.storage import SharedPath

FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 64 * 1024 * 1024

_BATCH_BYTES = 8 * 1024 * 1024
_LOCATION_COLUMNS = ["bundle", "frame", "offset", "length"]
_INDEX = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)


@dataclass(frozen=True)
class WarcArchive:
    """Reader for an existing WARC archive."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return each record's `record_id`, `page_id`, `refers_to_record`, `bundle`, `frame`, `offset` and `length`."""
        return self.spark.read.schema(from_arrow_schema(_INDEX)).parquet(
            f"{self.folder}/index"
        )

    def records(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return the `WarcRecord` fields and `record_type` of all records, or those whose `record_id` is in `ids_df`.

        Payloads are verified against their digests; a corrupt bundle fails the job. Unknown ids are ignored.
        """
        entries = (
            self.index()
            if ids_df is None
            else self.index().join(ids_df, "record_id", "left_semi")
        )
        record_type = F.when(F.col("refers_to_record").isNull(), RESPONSE).otherwise(
            REVISIT
        )
        return (
            self._read(entries).drop("asked_for").withColumn("record_type", record_type)
        )

    def pages(self) -> DataFrame:
        """Return the `page_id` and `html` of every record, resolving revisits to the referenced response's payload."""
        refs = self.index().select(
            "page_id", F.coalesce("refers_to_record", "record_id").alias("record_id")
        )
        entries = write_lookup(self.index(), ["record_id"], "record_locations").join(
            refs, _LOCATION_COLUMNS
        )
        return (
            self._read(entries)
            .select("asked_for", F.col("payload").cast("string"))
            .toDF("page_id", "html")
        )

    def _read(self, entries: DataFrame) -> DataFrame:
        """Read the record at each entry's location, adding the entry's own page id as `asked_for`."""
        uri = SharedPath(self.spark, f"{self.folder}/bundles").uri
        schema = _RECORDS.append(pa.field("asked_for", pa.int64()))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            raw_records = _read_records_at_offsets(
                uri, (row for batch in batches for row in iter_batch_rows(batch))
            )
            for chunk in batch_by_weight(
                raw_records, lambda pair: len(pair[0]), _BATCH_BYTES
            ):
                yield to_record_batch(
                    [(*decode_record(data), page_id) for data, page_id in chunk], schema
                )

        # Range partitioning colocates a frame's records while still splitting the requests for a hot record.
        num_tasks = max(
            SharedPath(self.spark, uri).size() // BUNDLE_BYTES,
            self.spark.sparkContext.defaultParallelism,
        )
        requests = entries.select(*_LOCATION_COLUMNS, "page_id")
        sorted_df = requests.repartitionByRange(
            num_tasks, *requests.columns
        ).sortWithinPartitions(*_LOCATION_COLUMNS)
        return sorted_df.mapInArrow(read_partition, from_arrow_schema(schema))


def write_archive(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> WarcArchive:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a shared directory with no existing archive.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the record with the smallest page id (nulls last) is the response, and the
    others are revisits that reference it. A null or empty URL is stored as `about:blank`. Record ids are derived from
    the page id, URL and payload, so rows that match on all three produce one record. Other columns are ignored. All
    records are timestamped with `captured_at`, which defaults to the current time.

    A frame is closed after the record that brings it to `frame_bytes`, and a bundle after the frame that brings its
    compressed size to `bundle_bytes`.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    bundles_dir = SharedPath(spark, f"{output_dir}/bundles")
    bundles_dir.make_folder()
    bundles_uri = bundles_dir.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            WarcRecord(*row) for batch in batches for row in iter_batch_rows(batch)
        )
        for bundle in batch_by_weight(
            _compress_frames(records, date, frame_bytes),
            lambda frame: len(frame[0]),
            bundle_bytes,
        ):
            name = _write_bundle(bundles_uri, [frame for frame, _ in bundle])
            entries = [
                (*ids, name, i, *span)
                for i, (_, metadata) in enumerate(bundle)
                for ids, span in metadata
            ]
            yield to_record_batch(entries, _INDEX)

    captures = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url"), utf8_bytes("html")
    )
    captures = captures.toDF("page_id", "url", "payload").withColumn(
        "record_id", _record_id()
    )
    with workspace(spark, "warc") as save:
        digest = make_row_udf("string", payload_digest)("payload").alias(
            "payload_digest"
        )
        digests = save(
            captures.select(
                "record_id",
                "page_id",
                F.length("payload").alias("payload_bytes"),
                digest,
            )
        )
        enriched = captures.join(
            _with_revisit_references(digests.distinct(), min_revisit_bytes), "record_id"
        )
        records = enriched.dropDuplicates(["record_id"]).select(*WarcRecord._fields)
        records.mapInArrow(write_partition, from_arrow_schema(_INDEX)).write.parquet(
            f"{output_dir}/index"
        )
    return WarcArchive(spark, output_dir)


def _record_id() -> Column:
    """Build a name-based UUID (version 3) from the page id, URL and payload."""
    digest = F.md5(
        F.concat(F.to_json(F.struct("page_id", "url")).cast("binary"), "payload")
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _with_revisit_references(digests: DataFrame, min_revisit_bytes: int) -> DataFrame:
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    grouped = with_group_aggregates(
        digests, "payload_digest", "record_id", first=(F.min, sort_key)
    )
    is_revisit = (F.col("first.record_id") != F.col("record_id")) & (
        F.col("payload_bytes") >= min_revisit_bytes
    )
    return grouped.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.when(is_revisit, F.col("first.record_id")).alias("refers_to_record"),
        F.when(is_revisit, F.col("first.page_id")).alias("refers_to"),
    )


def _compress_frames(
    records: Iterable[WarcRecord], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[tuple]]]:
    """Yield each compressed frame with the ids, offset and length of its records."""
    encoded = ((record, encode_record(record, date)) for record in records)
    for chunk in batch_by_weight(encoded, lambda pair: len(pair[1]), frame_bytes):
        offsets = itertools.accumulate((len(data) for _, data in chunk), initial=0)
        metadata = [
            (
                (record.record_id, record.page_id, record.refers_to_record),
                (offset, len(data)),
            )
            for (record, data), offset in zip(chunk, offsets)
        ]
        yield compress_frame(b"".join(data for _, data in chunk)), metadata


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_bundle(uri: str, frames: list[bytes]) -> str:
    fs, bundles_dir = _resolve_filesystem(uri)
    temp_path = f"{bundles_dir}/_{uuid.uuid4().hex}.tmp"
    digest = hashlib.sha256()
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for part in (*frames, build_seek_table(frames)):
            stream.write(part)
            digest.update(part)
    name = f"{digest.hexdigest()[:32]}.warc.zst"
    fs.move(temp_path, f"{bundles_dir}/{name}")
    return name


def _read_records_at_offsets(
    uri: str, requests: Iterable[tuple]
) -> Iterator[tuple[bytes, int | None]]:
    """Yield the record bytes and page id for each sorted (bundle, frame, offset, length, page id) request."""
    fs, bundles_dir = _resolve_filesystem(uri)
    for name, bundle_requests in itertools.groupby(
        requests, lambda request: request[0]
    ):
        with fs.open_input_file(f"{bundles_dir}/{name}") as file:
            bundle = SeekableFile(file)
            for frame_index, frame_requests in itertools.groupby(
                bundle_requests, lambda request: request[1]
            ):
                data = bundle.frame(frame_index)
                yield from (
                    (data[offset : offset + length], page_id)
                    for *_, offset, length, page_id in frame_requests
                )
