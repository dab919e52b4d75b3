"""Exact substring deduplication using a distributed sparse suffix array.

1. Group the suffixes of each text into bundles around anchors (see `suffix_sort`). A bundle with a unique prefix (the
   leading bytes at its anchor) contains no duplicates. This check shuffles only hashes, so most text is never sorted.
2. Range-partition the remaining bundles with sampled splitters, by prefix and then by position, so that even a very
   frequent passage is spread across many buckets.
3. Sort each bucket with multikey quicksort and find duplicates from the longest common prefixes of adjacent entries.
4. Bundles with the same prefix as a splitter may have matches across that boundary. Split them into narrower bundles
   with longer prefixes and repeat steps 2 to 4 until no boundary bundles remain.

Hashes only select the candidates to sort: every reported byte lies in a window that was compared byte for byte.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidegauge.llm.rows import (
    ROW_KEY,
    attach,
    hint_shuffle_hash,
    select_keyed_texts,
    temp_column_name,
)
from tidegauge.llm.shared_keys import shared_keys
from tidegauge.llm.suffix_sort import WindowShape
from tidegauge.llm.texts import (
    evaluate_once,
    to_record_batch,
    make_row_udf,
    iter_batch_rows,
    utf8_bytes,
)
from tidegauge.llm.training import bounded_sample
from tidegauge.llm.workspace import persist_result, workspace

MIN_REPEAT_BYTES = 200
BUNDLES_PER_BUCKET = 15_000
MAX_RANGES = 8192

_SAMPLES_PER_RANGE = 24
_NARROWING = 8
_OVERFLOW = 4

# Each row is either a bundle beginning at `start` or, if `before` and `after` are null, a confirmed repeated span.
_WORK = pa.schema(
    [
        *((name, pa.int64()) for name in (*ROW_KEY, "start", "end")),
        ("before", pa.binary()),
        ("after", pa.binary()),
    ]
)


def with_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    name: str = "spans",
    bundles_per_bucket: int = BUNDLES_PER_BUCKET,
) -> DataFrame:
    """Add a column `name` to `documents` (`doc_id`, `text`) with the sorted, maximal spans of repeated bytes.

    A byte of the UTF-8 text is repeated if it lies in a substring of length `min_bytes` that also occurs elsewhere, in
    the same text or another. Matches never cross text boundaries. Spans are zero-based and half-open: [`start`, `end`).

    Every row counts as an occurrence regardless of its id, so duplicate rows match each other. Texts that are null,
    empty or shorter than `min_bytes` have no spans. An existing column called `name` is replaced; others pass through.
    """
    if bundles_per_bucket < 8:
        raise ValueError("a bucket must hold at least 8 bundles")
    shape = WindowShape.of_length(min_bytes)
    is_bundle = F.col("after").isNotNull()
    with workspace(documents.sparkSession, "suffixes") as checkpoint:
        work_df = checkpoint(
            _find_candidate_bundles(select_keyed_texts(documents), shape)
        )
        spans, bundles = work_df.where(~is_bundle), work_df.where(is_bundle)
        while count := bundles.count():
            work_df = checkpoint(
                _RangePartitioner.sampled(
                    bundles, shape, count, bundles_per_bucket
                ).compare(bundles)
            )
            spans = spans.union(work_df.where(~is_bundle))
            shape = WindowShape(shape.length, max(1, shape.width // _NARROWING))
            bundles = _split_bundles(work_df.where(is_bundle), shape)
        merge_udf = make_row_udf("array<struct<start: long, end: long>>", _merged)
        spans_by_text = spans.groupBy(*ROW_KEY).agg(
            F.collect_set(F.array("start", "end")).alias(name)
        )
        return attach(
            documents,
            hint_shuffle_hash(
                persist_result(
                    spans_by_text.withColumn(name, merge_udf(name)), "repeated_spans"
                )
            ),
            name,
        )


def remove_spans(text: str = "text", spans: str = "spans") -> Column:
    """Concatenate the bytes of `text` outside `spans`. A span boundary may split a multibyte character."""
    return make_row_udf(
        "binary",
        lambda data, row_spans: b"".join(_slices_outside_spans(data, row_spans)),
    )(utf8_bytes(text), spans)


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove every occurrence of a repeated span from `text`, including any character split by a span boundary.

    Documents left with only whitespace are dropped. Documents without repeats are unchanged, even if null or empty.
    """
    spans = temp_column_name("spans")
    has_spans = F.size(spans) > 0
    cleaned_text = make_row_udf("string", _remaining_text)(
        F.when(has_spans, utf8_bytes("text")), spans
    )
    annotated = with_repeated_spans(documents, min_bytes, spans)
    deduplicated = annotated.withColumn(
        "text", evaluate_once(F.when(has_spans, cleaned_text).otherwise(F.col("text")))
    )
    return deduplicated.where(~has_spans | F.col("text").isNotNull()).drop(spans)


def _slices_outside_spans(
    data: bytes, spans: Sequence[dict[str, int]]
) -> Iterator[bytes]:
    position = 0
    for span in spans:
        yield data[position : span["start"]]
        position = span["end"]
    yield data[position:]


def _remaining_text(data: bytes | None, spans: Sequence[dict[str, int]]) -> str | None:
    text = "".join(
        segment.decode(errors="ignore")
        for segment in _slices_outside_spans(data or b"", spans)
    )
    return text if text.strip() else None


def _merged(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _build_span_rows(spans: list[tuple]) -> list[tuple]:
    """Convert spans (*key, start, end) to `_WORK` rows, merging overlapping or adjacent spans within each text."""
    return [
        (*key, *span, None, None)
        for key, group in itertools.groupby(sorted(spans), lambda row: row[:2])
        for span in _merged(row[2:] for row in group)
    ]


def _deduplicate_bundles(bundles: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the bundles deduplicated by content, and the spans of all bundles that have a duplicate."""
    counts = Counter(bundle[4:] for bundle in bundles)
    distinct = {bundle[4:]: bundle for bundle in bundles}
    return list(distinct.values()), [
        bundle[:4] for bundle in bundles if counts[bundle[4:]] > 1
    ]


def _find_candidate_bundles(texts: DataFrame, shape: WindowShape) -> DataFrame:
    """Return `_WORK` rows for the bundles that share a prefix hash with another bundle."""

    def extract_capped_keys(data: bytes) -> np.ndarray:
        keys = np.sort(shape.anchors(data).keys)
        return np.append(keys[:2], keys[2:][keys[2:] != keys[:-2]])

    def iter_bundles(
        id_hash: int, owner: int, data: bytes, keys: list[int]
    ) -> Iterator[tuple]:
        anchors = shape.anchors(data)
        candidate_keys = set(keys)
        for anchor, start, end, key in zip(
            *(column.view(np.int64).tolist() for column in anchors)
        ):
            if key in candidate_keys:
                yield id_hash, owner, start, end, data[start:anchor], data[anchor:end]

    def extract_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = (
            bundle
            for batch in batches
            for row in iter_batch_rows(batch)
            for bundle in iter_bundles(*row)
        )
        for chunk in itertools.batched(bundles, _OVERFLOW * BUNDLES_PER_BUCKET):
            distinct, repeated_spans = _deduplicate_bundles(chunk)
            yield to_record_batch(distinct + _build_span_rows(repeated_spans), _WORK)

    total_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    shared_keys_df = shared_keys(
        texts, extract_capped_keys, 2 * total_bytes / shape.width
    )
    candidates = texts.join(
        hint_shuffle_hash(
            shared_keys_df.groupBy("owner").agg(F.collect_set("key").alias("keys"))
        ),
        "owner",
    )
    return candidates.select(*ROW_KEY, "data", "keys").mapInArrow(
        extract_bundles, from_arrow_schema(_WORK)
    )


def _sort_key(shape: WindowShape) -> Column:
    """Build a bundle's sort key: its prefix, followed by a hash of its position as a tiebreaker."""
    return F.concat(
        F.substring("after", 1, shape.leading),
        F.unhex(F.hex(F.xxhash64("owner", "start"))),
    )


@dataclass(frozen=True)
class _RangePartitioner:
    """Range-partitions bundles into buckets.

    Splitters come from a bounded sample, so there are fewer than `MAX_RANGES`. If more buckets are needed, each range
    is divided into `lanes` subpartitions by prefix hash; equal windows always map to the same lane.
    """

    shape: WindowShape
    splitters: list[bytes]
    lanes: int
    bucket_size: int

    @classmethod
    def sampled(
        cls, bundles: DataFrame, shape: WindowShape, count: int, bucket_size: int
    ) -> _RangePartitioner:
        n_buckets = math.ceil(count / bucket_size)
        n_ranges = min(n_buckets, MAX_RANGES)
        keys = bundles.select(_sort_key(shape).alias("key"))
        sample = sorted(
            bounded_sample(keys, n_ranges * _SAMPLES_PER_RANGE, "key", count)
            .toArrow()["key"]
            .to_pylist()
        )
        splitters = [
            sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample
        ]
        return cls(shape, splitters, math.ceil(n_buckets / n_ranges), bucket_size)

    def compare(self, bundles: DataFrame) -> DataFrame:
        """Return `_WORK` rows for repeated spans found within buckets and bundles that need cross-bucket comparison."""
        range_id_udf = make_row_udf(
            "int", lambda key: bisect.bisect(self.splitters, key)
        )
        lane = F.pmod(
            F.xxhash64(F.substring("after", 1, self.shape.leading)), F.lit(self.lanes)
        )
        bucketed = bundles.withColumn(
            "bucket", lane * MAX_RANGES + range_id_udf(_sort_key(self.shape))
        )
        boundaries = {splitter[: self.shape.leading] for splitter in self.splitters}

        def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in iter_batch_rows(batch.select(_WORK.names))
            )
            max_rows, is_oversized = _OVERFLOW * self.bucket_size, False
            # A bucket too large for memory is sorted in chunks, so all its bundles count as boundary bundles.
            for chunk in itertools.batched(rows, max_rows):
                is_oversized |= len(chunk) == max_rows
                distinct, repeated_spans = _deduplicate_bundles(chunk)
                pending = [
                    row
                    for row in distinct
                    if is_oversized or row[5][: self.shape.leading] in boundaries
                ]
                yield to_record_batch(
                    pending
                    + _build_span_rows(repeated_spans + self._repeats_among(distinct)),
                    _WORK,
                )

        return bucketed.groupBy("bucket").applyInArrow(
            sort_bucket, from_arrow_schema(_WORK)
        )

    def _repeats_among(self, bundles: list[tuple]) -> list[tuple]:
        left_extents, right_extents = self.shape.repeated_reach(
            [row[4] for row in bundles], [row[5] for row in bundles]
        )
        return [
            (id_hash, owner, start + len(before) - left, start + len(before) + right)
            for (id_hash, owner, start, _, before, _), left, right in zip(
                bundles, left_extents.tolist(), right_extents.tolist()
            )
            if right
        ]


def _split_bundles(bundles: DataFrame, shape: WindowShape) -> DataFrame:
    """Split bundles by window offset into bundles of the narrower `shape`, shifting their anchors to the left."""
    min_offset = shape.length - F.length("after")
    max_offset = F.length("before")
    shifts = F.sequence(
        min_offset - min_offset % shape.width, max_offset, F.lit(shape.width)
    )
    shift = F.col("shift")
    data = F.concat("before", "after")
    start = max_offset - F.least(max_offset, shift + shape.width - 1)
    anchor = max_offset - shift
    end = max_offset + shape.length - F.greatest(min_offset, shift)
    return bundles.withColumn("shift", F.explode(shifts)).select(
        *ROW_KEY,
        (F.col("start") + start).alias("start"),
        (F.col("start") + end).alias("end"),
        data.substr(start + 1, anchor - start).alias("before"),
        data.substr(anchor + 1, end - anchor).alias("after"),
    )
