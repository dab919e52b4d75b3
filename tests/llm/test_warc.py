from __future__ import annotations

import base64
import hashlib
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.corpus import prose, write_corpus
from tidegauge.llm.queries import archived_pages
from tidegauge.llm.seekable_zstd import SeekableFile, compress_frame, build_seek_table
from tidegauge.llm.warc import write_archive
from tidegauge.llm.warc_records import (
    WarcRecord,
    decode_record,
    encode_record,
    payload_digest,
)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(0)
    # Synthetic test data: a payload and a URL that mimic WARC record headers.
    edge_cases = [
        (-5, "https://example.com/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n")
    ]
    edge_cases += [(-4, None, None), (-3, "", "")]
    texts = [
        *(prose(rng, 60, "east") for _ in range(40)),
        *["<p>the same page</p>"] * 20,
        prose(rng, 200_000),
    ]
    return edge_cases + [
        (100 - index, f"https://example.com/é {index}", text)
        for index, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    pages_df = frame(
        spark,
        "page_id long, url string, html string",
        [*pages, pages[5], (None, None, pages[5][2])],
    )
    archive_dir = str(tmp_path_factory.mktemp("archive") / "with space é")
    conflicting_columns_df = pages_df.selectExpr("*", "1 AS record_id", "2 AS payload")
    return write_archive(
        conflicting_columns_df,
        archive_dir,
        1,
        datetime(2024, 1, 2, tzinfo=UTC),
        frame_bytes=3000,
        bundle_bytes=4000,
    )


def test_duplicate_payloads_use_lowest_page_id_as_response(spark, pages, tmp_path):
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows_equal(
        archived_pages(spark, write_corpus(tmp_path, pages=pages)), expected
    )


def test_pages_round_trip_including_revisits(archive, pages):
    assert_rows_equal(
        archive.pages(),
        [*((page_id, html or "") for page_id, _, html in pages), (None, pages[5][2])],
    )


def test_fetches_records_by_id_and_does_not_deduplicate_payloads_below_min_size(
    archive, pages
):
    record_ids_df = (
        archive.index().filter("page_id < 0 OR page_id IS NULL").select("record_id")
    )
    assert_rows_equal(
        archive.records(record_ids_df).select(
            "page_id", "url", "record_type", "refers_to"
        ),
        [
            (-5, "https://example.com/%0D%0AWARC-Type:%20revisit", "response", None),
            (-4, "about:blank", "response", None),
            (-3, "about:blank", "response", None),
            (None, "about:blank", "revisit", pages[5][0]),
        ],
    )


def test_bundle_is_standard_zstd_with_independently_readable_frames(archive):
    index = archive.index().sort("bundle", "frame", "offset").collect()
    bundles = sorted(Path(archive.folder, "bundles").iterdir())
    assert len(bundles) > 1 and any(entry.frame and entry.offset for entry in index)
    for bundle in bundles:
        seekable = SeekableFile(io.BytesIO(bundle.read_bytes()))
        entries = [entry for entry in index if entry.bundle == bundle.name]
        records = [
            seekable.frame(entry.frame)[entry.offset :][: entry.length]
            for entry in entries
        ]
        assert [decode_record(record).record_id for record in records] == [
            entry.record_id for entry in entries
        ]
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        assert (
            decompressed == b"".join(records)
            and b"\r\nWARC-Date: 2024-01-02T00:00:00Z\r\n" in decompressed
        )


def test_rejects_corrupt_records_and_bundles():
    # Synthetic test data: an intentionally corrupted record and bundle.
    record = encode_record(
        WarcRecord(
            "urn:x", 1, "u", b"payload", 7, payload_digest(b"payload"), None, None
        ),
        "date",
    )
    for corrupted in (record.replace(b"payload", b"paylord"), record[:-1]):
        with pytest.raises(ValueError):
            decode_record(corrupted)
    bundle = compress_frame(record) + build_seek_table([compress_frame(record)])
    for corrupted in (b"", bundle[1:], bundle[:-1]):
        with pytest.raises(ValueError):
            SeekableFile(io.BytesIO(corrupted))
