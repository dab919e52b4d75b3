from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests.compare import assert_rows_equal
from tests.helpers import at, frame
from tidegauge.operators.offsets import find_offset_gaps
from tidegauge.record_types import TRANSACTION
from tidegauge.streaming.quarantine import LandingZone, classify_messages


@pytest.mark.parametrize("stretch", [1, 7, 64, 1_000_000])
def test_offset_gaps_are_not_split_at_bucket_boundaries(spark, stretch):
    rng = random.Random(stretch)
    offsets_by_partition = {
        0: sorted(rng.sample(range(1000), 900)),
        1: sorted(rng.sample(range(-500, 5000), 40)),
        2: [63, 64, 127, 129, 2**40],
        3: [5],
    }
    rows = [
        ("t", partition, offset)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    expected = [
        (
            "t",
            partition,
            prev_offset + 1,
            next_offset - 1,
            next_offset - prev_offset - 1,
        )
        for partition, offsets in offsets_by_partition.items()
        for prev_offset, next_offset in pairwise(offsets)
        if next_offset > prev_offset + 1
    ]
    records_df = frame(
        spark, "topic string, partition_no int, msg_offset bigint", rows + rows[::9]
    )
    assert_rows_equal(find_offset_gaps(records_df, stretch), expected)


def test_parses_usable_messages_and_quarantines_others_as_raw_bytes(
    spark, tmp_path, monkeypatch
):
    # Synthetic test data: all payloads except the first are intentionally invalid.
    payloads = [
        b'{"timeField":1704067200000,"amount":2}',
        b'{"timeField":1704067200000,"amount":"2"}',
    ]
    payloads += [b'{"amount":2}', b"\xff{", b" \n", None]
    record_type = TRANSACTION.only("time_field", "amount")
    messages_df = frame(
        spark, "msg_offset bigint, msg_value binary", enumerate(payloads)
    )
    classified_df = classify_messages(
        messages_df, record_type, "time_field", ["msg_offset"]
    )
    landing_zone = LandingZone(spark, str(tmp_path), classified_df.schema, record_type)
    monkeypatch.setattr(type(classified_df), "persist", None)
    landing_zone.write(classified_df, 0)
    landing_zone.write(classified_df, 0)
    assert_rows_equal(
        landing_zone.records().drop("quarantined"),
        [(0, "ok", at(0), 2.0), (1, "mistyped", at(0), None)],
    )
    statuses = {2: "no_time", 3: "malformed", 4: "empty", 5: "empty"}
    assert_rows_equal(
        landing_zone.quarantine(),
        [
            (offset, status, payloads[offset], True)
            for offset, status in statuses.items()
        ],
    )
    assert sorted(path.name for path in tmp_path.glob("*/*/quarantined=*")) == [
        "quarantined=false",
        "quarantined=true",
    ]
