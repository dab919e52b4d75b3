"""Tests that stored metrics stay correct after reruns and partial failures."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows, fetch_sql_rows
from tests.helpers import at, frame
from tests.odd_tables import write_tables
from tidegauge.functions.windows import DAILY_WINDOWS, Windows
from tidegauge.jobs.incremental import IncrementalProfile
from tidegauge.jobs.index_upkeep import StoredIndex, repair_index
from tidegauge.jobs.late_repair import RepairableMetrics
from tidegauge.jobs.recovery import OFFSET_COLUMNS, RecoverableProfile
from tidegauge.queries.upkeep import (
    INDEX_REPAIR_SQL,
    METRICS_INDEX,
    index_missing_windows,
)
from tidegauge.record_types import TRANSACTION
from tidegauge.sinks.keyed_table import UpsertTableSink
from tidegauge.sources.tables import read_table
from tidegauge.streaming.quarantine import LandingZone, classify_messages

RECORD_SCHEMA = "time timestamp, country string, id string, amount float"


@pytest.fixture
def open_profile(spark, tmp_path):
    schema = frame(spark, RECORD_SCHEMA, []).schema
    windows = Windows.of("8 hours", "4 hours")
    sums = {"ids": F.expr("int(id IS NOT NULL)"), "amount": F.col("amount")}
    return lambda: IncrementalProfile(
        spark, str(tmp_path), schema, "time", windows, ["country"], sums
    )


def test_incremental_merge_is_idempotent(spark, open_profile):
    load_df = frame(spark, RECORD_SCHEMA, [(at(1), None, "a", 1.0)])
    profile = open_profile()
    assert [profile.merge(load_df, load_id) for load_id in (1, 2, 3, 4, 1, 4)] == [
        True
    ] * 4 + [False] * 2
    assert profile.merge(load_df.limit(0), 5)
    assert open_profile().loads_done() == [1, 2, 3, 4, 5]
    assert_rows_equal(
        profile.read(),
        [(at(start), at(start + 8), None, 4, 4.0, 1, 4) for start in (-4, 0)],
    )
    with pytest.raises(ValueError, match="too late"):
        profile.merge(load_df, 0)


def test_merge_reads_only_affected_ledger_partitions(spark, open_profile, tmp_path):
    profile = open_profile()
    profile.merge(
        frame(
            spark, RECORD_SCHEMA, [(at(1), "A", "a", 1.0), (at(9000), "A", "a", 1.0)]
        ),
        1,
    )
    # Deliberately corrupt the ledger partition of the earlier windows so that the test fails if it is read.
    for file in min(tmp_path.glob("ledger/*/*/_block=*")).glob("part-*"):
        file.write_text("not Parquet")
    profile.merge(frame(spark, RECORD_SCHEMA, [(at(9000), "A", "a", 1.0)]), 2)
    assert_rows_equal(
        profile.read().select("ids", "unique_ids"), [(1, 1), (1, 1), (2, 1), (2, 1)]
    )


def test_merge_resumes_after_partial_failure(spark, open_profile, monkeypatch):
    first_df = frame(
        spark, RECORD_SCHEMA, [(at(1), "A", "a", 1.0), (at(1), "B", "a", None)]
    )
    second_df = frame(
        spark, RECORD_SCHEMA, [(at(5), "A", "a", 2.0), (at(5), "A", "b", 6.0)]
    )
    open_profile().merge(first_df, 1)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(UpsertTableSink, "write", None)
        open_profile().merge(second_df, 2)
    resumed = open_profile()
    with pytest.raises(ValueError, match="load 2 stopped half-way"):
        resumed.merge(second_df, 3)
    assert resumed.loads_done() == [1] and resumed.merge(second_df, 2)
    assert_rows_equal(
        resumed.read().drop("window_end"),
        [
            (at(-4), "A", 1, 1.0, 1, 1),
            (at(0), "A", 3, 9.0, 2, 2),
            (at(4), "A", 2, 8.0, 2, 1),
            (at(-4), "B", 1, None, 1, 1),
            (at(0), "B", 1, None, 1, 1),
        ],
    )


def test_replay_recovers_messages_once_and_keeps_invalid_ones_quarantined(
    spark, tmp_path, monkeypatch
):
    def build_classified_messages(start_offset, *records):
        payloads = [
            json.dumps({"id": record_id, "timeField": time}).encode()
            for record_id, time in records
        ]
        rows = [
            (0, offset, payload)
            for offset, payload in enumerate(payloads, start_offset)
        ]
        messages = frame(
            spark, "partition_no int, msg_offset bigint, msg_value binary", rows
        )
        return classify_messages(messages, TRANSACTION, "time_field", OFFSET_COLUMNS)

    def reopen_profile():
        return RecoverableProfile(
            spark,
            f"{tmp_path}/profile",
            landing,
            "time_field",
            DAILY_WINDOWS,
            ["country"],
        )

    millis = int(at(1).timestamp() * 1000)
    lenient_type = replace(TRANSACTION, time_form="any")
    first_df = build_classified_messages(
        0,
        ("a", millis),
        ("a", millis * 1000),
        ("b", "2024-01-01T03:00:00+02:00"),
        ("c", "soon"),
    )
    landing = LandingZone(spark, f"{tmp_path}/landing", first_df.schema, TRANSACTION)
    landing.write(first_df, 0)
    reopen_profile().catch_up()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(UpsertTableSink, "write", None)
        reopen_profile().replay(lenient_type)
    reopen_profile().replay(lenient_type)
    assert_rows_equal(reopen_profile().read(), [(at(0), at(24), None, 3, 2, 2)])
    landing.write(build_classified_messages(4, ("b", millis), ("d", millis * 1000)), 1)
    reopen_profile().replay(lenient_type)
    assert_rows_equal(reopen_profile().read(), [(at(0), at(24), None, 5, 3, 3)])
    assert_rows_equal(
        reopen_profile().quarantine().select("msg_offset", "msg_value"),
        [(3, b'{"id": "c", "timeField": "soon"}')],
    )


def test_repair_overrides_streamed_metrics_regardless_of_retries(spark, tmp_path):
    schema = "window_start timestamp, country string, n bigint"
    streamed_df = frame(spark, schema, [(at(0), None, 1), (at(0), "A", 2)])
    recomputed_df = frame(
        spark, schema, [(at(0), None, 3), (at(0), "A", 2), (at(0), "B", 4)]
    )
    store = RepairableMetrics(
        spark, str(tmp_path), streamed_df.schema, ["window_start", "country"]
    )
    store.write(streamed_df, 0)
    store.repair(recomputed_df)
    store.repair(recomputed_df)
    store.write(streamed_df, 0)
    expected = [
        (at(0), None, 3, 1, "updated"),
        (at(0), "A", 2, 2, "kept"),
        (at(0), "B", 4, None, "inserted"),
    ]
    assert_rows_equal(store.read(), expected)


def test_repair_index_lists_exactly_the_superseded_documents(
    spark, awkward_tables, tmp_path
):
    repaired = repair_index(
        read_table(spark, awkward_tables, "index_documents"),
        METRICS_INDEX,
        str(tmp_path),
    )
    expected_sql = f"SELECT doc_id FROM index_documents EXCEPT SELECT doc_id FROM ({INDEX_REPAIR_SQL})"
    assert_rows_equal(repaired.superseded, fetch_sql_rows(awkward_tables, expected_sql))


def test_repeated_index_upsert_leaves_metrics_unchanged(
    spark, awkward_tables, tmp_path
):
    documents = read_table(spark, awkward_tables, "index_documents")
    index = StoredIndex(spark, str(tmp_path), documents.schema, METRICS_INDEX)
    index.load(documents)
    metrics = documents.filter("country IS NULL").selectExpr(
        "'job1' AS job_name",
        *METRICS_INDEX.keys[1:],
        *(f"99L AS {name}" for name in METRICS_INDEX.figures),
    )
    first_result = collect_sorted_rows(index.upsert(metrics.distinct()))
    second_result = collect_sorted_rows(index.upsert(metrics.distinct()))
    assert [row[:-1] for row in second_result] == [row[:-1] for row in first_result]
    assert {(row[4] == 99, row[-1]) for row in second_result} == {
        (True, "replaced"),
        (False, "kept"),
    }


def test_missing_windows_are_detected_per_country(spark, tmp_path):
    starts_by_country = {"A": (0, 4, 8, 12), None: (0, 0, 12)}
    documents = [
        {"job_name": "job", "country": country, "window_start": at(hours)}
        for country, starts in starts_by_country.items()
        for hours in starts
    ]
    missing_df = index_missing_windows(
        spark, write_tables(tmp_path, index_documents=documents)
    )
    assert_rows_equal(missing_df, [("job", None, at(4), at(12), 2)])
