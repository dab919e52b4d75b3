from __future__ import annotations

import json
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows, fetch_sql_rows
from tests.helpers import at, frame
from tests.odd_tables import INFINITY, LABELS, NAN
from tidegauge.queries import outputs, sql
from tidegauge.queries.streams import STREAM_UPDATE_SQL
from tidegauge.queries.topic_jobs import profile_job_documents
from tidegauge.session import session_settings
from tidegauge.settings import FILE_FORMATS
from tidegauge.sinks.console import ConsoleSink
from tidegauge.sinks.files import FileFormat
from tidegauge.sinks.keyed_table import (
    UpsertTableSink,
    add_up,
    prefer_new,
    prefer_stored,
)
from tidegauge.sinks.search_index import BulkFileSink, document_id
from tidegauge.sinks.versions import ChangeLogSink, SnapshotSink

METRIC_SCHEMA = "window_start timestamp, country string, n bigint"
KEYS = ["window_start", "country"]
HOURS_PER_WEEK = 24 * 7


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_format_round_trip_is_lossless(spark, tmp_path, file_format):
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 58, 999999, UTC),
        datetime(9998, 1, 1, 0, 0, 0, 1, UTC),
    ]
    numbers = [None, NAN, INFINITY, -INFINITY, 0.1 + 0.2, 1e-300]
    texts = [
        *LABELS,
        "\r",
        "a\rb",
        "ends\n",
        'nul\0"',
        '"',
        '"quoted"',
        '\\"',
        "\\N",
        "\ufeffmark",
        "x" * 70_000,
    ]
    rows = [
        (
            text,
            timestamps[i % 3],
            numbers[i % 6],
            Decimal("-0.10"),
            date(2024, 2, 29),
            texts[-i],
        )
        for i, text in enumerate(texts)
    ]
    input_df = frame(
        spark,
        "a string, b timestamp, c double, d decimal(9,2), e date, `f.g` string",
        rows,
    )
    sink = SnapshotSink(spark, str(tmp_path), input_df.schema, FileFormat(file_format))
    sink.write(input_df, 0)
    assert_rows_equal(sink.read(), rows)


def test_failed_write_preserves_previous_snapshot_and_can_be_retried(spark, tmp_path):
    sink = SnapshotSink(spark, str(tmp_path), spark.range(0).schema)
    sink.write(spark.range(2), 0)
    with pytest.raises((PySparkException, Py4JJavaError)):
        sink.write(
            spark.range(50).selectExpr("if(id = 49, raise_error('broken'), id) AS id"),
            1,
        )
    assert_rows_equal(sink.read(), [(0,), (1,)])
    sink.write(spark.range(7, 8), 1)
    assert_rows_equal(sink.read(), [(7,)])


def test_snapshot_sink_deletes_only_versions_it_wrote(spark, tmp_path):
    SnapshotSink(spark, str(tmp_path), spark.range(0).schema).write(spark.range(1), 0)
    (tmp_path / "notes.txt").write_text("not ours")
    sink = SnapshotSink(spark, str(tmp_path), spark.range(0).schema)
    for version in (1, 2, 9, 10):
        sink.write(spark.range(version, version + 1), version)
    assert_rows_equal(sink.read(), [(10,)])
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        *(f"output_version={n}" for n in (0, 9, 10)),
    }
    assert [folder.split("/")[-2] for folder in sink.superseded()] == [
        "output_version=0",
        "output_version=9",
    ]


def test_partitioned_change_log_writes_are_idempotent(spark, tmp_path):
    df = frame(spark, METRIC_SCHEMA, [(at(0), "a/b c", 1), (at(0), "007", 2)])
    sink = ChangeLogSink(
        spark, str(tmp_path), df.schema, FileFormat("json", partition_by=["country"])
    )
    for version in (0, 1, 1):
        sink.write(df, version)
    assert_rows_equal(
        sink.history(),
        [(*row, version) for row in collect_sorted_rows(df) for version in (0, 1)],
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_upsert_matches_null_keys_and_writes_only_incoming_rows(
    spark, tmp_path, file_format
):
    initial_df = frame(
        spark,
        METRIC_SCHEMA,
        [
            (at(0), None, 1),
            (at(0), "", 2),
            (at(0), "null", 3),
            (at(HOURS_PER_WEEK), None, 4),
        ],
    )
    updates_df = frame(
        spark, METRIC_SCHEMA, [(at(0), None, None), (at(-HOURS_PER_WEEK), "new", 6)]
    )
    sink = UpsertTableSink(
        spark, str(tmp_path), initial_df.schema, KEYS, FileFormat(file_format)
    )
    for version, batch_df in [
        (0, initial_df),
        (1, updates_df),
        (1, updates_df),
        (2, updates_df.limit(0)),
    ]:
        sink.write(batch_df, version)
    expected = [
        (at(0), None, None),
        (at(0), "", 2),
        (at(0), "null", 3),
        (at(HOURS_PER_WEEK), None, 4),
        (at(-HOURS_PER_WEEK), "new", 6),
    ]
    assert_rows_equal(sink.read(), expected)
    assert sink.versions() == [0, 1] and sink.batches(1).count() == 2


@pytest.mark.parametrize("compact_after", [2, 100])
def test_merge_rules_combine_stored_and_new_values_with_or_without_compaction(
    spark, tmp_path, compact_after
):
    schema_ddl = "window_start timestamp, first int, last int, total int"
    rules = {"first": prefer_stored, "last": prefer_new, "total": add_up}
    schema = frame(spark, schema_ddl, []).schema
    sink = UpsertTableSink(
        spark,
        str(tmp_path),
        schema,
        ["window_start"],
        rules=rules,
        compact_after=compact_after,
    )
    sink.write(frame(spark, schema_ddl, [(at(HOURS_PER_WEEK), 9, 9, 9)]), 0)
    for version, value in enumerate([None, 1, 2, 3, None], start=1):
        sink.write(frame(spark, schema_ddl, [(at(0), value, value, value)]), version)
    assert_rows_equal(sink.read(), [(at(0), 1, 3, 6), (at(HOURS_PER_WEEK), 9, 9, 9)])


def test_compaction_limits_version_count_without_rewriting_large_history(
    spark, tmp_path
):
    history_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS n")
    sink = UpsertTableSink(
        spark, str(tmp_path), history_df.schema, ["id"], compact_after=3
    )
    sink.write(history_df, 0)
    for version in (*range(1, 10), 9):
        sink.write(
            frame(spark, "id bigint, n bigint", [(version % 2, version)]), version
        )
    assert sink.versions() == [0, 7, 8, 9] and sink.batches(9).count() == 2
    assert [folder.split("/")[-2] for folder in sink.superseded()] == [
        "output_version=7",
        "output_version=8",
    ]
    assert sink.read().count() == 20_000
    assert_rows_equal(sink.read().filter("id < 2"), [(0, 8), (1, 9)])


def test_document_ids_depend_only_on_job_name_and_key(spark):
    df = frame(
        spark,
        METRIC_SCHEMA,
        [(at(hours), country, 1) for hours in (0, 4) for country in LABELS],
    )

    def collect_ids(df, job_name):
        return {row[0] for row in df.select(document_id(job_name, KEYS)).collect()}

    baseline_ids = collect_ids(df, "a")
    assert len(baseline_ids) == 2 * len(LABELS) and baseline_ids.isdisjoint(
        collect_ids(df, "b")
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_ids(df.withColumn("n", F.lit(2)), "a") == baseline_ids


def test_bulk_files_pair_documents_with_actions_and_last_write_wins(spark, tmp_path):
    def build_documents(*rows):
        return (
            frame(spark, METRIC_SCHEMA, rows)
            .select("*", document_id("job", KEYS))
            .coalesce(1)
        )

    sink = BulkFileSink(
        spark,
        str(tmp_path / "new"),
        frame(spark, METRIC_SCHEMA, []).schema,
        "a/b",
        "update",
    )
    action_like_value = '\n{"index":{"_index":'
    sink.write(build_documents((at(0), None, None), (at(0), action_like_value, 1)), 0)
    [file] = tmp_path.rglob("part-*")
    action, document, *remaining = map(json.loads, file.read_text().splitlines())
    assert (
        action
        == {"index": {"_index": "a", "_type": "b", "_id": action["index"]["_id"]}}
        and len(remaining) == 2
    )
    assert document == {"window_start": 1704067200000, "country": None, "n": None}
    sink.write(build_documents((at(0), None, 5)), 1)
    assert_rows_equal(sink.read(), [(at(0), None, 5), (at(0), action_like_value, 1)])


def test_bulk_files_are_read_correctly_across_input_splits(spark, tmp_path):
    df = spark.range(300, numPartitions=1)
    sink = BulkFileSink(spark, str(tmp_path), df.schema, "metrics", "complete")
    sink.write(df.select("*", document_id("job", ["id"])), 0)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "311"}):
        assert_rows_equal(sink.read(), collect_sorted_rows(df))


def test_search_index_documents_contain_profile_metrics(spark, tables):
    expected_sql = f"""SELECT 'model/metrics', epoch_ms(window_start), epoch_ms(window_end), country, count(id),
                          max(quantity), (country IS NULL)::INTEGER + (max(quantity) IS NULL)::INTEGER
                   FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY window_start, window_end, country"""
    rows = collect_sorted_rows(outputs.sink_search_index(spark, tables))
    assert len({row[0] for row in rows}) == len(rows)
    assert_rows_equal([row[1:] for row in rows], fetch_sql_rows(tables, expected_sql))


def test_profile_job_documents_nest_window_and_keep_null_fields(spark, awkward_tables):
    rows = collect_sorted_rows(profile_job_documents(spark, awkward_tables))
    for (
        document,
        start,
        end,
        country,
        count,
        distinct_ids,
        distinct_quantities,
        paths,
    ) in rows:
        expected_fields = {
            "country": country,
            "count": count,
            "countUniqueId": distinct_ids,
            "countUniqueQty": distinct_quantities,
        }
        assert json.loads(document) == {
            "window": {"start": start, "end": end},
            **expected_fields,
        }
        assert paths == (
            "/count",
            "/countUniqueId",
            "/countUniqueQty",
            "/country",
            "/window/end",
            "/window/start",
        )
    expected_sql = f"""SELECT epoch_ms(window_start), epoch_ms(window_end), country, count(id)
                   FROM {sql.windowed(sql.MESSAGES)} WHERE {sql.is_closed(sql.MESSAGES)} GROUP BY ALL"""
    assert_rows_equal(
        [row[1:5] for row in rows], fetch_sql_rows(awkward_tables, expected_sql)
    )


def test_console_sink_prints_and_returns_all_rows_for_each_batch(
    spark, recorded_tables, capsys
):
    rows = collect_sorted_rows(outputs.sink_console(spark, recorded_tables))
    expected_sql = f"SELECT delivery_no - 1, * EXCLUDE (delivery_no, max_quantity) FROM ({STREAM_UPDATE_SQL})"
    assert_rows_equal(rows, fetch_sql_rows(recorded_tables, expected_sql))
    stdout = capsys.readouterr().out
    assert stdout.count(", refresh ") == len({row[0] for row in rows})
    assert len(re.findall(r"^\|\d{4}-", stdout, re.MULTILINE)) == len(rows)


def test_console_sink_with_row_limit_reports_total_row_count(spark, tmp_path, capsys):
    df = spark.range(100, 130)
    ConsoleSink(
        "watch", SnapshotSink(spark, str(tmp_path), df.schema), ["id"], row_limit=2
    ).write(df, 0)
    assert (
        capsys.readouterr().out
        == "watch, refresh 0: 2 of 30 rows\n+---+\n|id |\n+---+\n|100|\n|101|\n+---+\n"
    )
