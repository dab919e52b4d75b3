"""Tests for the standard job with fake Kafka and Elasticsearch connectors, so no server is needed."""

from __future__ import annotations

import json
import socket
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from tests.compare import assert_rows_equal
from tests.helpers import FileStreamHarness
from tidegauge import Output, SettingError, State, load_job, open_job, run_job
from tidegauge.plans import destinations
from tidegauge.plans.profile import Result
from tidegauge.sinks import search_index
from tidegauge.sinks.search_index import connector_options, index_is_reachable
from tidegauge.sources import topics
from tidegauge.sources.topics import kafka_options

HOUR_MILLIS = 3_600_000
BASE_TIME_MILLIS = 1_704_067_200_000


def kafka_stand_in(messages_by_topic):
    """Return a fake data source with the schema of Spark's Kafka connector that emits one message per read."""

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.rows = [
                (None, value, topic, 0, offset, None, 1)
                for offset, value in enumerate(messages_by_topic[topic])
            ]

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": min(start["offset"] + 1, len(self.rows))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(self.rows[start["offset"] : end["offset"]])

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return """key binary, value binary, topic string, partition int, offset long, timestamp timestamp,
                      timestampType int"""

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options["subscribe"])

    return FakeKafkaDataSource


def test_standard_job_streams_from_topic_to_index_until_stopped(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    messages = [
        json.dumps(
            {"id": "a", "timeField": BASE_TIME_MILLIS + hours * HOUR_MILLIS}
        ).encode()
        for hours in (1, 2, 5)
    ]
    session.dataSource.register(kafka_stand_in({"models": messages}))
    monkeypatch.setattr(topics, "CONNECTOR", "kafka_stand_in")
    # Use Parquet to capture the rows that would go to the Elasticsearch connector.
    monkeypatch.setattr(search_index, "index_is_reachable", lambda *_: True)
    monkeypatch.setattr(search_index, "CONNECTOR", "parquet")
    job = load_job("job1")
    options = {"es.nodes": "search.invalid", "path": str(tmp_path / "sent")}
    job = replace(job, output=replace(job.output, options=options), state=State(1))

    with ThreadPoolExecutor(max_workers=1) as pool:
        job_future = pool.submit(
            open_job(session, job.under(str(tmp_path))).run_forever
        )
        window_close_commit = tmp_path / "checkpoint/metrics/commits/3"
        deadline = time.monotonic() + 120
        while (
            not (window_close_commit.exists() or job_future.done())
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        still_running = not job_future.done()
        for query in session.streams.active:
            query.stop()
        job_future.result()

    sent_df = spark.read.parquet(str(tmp_path / "sent"))
    assert still_running and len(sent_df.first()["_doc_id"]) == 64
    assert_rows_equal(
        sent_df.drop("_doc_id"),
        [
            (
                (
                    BASE_TIME_MILLIS - 8 * HOUR_MILLIS,
                    BASE_TIME_MILLIS + 4 * HOUR_MILLIS,
                ),
                None,
                2,
                1,
                0,
            )
        ],
    )


def test_standard_job_subscribes_from_latest_offsets_and_tolerates_data_loss():
    source = load_job("job1").source
    assert kafka_options(source) == {
        "kafka.bootstrap.servers": "localhost:9092",
        "subscribe": "models",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert kafka_options(source, streaming=False)["startingOffsets"] == "earliest"


def test_connector_options_auto_create_index_keep_nulls_and_write_by_id():
    assert connector_options(
        "model/metrics", {"es.nodes": "search.invalid", "es.port": "9201"}
    ) == {
        "es.nodes": "search.invalid",
        "es.port": "9201",
        "es.index.auto.create": "true",
        "es.spark.dataframe.write.null": "true",
        "es.nodes.wan.only": "true",
        "es.resource": "model/metrics",
        "es.mapping.id": "_doc_id",
        "es.mapping.exclude": "_doc_id",
    }


def test_index_is_reachable_requires_connector_and_one_live_node(spark, monkeypatch):
    options = {"es.nodes": "first.invalid, https://second.invalid:9443"}
    mock_connect = Mock(side_effect=[OSError, Mock()])
    monkeypatch.setattr(socket, "create_connection", mock_connect)
    monkeypatch.setattr(search_index, "CONNECTOR", "not.installed")
    assert not index_is_reachable(spark, options)
    monkeypatch.setattr(search_index, "_has_connector", lambda _: True)
    assert index_is_reachable(spark, options)
    assert [call.args[0] for call in mock_connect.call_args_list] == [
        ("first.invalid", 9200),
        ("second.invalid", 9443),
    ]


def test_rejects_unreachable_index_without_fallback_path(spark):
    output = Output("es", target="metrics", options={"es.nodes": "search.invalid"})
    with pytest.raises(SettingError, match="no index is reachable"):
        destinations.create_sink(Result(spark.range(1), []), output, "job")


def test_index_receives_each_window_exactly_once_after_outage(
    spark, tmp_path, monkeypatch, caplog
):
    inbox = FileStreamHarness(tmp_path)
    sent_path = tmp_path / "sent"
    # Use Parquet to capture the rows that would go to the Elasticsearch connector.
    monkeypatch.setattr(search_index, "CONNECTOR", "parquet")
    job = inbox.job(
        output=Output(
            "es",
            target="metrics",
            options={"es.nodes": "search.invalid", "path": str(sent_path)},
        )
    )
    pending_counts = []
    for hours, is_reachable in [
        ([1, 5], False),
        ([9], False),
        ([13], True),
        ([17], False),
        ([18], True),
    ]:
        monkeypatch.setattr(
            search_index, "index_is_reachable", Mock(return_value=is_reachable)
        )
        inbox.deliver(*hours)
        pending_counts.append(run_job(spark, job).read().count())
    assert pending_counts == [1, 2, 0, 1, 0] and "waits in files" in caplog.text
    received_df = spark.read.parquet(str(sent_path)).select("window_end", "n")
    assert_rows_equal(
        received_df,
        [
            (BASE_TIME_MILLIS + end * HOUR_MILLIS, count)
            for end, count in [(4, 1), (8, 2), (12, 3), (16, 3)]
        ],
    )
