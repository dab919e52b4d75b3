from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.helpers import FailAfterWriteSink, FileStreamHarness, at
from tests.odd_tables import write_tables
from tidegauge import (
    Crosstab,
    Job,
    Output,
    Profile,
    RecordType,
    SettingError,
    Source,
    State,
    apply_profile,
    load_job,
    open_job,
    run_job,
)
from tidegauge.functions.windows import Windows
from tidegauge.jobs.stream import replay_job
from tidegauge.plans.distinct import plan_value_stream
from tidegauge.queries import streams
from tidegauge.record_types import TRANSACTION
from tidegauge.settings import METRICS, STATS
from tidegauge.sinks.base import consume_batch
from tidegauge.sinks.keyed_table import UpsertTableSink
from tidegauge.sources.reader import read_records, stream_records
from tidegauge.streaming.monitors import LatenessMonitor
from tidegauge.streaming.runner import Flow, Runner


@pytest.fixture
def inbox(tmp_path):
    return FileStreamHarness(tmp_path)


def list_data_files(folder):
    return sorted(Path(folder).rglob("part-*"))


@pytest.mark.parametrize(
    "aggregate", ["count(*) AS n", "count(DISTINCT time_field) AS n"]
)
def test_late_events_are_dropped_per_window_across_restarts(spark, inbox, aggregate):
    first_window = [(at(-8), at(4), 2)]
    later_windows = [(at(-4), at(8), 4), (at(0), at(12), 4)]
    steps = [
        ([1, 3], []),
        ([4.5], first_window),
        ([2], first_window),
        ([12.5], first_window + later_windows),
        ([2.5], first_window + later_windows),
    ]
    for hours, closed_windows in steps:
        inbox.deliver(*hours)
        assert_rows_equal(run_job(spark, inbox.job(aggregate)).read(), closed_windows)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_restart_without_new_input_is_noop(spark, inbox, file_format):
    job = inbox.job(output=Output(file_format))
    inbox.deliver(1, 20)
    rows = collect_sorted_rows(run_job(spark, job).read())
    files = list_data_files(job.output.path)
    restarted_runner = open_job(spark, job)
    assert restarted_runner.run_available() == {METRICS: []}
    assert (
        len(rows) == 3
        and collect_sorted_rows(restarted_runner.read()) == rows
        and list_data_files(job.output.path) == files
    )


@pytest.mark.parametrize(
    ("output", "aggregate", "failing_batch"),
    [
        (Output("es", target="metrics"), "count(*) AS n", 1),
        (Output("json", layout="table"), "count(*) AS n", 1),
        (Output("parquet", "update"), "count(*) AS n", 0),
        (Output("orc", "complete"), "count(*) AS n", 0),
        (Output("parquet"), "count(DISTINCT time_field) AS n", 0),
        (Output("parquet"), "count(DISTINCT time_field) AS n", 1),
        (Output("parquet", "update"), "count(DISTINCT time_field) AS n", 0),
        (
            Output("parquet", "complete"),
            "count(DISTINCT time_field, id IS NULL) AS n",
            0,
        ),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, inbox, output, aggregate, failing_batch
):
    job = inbox.job(aggregate, output=output)
    inbox.deliver(1, 3, 5)
    flow = open_job(spark, job).flows[METRICS]
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        Runner(
            {METRICS: replace(flow, sink=FailAfterWriteSink(flow.sink, failing_batch))}
        ).run_available()
    inbox.deliver(6, 100)
    result_df = run_job(spark, job).read()
    assert_rows_equal(
        result_df.filter(result_df.window_start < at(50)).select("window_end", "n"),
        [(at(4), 2), (at(8), 4), (at(12), 4), (at(16), 2)],
    )


def test_failure_before_emit_does_not_reopen_window(spark, inbox):
    job = inbox.job(output=Output("parquet", layout="log"))
    inbox.deliver(1, 5)
    flow = open_job(spark, job).flows[METRICS]
    with pytest.raises(StreamingQueryException):
        Runner(
            {METRICS: replace(flow, sink=FailAfterWriteSink(flow.sink, 0))}
        ).run_available()
    inbox.deliver(2)
    assert_rows_equal(run_job(spark, job).read(), [(at(-8), at(4), 1)])


@pytest.mark.parametrize("on_disk", [False, True])
def test_batch_recomputed_after_executor_loss_is_not_double_counted(
    spark, inbox, monkeypatch, on_disk
):
    original_upsert = UpsertTableSink._add
    recomputed_versions = []

    def upsert_after_executor_loss(sink, batch_df, version):
        """Simulate executor loss by dropping its shuffle output after the batch has already updated state once."""
        consume_batch(batch_df)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        recomputed_versions.append(version)
        original_upsert(sink, batch_df, version)

    monkeypatch.setattr(UpsertTableSink, "_add", upsert_after_executor_loss)
    runner = open_job(
        spark, inbox.job(output=Output("parquet", "update"), state=State(2, on_disk))
    )
    with runner.running() as process_available:
        for _ in range(3):
            inbox.deliver(1, 2)
            process_available()
    assert recomputed_versions
    assert_rows_equal(runner.read().select("n"), [(6,)] * 3)


def test_new_checkpoint_cannot_reuse_previous_output_directory(spark, inbox):
    job = inbox.job(output=Output("parquet", "complete"))
    inbox.deliver(1)
    run_job(spark, job)
    with pytest.raises(
        StreamingQueryException, match="holds the output of another run"
    ):
        run_job(spark, replace(job, checkpoint_location=str(inbox.folder / "new")))


def test_distinct_state_retains_only_open_windows_across_restarts(spark, inbox):
    job = inbox.job("count(DISTINCT id) AS n")
    state_row_counts = []
    for events in (
        [(1, "a"), (1, "a"), (1, "b"), (5, "a")],
        [(2, "c"), (3, "d"), (9000, "from the future")],
    ):
        inbox.deliver(*({"hours": hours, "id": event_id} for hours, event_id in events))
        runner = open_job(spark, job)
        state_row_counts.append(
            runner.run_available()[METRICS][-1].stateOperators[0].numRowsTotal
        )
    assert state_row_counts == [5, 3]
    assert_rows_equal(
        runner.read().select("window_end", "n"),
        [(at(4), 2), (at(8), 4), (at(12), 4), (at(16), 1)],
    )


@pytest.mark.parametrize("mode", ["append", "update"])
@pytest.mark.parametrize(
    "aggregations",
    [
        [
            "count(DISTINCT quantity) AS a",
            "count(DISTINCT upper(id)) AS b",
            "avg(quantity) AS c",
            "count(*) AS d",
        ],
        [
            "sum(DISTINCT quantity) AS a",
            "count(*) - count(DISTINCT id, country) AS b",
            "stddev(quantity) AS c",
        ],
    ],
)
def test_streaming_distinct_aggregates_match_batch_results(
    spark, inbox, aggregations, mode
):
    job = inbox.job(*aggregations, by=["country"], output=Output("parquet", mode))
    runner = open_job(spark, job)
    with runner.running() as process_available:
        for events in (
            [("A", "a", 2)] * 5000 + [("A", None, 3), (None, "a", None)],
            [("A", "A", 2), ("B", "b", 7)],
        ):
            inbox.deliver(
                *(
                    {"hours": 1, **dict(zip(("country", "id", "quantity"), event))}
                    for event in events
                )
            )
            process_available()
        inbox.deliver(50)
        process_available()
    expected_df = apply_profile(read_records(spark, job.source), job.profile)
    assert runner.read().dtypes == expected_df.dtypes
    assert_rows_equal(
        runner.read(),
        collect_sorted_rows(
            expected_df
            if mode == "update"
            else expected_df.filter(expected_df.window_end < at(50))
        ),
    )


def test_single_distinct_count_rollup_does_not_reshuffle_values(spark, inbox):
    job = inbox.job("count(id) AS ids", "count(DISTINCT id) AS n", by=["country"])
    stream = plan_value_stream(stream_records(spark, job.source), job.profile)
    totals_df = stream.roll_up(spark.createDataFrame([], stream.rows.schema)).rows
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    [shuffle] = [line for line in plan.splitlines() if "Exchange" in line]
    assert "_value" not in shuffle


@pytest.mark.parametrize(
    ("value", "mode"),
    [
        ("id", "append"),
        ("id", "update"),
        ("sqrt(amount)", "update"),
        ("sqrt(amount)", "complete"),
    ],
)
def test_single_distinct_count_handles_nulls_duplicates_signed_zeros_and_nan(
    spark, inbox, value, mode
):
    job = inbox.job(
        "count(id) AS ids",
        f"count(DISTINCT {value}) AS n",
        by=["country"],
        output=Output("parquet", mode),
    )
    edge_cases = [
        ("A", "a", 0.0),
        ("A", "a", -0.0),
        ("A", "", -1.0),
        ("A", "A", -2.0),
        ("A", None, 9.0),
    ]
    edge_cases += [(None, "a", 4.0), ("B", None, None)]
    runner = open_job(spark, job)
    with runner.running() as process_available:
        for extra_hours in ([], [50]):
            inbox.deliver(
                *(
                    {"hours": 1, **dict(zip(("country", "id", "amount"), event))}
                    for event in edge_cases
                ),
                *extra_hours,
            )
            process_available()
    result_df = runner.read()
    counts_df = result_df.filter(result_df.window_end <= at(12)).select(
        "country", "ids", "n"
    )
    assert_rows_equal(counts_df, [("A", 8, 3), (None, 2, 1), ("B", 0, 0)] * 3)


def test_stream_duplicate_ids_evicts_state_without_extra_lookups(
    spark, awkward_tables, monkeypatch
):
    progress_reports = []

    def replay_and_capture_progress(session, job):
        runner, progress = replay_job(session, job)
        progress_reports.extend(
            report for delivery in progress.values() for report in delivery[METRICS]
        )
        return runner, progress

    monkeypatch.setattr(streams, "replay_job", replay_and_capture_progress)
    counts_df = streams.stream_duplicate_ids(spark, awkward_tables)
    assert_matches_sql(counts_df, awkward_tables, streams.STREAM_DUPLICATE_IDS_SQL)
    empty_batch_states = [
        report.stateOperators[0]
        for report in progress_reports
        if report.numInputRows == 0
    ]
    assert sum(state.numRowsRemoved for state in empty_batch_states) > 0
    assert (
        sum(state.customMetrics["rocksdbGetCount"] for state in empty_batch_states) == 0
    )


def test_batch_without_closed_windows_creates_no_output_directory(spark, inbox):
    job = inbox.job(output=Output("es", target="metrics"))
    with open_job(spark, job).running() as process_available:
        for hours in (1, 2, 3, 5):
            inbox.deliver(hours)
            process_available()
    assert len(list(Path(job.output.path).iterdir())) == 1


@pytest.mark.parametrize(
    "output", [Output("json", "update"), load_job("pair_stats").stats_output]
)
def test_crosstab_update_writes_only_changed_pairs(spark, inbox, output):
    job = inbox.job(
        profile=None,
        output=None,
        crosstab=Crosstab("country", "channel"),
        stats_output=output,
    )
    for countries in (range(40), [7]):
        inbox.deliver(*({"country": country} for country in countries))
        counts_df = run_job(spark, job).read()
    output_text = "".join(
        file.read_text()
        for file in list_data_files(f"{job.stats_output.path}/output_version=1")
    )
    assert output_text.count("pair_count") == 1
    assert_rows_equal(
        counts_df, [(str(country), None, 1 + (country == 7)) for country in range(40)]
    )


def test_lateness_monitor_preserves_watermark_on_batch_replay(spark, inbox):
    events_df = stream_records(spark, inbox.job().source)
    windows = Windows.of("12 hours", "4 hours")

    def run_monitor(failing_batch=None):
        monitor = LatenessMonitor(
            spark,
            str(inbox.folder / "log"),
            events_df.schema,
            ["id"],
            "time_field",
            windows,
            "30 minutes",
        )
        flow = Flow(
            events_df,
            FailAfterWriteSink(monitor, failing_batch),
            str(inbox.folder / "checkpoint"),
        )
        Runner({"lateness": flow}).run_available()
        return monitor.read()

    inbox.deliver({"id": "first", "hours": 1}, {"id": "first", "hours": 12.5})
    with pytest.raises(StreamingQueryException):
        run_monitor(failing_batch=0)
    inbox.deliver(
        {"id": "second", "hours": 1}, {"id": "second", "hours": 5}, {"id": "second"}
    )
    assert_rows_equal(
        run_monitor(), [("first", 0, 2, 0, 0, 0), ("second", 1, 0, 1, 1, 5)]
    )


def test_update_mode_does_not_reopen_closed_window(spark, inbox):
    job = inbox.job(output=Output("parquet", "update"))
    for hours in ([1, 1, 5], [2], [2]):
        inbox.deliver(*hours)
        result_df = run_job(spark, job).read()
    assert_rows_equal(
        result_df.select("window_end", "n"),
        [(at(4), 2), (at(8), 5), (at(12), 5), (at(16), 1)],
    )


def test_metrics_and_stats_outputs_resume_from_separate_checkpoints(spark, inbox):
    job = inbox.job(
        crosstab=Crosstab("country", "channel"),
        stats_output=Output("es", "complete", target="a/stats"),
    )
    inbox.deliver({"hours": 1, "country": "A", "channel": "web"}, {"country": "A"})
    run_job(spark, job)
    inbox.deliver({"hours": 5, "country": "A", "channel": "web"})
    runner = run_job(spark, job)
    assert_rows_equal(runner.read(STATS), [("A", "web", 2), ("A", None, 1)])
    assert_rows_equal(runner.read(METRICS), [(at(-8), at(4), 1)])
    assert {path.name for path in Path(job.checkpoint_location).iterdir()} == {
        METRICS,
        STATS,
    }


@pytest.mark.parametrize(
    "output", [Output("es", "update", target="metrics"), Output("parquet", "update")]
)
def test_upserts_rows_with_nested_window(spark, inbox, output):
    job = inbox.job(output=output)
    for _ in range(2):
        inbox.deliver(1)
        result_df = run_job(
            spark, replace(job, profile=replace(job.profile, nested_window=True))
        ).read()
    assert_rows_equal(
        result_df, [((at(start), at(start + 12)), 2) for start in (-8, -4, 0)]
    )


def test_no_query_starts_if_any_output_is_invalid(spark, inbox):
    job = inbox.job(
        crosstab=Crosstab("country", "district"),
        stats_output=Output("parquet", "complete"),
    )
    with pytest.raises(SettingError):
        run_job(spark, job)
    assert not (inbox.folder / "job").exists()


def test_query_failure_stops_other_query_and_propagates(spark, inbox):
    job = inbox.job(
        "max(if(id = 'bad', raise_error('bad record'), id)) AS n",
        crosstab=Crosstab("country", "channel"),
        stats_output=Output("parquet", "complete"),
    )
    inbox.deliver({"hours": 1, "id": "bad"})
    with pytest.raises(StreamingQueryException, match="bad record"):
        open_job(spark, job).run_forever()
    assert not spark.streams.active


def test_job_restores_session_settings(spark, inbox):
    inbox.deliver(1)
    original_conf = spark.conf.getAll
    job = inbox.job(
        output=Output("noop", "update"),
        state=State(3, on_disk=True),
        spark_settings={"any.setting": "1"},
    )
    [report] = open_job(spark, job).run_available()[METRICS]
    assert report.stateOperators[0].numShufflePartitions == 3
    assert "rocksdbPutCount" in report.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_processing_time_trigger_updates_output_as_data_arrives(spark, inbox):
    hourly_profile = Profile("time_field", "1 hour", aggregations=["count(*) AS n"])
    runner = open_job(
        spark,
        inbox.job(
            profile=hourly_profile,
            output=Output("json", "update"),
            trigger="300 milliseconds",
        ),
    )
    with runner.running() as process_available:
        for expected_count in (1, 2, 3):
            inbox.deliver(0.5)
            process_available()
            assert_rows_equal(runner.read(), [(at(0), at(1), expected_count)])
    assert not spark.streams.active


def test_streaming_preview_prints_untruncated_values_and_writes_nothing(
    spark, inbox, capsys
):
    inbox.deliver({"hours": 1, "country": "X" * 300})
    run_job(spark, inbox.job(by=["country"], preview=True))
    assert "X" * 300 in capsys.readouterr().out
    assert not (inbox.folder / "job").exists()


def test_supports_arbitrary_spark_source_and_sink_formats(spark, tmp_path):
    source = Source(
        "rate-micro-batch",
        RecordType.of("timestamp timestamp, value int"),
        options={"rowsPerBatch": "4"},
    )
    profile = Profile("timestamp", "1 day", aggregations=["sum(value) AS total"])
    output = Output("memory", "complete", options={"queryName": "rate_totals"})
    run_job(
        spark, Job("rate", source, profile, output, state=State(1)).under(str(tmp_path))
    )
    assert_rows_equal(spark.table("rate_totals").select("total"), [(6,)])


class FakeTopic:
    """File-backed fake Kafka topic that appends one Parquet file per `deliver` call."""

    def __init__(self, folder):
        self.folder, self.deliveries = folder, 0
        self.source = Source(
            "recorded_topic",
            TRANSACTION,
            f"{folder}/*/topic_messages.parquet",
            "models",
        )

    def deliver(self, *offsets):
        self.deliveries += 1
        common_fields = {
            "topic": "models",
            "partition_no": 0,
            "delivery_no": self.deliveries,
        }
        messages = [
            {
                **common_fields,
                "msg_offset": offset,
                "msg_value": json.dumps({"country": offset}).encode(),
            }
            for offset in offsets
        ]
        write_tables(self.folder / str(self.deliveries), topic_messages=messages)

    def job(self, **source_overrides):
        crosstab_kwargs = {
            "crosstab": Crosstab("country", "channel"),
            "stats_output": Output("parquet", "complete"),
        }
        return Job(
            "topic",
            replace(self.source, **source_overrides),
            state=State(1),
            **crosstab_kwargs,
        ).under(f"{self.folder}-job")


def test_latest_starting_offsets_are_resolved_once_and_reused_on_restart(
    spark, tmp_path
):
    topic = FakeTopic(tmp_path / "topic")
    topic.deliver(1, 2)
    assert_rows_equal(run_job(spark, topic.job()).read(), [])
    topic.deliver(3)
    assert_rows_equal(run_job(spark, topic.job()).read(), [("3", None, 1)])


def test_missing_offsets_raise_only_with_fail_on_data_loss(spark, tmp_path):
    topic = FakeTopic(tmp_path / "topic")
    topic.deliver(1, 2)
    run_job(spark, topic.job(starting_offsets="earliest", fail_on_data_loss=True))
    topic.deliver(5)
    with pytest.raises(
        StreamingQueryException, match="2 offsets were lost in partition 0 of models"
    ):
        run_job(spark, topic.job(starting_offsets="earliest", fail_on_data_loss=True))
    assert run_job(spark, topic.job(starting_offsets="earliest")).read().count() == 3
