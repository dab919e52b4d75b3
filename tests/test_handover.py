"""Tests for changing the settings of a job with an existing checkpoint."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from tests.helpers import FailAfterWriteSink, FileStreamHarness, at
from tidegauge import (
    Output,
    SettingError,
    hand_over,
    load_job,
    open_job,
    read_output,
    run_job,
)
from tidegauge.settings import METRICS
from tidegauge.streaming.runner import Runner


@pytest.fixture
def inbox(tmp_path):
    inbox = FileStreamHarness(tmp_path)
    inbox.deliver({"hours": 1, "channel": "web"}, {"hours": 5, "channel": "app"})
    return inbox


@pytest.mark.parametrize(
    "aggregate", ["count(*) AS n", "count(DISTINCT time_field) AS n"]
)
def test_handover_migrates_open_windows_with_earlier_records(
    spark, inbox, caplog, aggregate
):
    old_job = inbox.job()
    run_job(spark, old_job)
    inbox.deliver({"hours": 2, "channel": "web"})
    run_job(spark, old_job)

    new_job = hand_over(spark, inbox.job(aggregate, by=["channel"]))
    assert new_job.settings_version == 2 and "group_by_fields" in caplog.text
    assert run_job(spark, new_job).read().isEmpty()
    inbox.deliver({"hours": 3, "channel": "app"}, {"hours": 9})
    for _ in range(2):
        restarted_job = hand_over(spark, inbox.job(aggregate, by=["channel"]))
        assert_rows_equal(
            run_job(spark, restarted_job).read(),
            [(at(-4), at(8), "web", 2), (at(-4), at(8), "app", 2)],
        )
    assert_rows_equal(read_output(spark, old_job), [(at(-8), at(4), 1)])
    with pytest.raises(SettingError, match="handed over to version 2"):
        run_job(spark, old_job)


def test_rejects_only_checkpoint_incompatible_changes(spark, inbox):
    run_job(spark, inbox.job())
    assert hand_over(spark, inbox.job(trigger=500)).settings_version == 1
    with pytest.raises(
        SettingError, match="aggregations: it no longer fits the checkpoint"
    ):
        run_job(spark, inbox.job("count(id) AS n"))
    with pytest.raises(SettingError, match="group_by_fields"):
        run_job(spark, inbox.job(by=["district"], settings_version=2))
    assert run_job(spark, inbox.job()).read().count() == 1


def test_handover_rejects_job_with_uncommitted_batch(spark, inbox):
    flow = open_job(spark, inbox.job(output=Output("parquet", layout="log"))).flows[
        METRICS
    ]
    with pytest.raises(StreamingQueryException):
        Runner(
            {METRICS: replace(flow, sink=FailAfterWriteSink(flow.sink, 1))}
        ).run_available()
    with pytest.raises(SettingError, match="let version 1 catch up"):
        run_job(spark, inbox.job(by=["channel"], settings_version=2))


def test_handover_rejects_latest_starting_offsets(spark, tmp_path):
    with pytest.raises(SettingError, match="source.starting_offsets"):
        open_job(
            spark, replace(load_job("job1"), settings_version=2).under(str(tmp_path))
        )
