"""Tests for reading JSON message payloads from any source format."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from tests.compare import assert_rows_equal
from tests.helpers import at, frame
from tidegauge import Job, Output, SettingError, Source, run_batch, run_job
from tidegauge.queries.archives import profile_archives
from tidegauge.queries.feeds import standard_profile
from tidegauge.record_types import TRANSACTION


@pytest.fixture
def messages(spark):
    events = [
        {"id": "é", "timeField": int(at(hours).timestamp() * 1000), "quantity": hours}
        for hours in (1, 2, 5)
    ]
    # Synthetic test data: the last two payloads are intentionally unparseable.
    payloads = [
        *(json.dumps(event, ensure_ascii=False) for event in events),
        '{"id":',
        None,
    ]
    return frame(
        spark,
        "topic string, body string",
        [("other", payloads[0]), *(("models", payload) for payload in payloads)],
    )


def test_binary_and_string_payloads_produce_same_metrics_across_formats(
    spark, messages, tmp_path
):
    messages.withColumn("body", messages.body.cast("binary")).write.partitionBy(
        "topic"
    ).parquet(f"{tmp_path}/parquet")
    messages.write.orc(f"{tmp_path}/orc")
    formats = ["parquet", "orc"]
    archives = [
        Source(fmt, TRANSACTION, f"{tmp_path}/{fmt}", topic="models", payload="body")
        for fmt in formats
    ]
    assert_rows_equal(
        profile_archives(spark, archives),
        [(fmt, at(-8), at(4), None, 2, 2, 2) for fmt in formats],
    )


@pytest.mark.parametrize("run", [run_job, run_batch])
def test_rejects_missing_payload_column_before_writing_output(
    spark, messages, tmp_path, run
):
    messages.write.parquet(f"{tmp_path}/archive")
    source = Source("parquet", TRANSACTION, f"{tmp_path}/archive", payload="value")
    job = Job(
        "archive", source, standard_profile("count(*) AS n"), Output("parquet")
    ).under(f"{tmp_path}/job")
    with pytest.raises(
        SettingError, match="source.payload: the source has no column value"
    ):
        run(spark, job)
    assert not (tmp_path / "job").exists()
    assert (
        not run(spark, replace(job, source=replace(source, payload="body")))
        .read()
        .isEmpty()
    )


def test_rejects_source_with_no_record_fields_instead_of_reading_nulls(spark, tmp_path):
    source = Source("rate-micro-batch", TRANSACTION, options={"rowsPerBatch": "1"})
    with pytest.raises(SettingError, match="source.payload"):
        run_job(
            spark,
            Job(
                "rate", source, standard_profile("count(*) AS n"), Output("parquet")
            ).under(str(tmp_path)),
        )
