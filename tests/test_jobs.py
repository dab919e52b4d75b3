"""Tests for batch runs, job definition tables, and the CLI."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.helpers import FileStreamHarness, at
from tests.odd_tables import (
    make_job_definition,
    generate_edge_case_tables,
    write_tables,
)
from tidegauge import Crosstab, Output, State, read_output, run_batch, run_job
from tidegauge.cli import main
from tidegauge.jobs.named import run_job_table
from tidegauge.queries import sql
from tidegauge.queries.feeds import transaction_source
from tidegauge.queries.json_files import backfill_folder, watch_folder
from tidegauge.queries.streams import run_named_jobs
from tidegauge.queries.trends import WINDOW_GAPS_SQL
from tidegauge.record_types import TRANSACTION
from tidegauge.settings import STATS
from tidegauge.sources.files import read_json_lines
from tidegauge.sources.tables import read_table


@pytest.fixture
def inbox(tmp_path):
    inbox = FileStreamHarness(tmp_path)
    inbox.deliver(
        {"hours": 1, "id": "a", "country": "A"},
        {"hours": 2, "id": "a", "country": "A"},
        {"country": "B"},
    )
    return inbox


def test_backfill_reports_record_counts_and_rerun_overwrites_both_outputs(spark, inbox):
    job = inbox.job(
        crosstab=Crosstab("country", "channel"),
        stats_output=Output("es", target="pairs"),
    )
    first_run = run_batch(spark, job)
    assert (first_run.records_read, first_run.records_dropped) == (3, 1)
    inbox.deliver({"hours": 3, "country": "B"})
    second_run = run_batch(spark, job)
    assert_rows_equal(
        second_run.read(), [(at(start), at(start + 12), 3) for start in (-8, -4, 0)]
    )
    assert_rows_equal(second_run.read(STATS), [("A", None, 2), ("B", None, 2)])
    assert_rows_equal(
        read_output(spark.newSession(), job, STATS, streaming=False),
        [("A", None, 2), ("B", None, 2)],
    )


@pytest.mark.parametrize(
    ("aggregate", "mode", "rows"),
    [
        ("count(id)", "append", 3),
        ("count(DISTINCT id)", "append", 3),
        ("count(id)", "update", 6),
    ],
)
def test_read_output_does_not_require_source_or_original_session(
    spark, inbox, aggregate, mode, rows
):
    job = inbox.job(f"{aggregate} AS n", output=Output("orc", mode))
    missing_source_job = replace(job, source=replace(job.source, path="/nowhere"))
    assert read_output(spark, missing_source_job).isEmpty()
    inbox.deliver(50)
    run_job(spark, job)
    assert read_output(spark.newSession(), missing_source_job).count() == rows


def test_batch_preview_selects_latest_rows_before_projection_and_writes_nothing(
    spark, inbox
):
    inbox.deliver(*range(0, 200, 4))
    job = inbox.job(preview=True)
    preview_df = run_batch(
        spark, replace(job, profile=replace(job.profile, select_fields=["window_end"]))
    ).read()
    assert_rows_equal(preview_df, [(at(208 - 4 * n),) for n in range(20)])
    assert not (inbox.folder / "job").exists()


def test_jsonl_folder_supports_batch_read_streaming_and_backfill(spark, inbox):
    # Synthetic test data: a blank line and a truncated record.
    (inbox.files / "broken.jsonl").write_text(' \t\n{"id":"b"\n')
    folder = str(inbox.files)
    loaded_df = read_json_lines(spark, folder, TRANSACTION.only("id"))
    assert_rows_equal(
        loaded_df, [(True, "a"), (True, "a"), (True, None), (False, None)]
    )
    assert_rows_equal(watch_folder(spark, folder), [(at(0), at(4), None, 2, 2)])
    assert_rows_equal(
        backfill_folder(spark, folder),
        [(at(start), at(start + 12), "A", 2, 1, 0) for start in (-8, -4, 0)],
    )


def run_definitions(spark, tables):
    definitions_df = read_table(spark, tables, "job_settings")
    return run_job_table(
        definitions_df,
        transaction_source(tables),
        f"{tables}/jobs",
        State(partitions=1),
    )


def build_metric_sql(job_name, group_columns, metrics, source_sql, condition="true"):
    group_values_sql = ", ".join(f"{column}::VARCHAR" for column in group_columns)
    return " UNION ALL ".join(
        f"""SELECT '{job_name}', window_start, window_end, [{group_values_sql}]::VARCHAR[] AS group_values, '{name}',
                   ({expression})::DOUBLE
            FROM {source_sql} WHERE {condition} GROUP BY window_start, window_end, group_values"""
        for name, expression in metrics.items()
    )


def test_valid_definitions_run_in_all_output_modes_and_invalid_ones_are_reported(
    spark, tmp_path
):
    valid_definitions = [
        make_job_definition(
            "closed/../ids", output_format="csv", window_field="TIME_FIELD"
        ),
        make_job_definition(
            "unique", aggregations=["count(distinct id) as ids"], output_format="json"
        ),
        make_job_definition(
            "running",
            output_mode="update",
            output_format="csv",
            group_by_keys=["account_id", "Country"],
            aggregations=[
                "avg(amount) as `mean.amount`",
                "sum(coalesce(quantity, 1)) as units",
            ],
        ),
        make_job_definition(
            "Running",
            output_mode="complete",
            output_format="orc",
            window_field="received_at",
            group_by_fields=[],
        ),
    ]
    invalid_definitions = {
        "slide_duration": make_job_definition("no slide", slide_duration=None),
        "aggregations": make_job_definition("no alias", aggregations=["count(id)"]),
        "group_by_keys": make_job_definition("null key", group_by_keys=[None]),
        "watermark_field": make_job_definition(
            "never closes", window_field="received_at"
        ),
        "output_format": make_job_definition("on screen", output_format="console"),
        "output.mode": make_job_definition("overwrites", output_mode="overwrite"),
    }
    tables = write_tables(
        tmp_path,
        txn_records=generate_edge_case_tables()["txn_records"],
        job_settings=[*valid_definitions, *invalid_definitions.values()],
    )
    run = run_definitions(spark, tables)

    assert {name: error.setting for name, error in run.refused.items()} == {
        definition["job_name"]: setting
        for setting, definition in invalid_definitions.items()
    }
    assert (
        len(list(tmp_path.glob("jobs/*/checkpoint")))
        == len(list(tmp_path.glob("jobs/*")))
        == len(valid_definitions)
    )
    source_sql = sql.WINDOWED_TRANSACTIONS
    closed_condition = sql.is_closed(sql.TRANSACTIONS)
    by_arrival_sql = sql.windowed(
        f"(SELECT id, received_at AS time_field FROM {sql.TRANSACTIONS})"
    )
    running_metrics = {
        "mean.amount": "avg(amount)",
        "units": "sum(coalesce(quantity, 1))",
    }
    expected_queries = [
        build_metric_sql(
            "closed/../ids",
            ["country"],
            {"ids": "count(id)"},
            source_sql,
            closed_condition,
        ),
        build_metric_sql(
            "unique",
            ["country"],
            {"ids": "count(DISTINCT id)"},
            source_sql,
            closed_condition,
        ),
        build_metric_sql(
            "running", ["country", "account_id", "country"], running_metrics, source_sql
        ),
        build_metric_sql("Running", [], {"ids": "count(id)"}, by_arrival_sql),
    ]
    assert_rows_equal(
        run.metrics, fetch_sql_rows(tables, " UNION ALL ".join(expected_queries))
    )


def test_aggregate_runtime_error_rejects_only_affected_job(spark, tmp_path):
    metrics = {"ids": "count(DISTINCT id)", "country": "count(country)"}
    aggregations = [f"{expression} as {alias}" for alias, expression in metrics.items()]
    definitions = [
        make_job_definition(mode, aggregations=aggregations, output_mode=mode)
        for mode in ("update", "complete")
    ]
    definitions.append(
        make_job_definition("adds up text", aggregations=["sum(country) as total"])
    )
    tables = write_tables(
        tmp_path,
        txn_records=generate_edge_case_tables()["txn_records"],
        job_settings=definitions,
    )
    run = run_definitions(spark, tables)
    assert (
        list(run.refused) == ["adds up text"]
        and "CAST_INVALID_INPUT" in run.refused["adds up text"].reason
    )
    expected_queries = (
        build_metric_sql(mode, ["country"], metrics, sql.WINDOWED_TRANSACTIONS)
        for mode in ("update", "complete")
    )
    assert_rows_equal(
        run.metrics, fetch_sql_rows(tables, " UNION ALL ".join(expected_queries))
    )


def test_job_storage_error_is_propagated(spark, tmp_path):
    tables = write_tables(tmp_path, job_settings=[make_job_definition("sound")])
    # Synthetic test data: a file that is not valid Parquet.
    (tmp_path / "txn_records.parquet").write_text("damaged beyond repair")
    with pytest.raises(StreamingQueryException):
        run_definitions(spark, tables)


def test_job_definition_count_is_not_limited(spark, tmp_path):
    definitions = [
        make_job_definition(f"draft {i}", output_mode=None) for i in range(600)
    ]
    definitions.append(make_job_definition("last"))
    tables = write_tables(
        tmp_path,
        txn_records=generate_edge_case_tables()["txn_records"],
        job_settings=definitions,
    )
    run = run_definitions(spark, tables)
    assert len(run.refused) == 600
    assert_rows_equal(run.metrics.select("job_name").distinct(), [("last",)])


def test_recorded_definitions_produce_metrics_for_four_valid_jobs(
    spark, recorded_tables
):
    source_sql = sql.TRANSACTIONS
    week_minutes = 7 * 24 * 60
    by_arrival_sql = (
        f"(SELECT time_field AS happened, received_at AS time_field FROM {source_sql})"
    )
    country_metrics = {"ids": "count(id)", "top_quantity": "max(quantity)"}
    channel_metrics = {
        "mean_amount": "avg(amount)",
        "units": "sum(coalesce(quantity, 1))",
    }
    expected_queries = [
        build_metric_sql(
            "by_country",
            ["country"],
            country_metrics,
            sql.windowed(source_sql),
            sql.is_closed(source_sql),
        ),
        build_metric_sql(
            "by_channel",
            ["country", "channel"],
            channel_metrics,
            sql.windowed(source_sql, 360, 360),
        ),
        build_metric_sql(
            "by_account",
            ["channel", "account_id"],
            {"largest": "max(abs(amount))"},
            sql.windowed(source_sql, week_minutes, week_minutes),
            sql.is_closed(source_sql, "2 hours"),
        ),
        build_metric_sql(
            "by_arrival",
            [],
            {"seen": "count(*)", "untimed": "count(*) - count(happened)"},
            sql.windowed(by_arrival_sql, 90, 30),
        ),
    ]
    assert_rows_equal(
        run_named_jobs(spark, recorded_tables),
        fetch_sql_rows(recorded_tables, " UNION ALL ".join(expected_queries)),
    )


def test_empty_job_table_produces_no_metrics(spark, empty_tables):
    assert_rows_equal(run_named_jobs(spark, empty_tables), [])


@pytest.fixture
def command(spark, inbox):
    config_path = inbox.folder / "jobs.toml"
    config_path.write_text(f"""
        [jobs.hourly]
        source = {{ format = "jsonl", path = "{inbox.files}", record_type = "transaction" }}
        output = {{ format = "json", partition_by = ["country"] }}
        state = {{ partitions = 1 }}

        [jobs.hourly.profile]
        window_field = "time_field"
        window_duration = "1 hour"
        watermark_duration = "0 seconds"
        group_by_fields = ["country"]
        aggregations = ["count(id) AS ids"]
        """)
    return lambda *args: main(
        [*args, "--jobs", str(config_path), "--folder", str(inbox.folder / "run")],
        spark,
    )


def test_cli_validates_previews_and_runs_named_job(spark, inbox, command, capsys):
    assert command("check", "hourly") == 0
    assert command("batch", "hourly", "--preview") == 0
    assert "|ids|" in capsys.readouterr().out and not (inbox.folder / "run").exists()
    assert command("catch-up", "hourly") == 0
    assert_rows_equal(
        spark.read.json(str(inbox.folder / "run" / "metrics")).select("country", "ids"),
        [("A", 1)],
    )


def test_cli_reports_backfill_record_counts(command, capsys):
    assert command("batch", "hourly") == 0
    assert "Read 3 records; dropped 1 without an event time" in capsys.readouterr().out


def test_cli_reports_unknown_job_error(command, capsys):
    assert command("stream", "daily") == 2
    assert "there is no job 'daily'; the file defines hourly" in capsys.readouterr().err


def test_cli_lists_and_runs_builtin_queries(spark, awkward_tables, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "\nwindow_gaps: Each country's runs of empty" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "window_gaps",
                awkward_tables,
                "--output",
                str(tmp_path / "gaps"),
            ],
            spark,
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "gaps")),
        fetch_sql_rows(awkward_tables, WINDOW_GAPS_SQL),
    )
