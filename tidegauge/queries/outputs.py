"""Queries that write metrics to each sink type and read them back as a downstream consumer would."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.jobs.batch import run_batch
from tidegauge.jobs.stream import open_job, replay_job
from tidegauge.queries import sql
from tidegauge.queries.feeds import (
    STANDARD_JOB,
    standard_profile,
    prepare_transaction_job,
)
from tidegauge.settings import CONSOLE, FILE_FORMATS, METRICS, Output
from tidegauge.streaming.runner import Runner


def sink_search_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write metrics as search index documents with stable ids and explicit nulls, then read back the bulk-load files."""
    profile = standard_profile(
        "count(id) AS id_count",
        "max(quantity) AS max_quantity",
        select_fields=(
            "unix_millis(window_start) AS start_millis",
            "unix_millis(window_end) AS end_millis",
            "country",
            "id_count",
            "max_quantity",
        ),
    )
    job = prepare_transaction_job(
        spark, sf_dir, STANDARD_JOB.name, profile=profile, output=STANDARD_JOB.output
    )
    documents_df = run_batch(spark, job).sinks[METRICS].documents()
    return documents_df.selectExpr(
        "_doc_id AS doc_id",
        "_target AS target",
        "* EXCEPT (_doc_id, _target, _document)",
        "size(map_filter(from_json(_document, 'map<string, string>'), (key, value) -> value IS NULL)) AS null_fields",
    )


def sink_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the same closed windows to Parquet, JSON, ORC and CSV sinks, then read back and union the results."""
    profile = standard_profile("count(id) AS id_count", "sum(amount) AS sum_amount")
    jobs = {
        fmt: prepare_transaction_job(
            spark, sf_dir, f"{fmt}_metrics", profile=profile, output=Output(fmt)
        )
        for fmt in FILE_FORMATS
    }
    runner = Runner(
        {fmt: open_job(spark, job).flows[METRICS] for fmt, job in jobs.items()}
    )
    runner.run_available()
    return reduce(
        DataFrame.union,
        (runner.read(fmt).select(F.lit(fmt).alias("file_format"), "*") for fmt in jobs),
    )


SINK_FILES_SQL = f"""
SELECT unnest({list(FILE_FORMATS)}) AS file_format, *
FROM (SELECT window_start, window_end, country, count(id) AS id_count, sum(amount) AS sum_amount
      FROM {sql.WINDOWED_TRANSACTIONS} WHERE {sql.is_closed(sql.TRANSACTIONS)} GROUP BY ALL)
"""


def sink_console(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print all groups updated by each delivery without truncation, and return each printed row with its `refresh`."""
    profile = standard_profile("count(*) AS row_count", "count(id) AS id_count")
    console_output = Output(CONSOLE, "update", layout="log")
    job = prepare_transaction_job(
        spark, sf_dir, "id_watch", profile=profile, output=console_output
    )
    runner, _ = replay_job(spark, job)
    return runner.read()
