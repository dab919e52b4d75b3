"""Jobs over JSON Lines files with one transaction per line. They take the JSON directory, not the table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.batch import run_batch
from tidegauge.jobs.stream import run_job
from tidegauge.queries.feeds import prepare_new_run, standard_profile
from tidegauge.record_types import TRANSACTION
from tidegauge.settings import JSON_LINES, Crosstab, Job, Output, Profile, Source


def _json_lines_source(input_dir: str) -> Source:
    return Source(
        JSON_LINES, TRANSACTION, input_dir, options={"recursiveFileLookup": "true"}
    )


def watch_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count records and ids per channel and 4-hour window as files arrive in any order. No rows are dropped as late."""
    aggregations = ["count(*) AS record_count", "count(id) AS id_count"]
    profile = Profile(
        "time_field", "4 hours", group_by_fields=["channel"], aggregations=aggregations
    )
    job = Job(
        "channel_volumes",
        _json_lines_source(input_dir),
        profile,
        Output("parquet", "update"),
    )
    return run_job(spark, prepare_new_run(spark, job)).read()


def backfill_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the standard metrics (with exact counts) and the crosstab in one batch run, and return the metrics."""
    profile = standard_profile(
        "count(id) AS count",
        "count(DISTINCT id) AS countUniqueId",
        "count(DISTINCT quantity) AS countUniqueQty",
    )
    crosstab = Crosstab("country", "channel")
    job = Job(
        "backfill",
        _json_lines_source(input_dir),
        profile,
        Output("parquet"),
        crosstab,
        stats_output=Output("parquet"),
    )
    return run_batch(spark, prepare_new_run(spark, job)).read()
