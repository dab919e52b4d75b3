"""Read a job's output from any Spark session."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidegauge.plans.destinations import resolve_output, create_sink
from tidegauge.plans.validation import validate_job
from tidegauge.settings import METRICS, Job


def read_output(
    spark: SparkSession, job: Job, name: str = METRICS, streaming: bool = True
) -> DataFrame:
    """Read the current `metrics` or `stats` file output of a streaming or batch job.

    Does not access the job's source and is safe to call while the job is running.
    """
    results = validate_job(spark, replace(job, preview=False), streaming)
    return create_sink(
        results[name], resolve_output(job, name, streaming), job.name
    ).read()
