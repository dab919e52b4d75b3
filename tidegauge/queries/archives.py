"""Run the streaming job on archived messages instead of a broker. Takes sources rather than a table directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import union_all
from tidegauge.jobs.stream import open_job
from tidegauge.queries.feeds import prepare_new_run, standard_profile
from tidegauge.settings import METRICS, Job, Output, Source
from tidegauge.streaming.runner import Runner


def profile_archives(spark: SparkSession, archives: Sequence[Source]) -> DataFrame:
    """Compute each archive's message count, id count and maximum quantity per closed window and country.

    The first column is the archive's `source_format`. All archives are validated before any is read, and each has its
    own checkpoint and output.
    """
    profile = standard_profile(
        "count(*) AS message_count",
        "count(id) AS id_count",
        "max(quantity) AS max_quantity",
    )
    jobs = [
        Job(f"archive_{index}", source, profile, Output("parquet"))
        for index, source in enumerate(archives)
    ]
    runner = Runner(
        {
            job.name: open_job(spark, prepare_new_run(spark, job)).flows[METRICS]
            for job in jobs
        }
    )
    runner.run_available()
    outputs = [
        runner.read(job.name).select(
            F.lit(job.source.format).alias("source_format"), "*"
        )
        for job in jobs
    ]
    return union_all(outputs)
