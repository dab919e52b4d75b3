"""Source helpers for the recorded feeds and default settings shared by most built-in queries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.windows import DAILY_WINDOWS, Windows
from tidegauge.operators.profile import with_window_start
from tidegauge.plans.job_file import load_job
from tidegauge.plans.profile import profile_windows
from tidegauge.record_types import RECEIVED_TRANSACTION
from tidegauge.settings import RECORDED_TOPIC, Job, Profile, Source, State
from tidegauge.sources.tables import read_table, table_path
from tidegauge.storage import SharedPath, new_folder

# The standard job: 12-hour windows sliding every 4 hours, grouped by country, with a 30-minute watermark delay.
STANDARD_JOB = load_job("job1")
STANDARD_WINDOWS = profile_windows(STANDARD_JOB.profile)
STANDARD_DELAY = STANDARD_JOB.profile.watermark_duration
FOUR_HOURS = Windows.of("4 hours")

# Each state partition costs one task and one file per micro-batch. Use the small target size until there is one
# partition per core, then add partitions only to keep the input per partition within the large target size.
_SMALL_PARTITION_BYTES = 1024**2
_LARGE_PARTITION_BYTES = 128 * 1024**2


def standard_profile(
    *aggregations: str, by: Sequence[str] = ("country",), **overrides: object
) -> Profile:
    """Return the standard profile with flat window columns and the given aggregations, dimensions and overrides."""
    flat_profile = replace(STANDARD_JOB.profile, nested_window=False)
    return replace(
        flat_profile, aggregations=aggregations, group_by_fields=tuple(by), **overrides
    )


def read_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the typed transactions table."""
    return read_table(spark, sf_dir, "txn_records")


def read_daily_transactions(
    spark: SparkSession, sf_dir: str, time_field: str = "time_field"
) -> DataFrame:
    """Read transactions with a non-null `time_field`, adding the start of its UTC day as `window_start`."""
    return with_window_start(
        read_transactions(spark, sf_dir), time_field, DAILY_WINDOWS
    )


def read_transaction_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the recorded broker messages for the standard job's topic."""
    messages_df = read_table(spark, sf_dir, "topic_messages")
    return messages_df.filter(messages_df.topic == STANDARD_JOB.source.topic)


def transaction_source(sf_dir: str, *fields: str) -> Source:
    """Build a Parquet source for the typed transactions, optionally limited to the given fields."""
    record_type = RECEIVED_TRANSACTION.only(*fields) if fields else RECEIVED_TRANSACTION
    return Source("parquet", record_type, table_path(sf_dir, "txn_records"))


def to_recorded_source(
    source: Source, sf_dir: str, starting_offsets: str = "earliest"
) -> Source:
    """Return a copy of a topic source that reads recorded messages instead of connecting to the broker."""
    path = table_path(sf_dir, "topic_messages")
    return replace(
        source,
        format=RECORDED_TOPIC,
        path=path,
        starting_offsets=starting_offsets,
        options={},
    )


def size_state_for_source(
    spark: SparkSession, source: Source, on_disk: bool = False
) -> State:
    """Return state settings with a partition count based on source size, capped at the session's shuffle partitions."""
    size_bytes = SharedPath(spark, source.path).size()
    num_cores = spark.sparkContext.defaultParallelism
    target_partitions = math.ceil(
        max(
            min(size_bytes / _SMALL_PARTITION_BYTES, num_cores),
            size_bytes / _LARGE_PARTITION_BYTES,
        )
    )
    return State(
        max(
            1,
            min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        ),
        on_disk,
    )


def prepare_new_run(spark: SparkSession, job: Job) -> Job:
    """Return the job with its outputs and checkpoint in a new shared directory and its state sized for its input."""
    return replace(
        job, state=size_state_for_source(spark, job.source, job.state.on_disk)
    ).under(new_folder(spark, job.name))


def prepare_transaction_job(
    spark: SparkSession, sf_dir: str, name: str, **settings: object
) -> Job:
    """Configure a new job run over the typed transactions."""
    return prepare_new_run(spark, Job(name, transaction_source(sf_dir), **settings))


def prepare_topic_job(
    spark: SparkSession, sf_dir: str, job: Job, starting_offsets: str = "earliest"
) -> Job:
    """Configure a new run of the job over its topic's recorded messages."""
    return prepare_new_run(
        spark,
        replace(job, source=to_recorded_source(job.source, sf_dir, starting_offsets)),
    )
