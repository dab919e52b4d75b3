"""Maintenance of stored metrics: index deduplication, upserts, rollups and incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.windows import WINDOW_COLUMNS, Windows
from tidegauge.jobs.incremental import IncrementalProfile
from tidegauge.jobs.index_upkeep import StoredIndex, repair_index
from tidegauge.operators.documents import IndexLayout, daily_rollup
from tidegauge.operators.trends import find_window_gaps
from tidegauge.queries import sql
from tidegauge.queries.feeds import STANDARD_JOB, STANDARD_WINDOWS, read_transactions
from tidegauge.queries.windows import TRANSACTION_PROFILE_SQL, transaction_profile
from tidegauge.sources.tables import read_table
from tidegauge.storage import new_folder

METRICS_INDEX = IndexLayout(
    keys=("job_name", "window_start", "window_end", "country"),
    figures=("id_count", "unique_ids", "unique_quantities"),
)


def index_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the metrics index to one document per group, and also write out the superseded document ids."""
    documents = read_table(spark, sf_dir, "index_documents")
    return repair_index(
        documents, METRICS_INDEX, new_folder(spark, "repaired_index")
    ).cleaned


INDEX_REPAIR_SQL = """
SELECT job_name, make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end, country, doc_id, id_count, unique_ids, unique_quantities,
       count(*) OVER same_group AS copies,
       count(DISTINCT (id_count, unique_ids, unique_quantities)) OVER same_group > 1 AS conflicting
FROM index_documents d WINDOW same_group AS (PARTITION BY job_name, d.window_start, d.window_end, country)
QUALIFY row_number() OVER (same_group ORDER BY indexed_at DESC, doc_id DESC) = 1
"""


def index_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the standard job's recomputed metrics into a stored copy of the index and return the result."""
    documents = read_table(spark, sf_dir, "index_documents")
    index = StoredIndex(
        spark, new_folder(spark, "merged_index"), documents.schema, METRICS_INDEX
    )
    index.load(documents)
    return index.upsert(
        transaction_profile(spark, sf_dir).withColumn(
            "job_name", F.lit(STANDARD_JOB.name)
        )
    )


INDEX_UPSERT_SQL = f"""
SELECT job_name, window_start, window_end, country, id_count, unique_ids, unique_quantities,
       CASE WHEN count(*) OVER same_group = 2 THEN 'replaced' WHEN fresh THEN 'inserted' ELSE 'kept' END AS outcome
FROM (SELECT *, false AS fresh FROM ({INDEX_REPAIR_SQL})
      UNION ALL BY NAME SELECT *, 'job1' AS job_name, true AS fresh FROM ({TRANSACTION_PROFILE_SQL}))
WINDOW same_group AS (PARTITION BY job_name, window_start, window_end, country)
QUALIFY fresh = max(fresh) OVER same_group
"""


def index_daily_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily totals for a dashboard without double counting overlapping windows or duplicate documents.

    Distinct counts are not additive, so each day reports the maximum of its two windows.
    """
    aggregations = [
        F.sum("id_count").alias("id_total"),
        F.max("unique_ids").alias("peak_unique_ids"),
    ]
    documents = read_table(spark, sf_dir, "index_documents")
    daily_totals = daily_rollup(
        documents, METRICS_INDEX, STANDARD_JOB.profile.window_duration, aggregations
    )
    return daily_totals.select(
        "job_name",
        "metric_day",
        "country",
        "windows_found",
        "id_total",
        "peak_unique_ids",
    )


INDEX_DAILY_ROLLUP_SQL = f"""
SELECT job_name, window_start::DATE AS metric_day, country, count(*) AS windows_found,
       sum(id_count)::BIGINT AS id_total, max(unique_ids) AS peak_unique_ids
FROM ({INDEX_REPAIR_SQL})
WHERE window_end = window_start + INTERVAL 12 HOUR AND window_start::TIME IN (TIME '00:00:00', TIME '12:00:00')
GROUP BY ALL
"""


def index_missing_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ranges of window starts, per job and country, that have no indexed document and need a backfill."""
    slide_windows = Windows(STANDARD_WINDOWS.slide, STANDARD_WINDOWS.slide)
    gaps = find_window_gaps(
        read_table(spark, sf_dir, "index_documents"),
        "window_start",
        slide_windows,
        ["job_name", "country"],
    )
    return gaps.withColumnsRenamed(
        {"gap_start": "first_missing", "gap_end": "next_stored"}
    )


INDEX_MISSING_WINDOWS_SQL = f"""
SELECT job_name, country, lag(window_end) OVER (PARTITION BY job_name, country ORDER BY window_start) AS first_missing,
       window_start AS next_stored, date_diff('hour', first_missing, next_stored) // 4 AS missing_windows
FROM {sql.windowed("(SELECT job_name, country, window_start AS time_field FROM index_documents)", 4 * 60, 4 * 60)}
QUALIFY missing_windows > 0
"""


def incremental_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a stored profile incrementally, with one batch run per delivery. The result matches a single full run."""
    records = read_transactions(spark, sf_dir)
    folder = new_folder(spark, "incremental_profile")
    sum_exprs = {
        "id_count": F.expr("int(id IS NOT NULL)"),
        "amount_count": F.expr("int(amount IS NOT NULL)"),
        "amount_sum": F.expr("double(amount)"),
    }
    profile = IncrementalProfile(
        spark,
        folder,
        records.schema,
        "time_field",
        STANDARD_WINDOWS,
        ["country"],
        sum_exprs,
    )
    for (delivery_no,) in (
        records.select("delivery_no").distinct().sort("delivery_no").toLocalIterator()
    ):
        profile.merge(records.filter(F.col("delivery_no") == delivery_no), delivery_no)
    avg_expr = "try_divide(amount_sum, amount_count) AS avg_amount"
    return profile.read().selectExpr(
        *WINDOW_COLUMNS, "country", "id_count", "unique_ids", avg_expr, "revisions"
    )


INCREMENTAL_BACKFILL_SQL = f"""
SELECT window_start, window_end, country, count(id) AS id_count, count(DISTINCT id) AS unique_ids,
       avg(amount) AS avg_amount, count(DISTINCT delivery_no) AS revisions
FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL
"""
