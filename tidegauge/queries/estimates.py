"""Approximate profiles computed in bounded memory, and their accuracy compared with exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.windows import DAILY_WINDOWS, WEEKLY_WINDOWS, WINDOW_COLUMNS
from tidegauge.jobs.stream import run_job
from tidegauge.operators.sketches import (
    SKETCH_SETTINGS,
    distinct_summaries,
    compare_distinct_counts,
    heavy_hitters,
    roll_up_summaries,
)
from tidegauge.queries.feeds import (
    FOUR_HOURS,
    STANDARD_WINDOWS,
    read_daily_transactions,
    standard_profile,
    prepare_transaction_job,
    read_transactions,
)
from tidegauge.session import session_settings
from tidegauge.settings import Output
from tidegauge.sinks.versions import SnapshotSink
from tidegauge.storage import new_folder


def approx_distinct_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare approximate and exact distinct counts of ids, quantities and amounts to assess estimation accuracy."""
    fields = {"ids": "id", "quantities": "quantity", "amounts": "amount"}
    return compare_distinct_counts(
        read_transactions(spark, sf_dir),
        "time_field",
        STANDARD_WINDOWS,
        ["country"],
        fields,
    )


def approx_distinct_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct ids and accounts per day and week, using only the stored four-hour sketches."""
    fields = ["id", "account_id"]
    summaries = distinct_summaries(
        read_transactions(spark, sf_dir), "time_field", FOUR_HOURS, ["country"], fields
    )
    sink = SnapshotSink(
        spark, new_folder(spark, "distinct_summaries"), summaries.schema
    )
    with session_settings(spark, SKETCH_SETTINGS):
        sink.write(summaries, sink.next_version())
    return roll_up_summaries(
        sink.read(), {"day": DAILY_WINDOWS, "week": WEEKLY_WINDOWS}, [], fields
    ).selectExpr(
        "grain",
        "period_start",
        "id_count",
        "id_distinct AS unique_ids",
        "account_id_distinct AS unique_accounts",
    )


def approx_percentiles_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p95, p99 and distinct count of finite amounts per closed window, using streaming sketches.

    The percentiles come from a KLL sketch of about 12 KB, whose rank error is under 0.3% of the window's amount count.
    """
    finite_amount = "if(abs(amount) < float('Infinity'), amount, NULL)"
    profile = standard_profile(
        f"count({finite_amount}) AS amount_count",
        f"kll_sketch_agg_float({finite_amount}, 1000) AS sketch",
        f"approx_count_distinct({finite_amount}) AS unique_amounts",
        select_fields=(
            *WINDOW_COLUMNS,
            "country",
            "amount_count",
            *(
                f"if(amount_count > 0, kll_sketch_get_quantile_float(sketch, {percentile / 100}D), NULL) AS p{percentile}"
                for percentile in (50, 95, 99)
            ),
            "unique_amounts",
        ),
    )
    job = prepare_transaction_job(
        spark,
        sf_dir,
        "amount_estimates",
        profile=profile,
        output=Output("parquet"),
        spark_settings=SKETCH_SETTINGS,
    )
    return run_job(spark, job).read()


def approx_heavy_hitter_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts with at least 2% of a day's transactions, and none below 1%, without a counter per account."""
    daily_transactions = read_daily_transactions(spark, sf_dir)
    frequent_accounts = heavy_hitters(
        daily_transactions, ["window_start"], "account_id", share=0.02, tolerance=0.01
    )
    return frequent_accounts.withColumnRenamed("group_rows", "window_rows")
