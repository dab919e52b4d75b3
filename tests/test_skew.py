"""Test that single-shuffle aggregation for low-frequency keys and multi-stage aggregation for hot keys agree."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.helpers import FileStreamHarness, at, frame
from tests.odd_tables import NAN
from tidegauge import Profile, apply_profile, run_batch
from tidegauge.functions.windows import Windows
from tidegauge.operators.duplicates import find_duplicate_ids
from tidegauge.operators.profile import window_profile
from tidegauge.operators.skew import aggregate_by_key


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def count_by_strategy(df):
    def make_counter(strategy):
        return (
            lambda subset_df: subset_df.groupBy("key")
            .count()
            .withColumn("way", F.lit(strategy))
        )

    return aggregate_by_key(
        df, ["key"], make_counter("in place"), make_counter("in steps")
    )


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_hot_key_uses_multi_stage_aggregation_and_most_others_use_single_shuffle(
    spark, hot
):
    counts = collect_sorted_rows(
        count_by_strategy(
            spark.range(5000).selectExpr(f"if(id % 5 = 0, {hot}, id) AS key")
        )
    )
    assert len(counts) == 4001 and [row[1:] for row in counts if row[1] > 1] == [
        (1000, "in steps")
    ]
    assert sum(strategy == "in place" for _, _, strategy in counts) > 3000


def test_uses_multi_stage_aggregation_when_partial_aggregation_reduces_rows(spark):
    counts_df = count_by_strategy(spark.range(5000).selectExpr("id % 500 AS key"))
    assert_rows_equal(counts_df, [(key, 10, "in steps") for key in range(500)])


@pytest.mark.parametrize(
    "key",
    ["collate(if(id < 500, 'a', 'A') || id % 500, 'UTF8_LCASE')", "map(1, id % 500)"],
)
def test_collated_and_map_keys_are_grouped_correctly(spark, key):
    counts_df = count_by_strategy(spark.range(1000).selectExpr(f"{key} AS key"))
    assert_rows_equal(counts_df.drop("key"), [(2, "in steps")] * 500)


def test_high_cardinality_profile_shuffles_each_event_once(spark):
    events_df = spark.range(5000).selectExpr(
        "timestamp_seconds(id * 100) AS time", "id % 2000 AS account", "id"
    )
    profile = Profile(
        "time",
        "12 hours",
        "4 hours",
        [],
        ["account"],
        ["count(id) AS n", "count(DISTINCT id) AS ids"],
    )
    assert 5000 <= count_shuffled_rows(apply_profile(events_df, profile)) < 6000


@pytest.mark.parametrize(
    ("duration", "size"), [("6 hours", 3000), ("5 hours", 3000), ("6 hours", 0)]
)
def test_profile_with_skewed_keys_matches_naive_window_expansion(spark, duration, size):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, *map(at, range(110, 135))]),
            rng.choice([None, "a"]),
            0 if rng.random() < 0.2 else rng.choice([None, *range(100)]),
            rng.choice([None, "", "x", "X", "x "]),
            rng.choice([None, 0.0, -0.0, 1.5, -2.25, 8.0, NAN]),
        )
        for _ in range(size)
    ]
    events_df = frame(
        spark,
        "time timestamp, kind string, account long, id string, amount double",
        rows + rows[:50],
    )
    aggregations = [
        "count(*)",
        "count(id)",
        "count(DISTINCT id)",
        "count(DISTINCT amount)",
        "count_if(amount < 0)",
    ]
    aggregations += [
        "sum(amount)",
        "avg(amount)",
        "max(id)",
        "stddev(length(id))",
        "sum(decimal(length(id)))",
    ]
    result_df = apply_profile(
        events_df,
        Profile("time", duration, "2 hours", ["kind"], ["account"], aggregations),
    )
    windows = Windows.of(duration, "2 hours")
    expected_df = window_profile(
        events_df, "time", windows, ["kind", "account"], list(map(F.expr, aggregations))
    )
    assert result_df.dtypes == expected_df.dtypes
    assert_rows_equal(result_df, collect_sorted_rows(expected_df))


def test_preview_with_group_by_keys_does_not_reparse_json(spark, tmp_path):
    inbox = FileStreamHarness(tmp_path)
    inbox.deliver(
        *({"hours": 1, "id": event_id, "channel": "web"} for event_id in "aab")
    )
    job = inbox.job("count(DISTINCT id) AS ids", preview=True)
    result_df = run_batch(
        spark, replace(job, profile=replace(job.profile, group_by_keys=["channel"]))
    ).read()
    assert "from_json" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows_equal(result_df.select("channel", "ids"), [("web", 2)] * 3)


def test_find_duplicate_ids_shuffles_each_event_once(spark):
    events_df = spark.range(5000).selectExpr(
        "id % 4900 AS key", "id % 7 AS amount", "timestamp_seconds(id) AS time"
    )
    assert (
        5000
        <= count_shuffled_rows(find_duplicate_ids(events_df, "key", ["amount"], "time"))
        < 6000
    )


@pytest.mark.parametrize("size", [4000, 0])
def test_find_duplicate_ids_matches_python_reference_on_skewed_data(spark, size):
    rng = random.Random(3)
    ids = [
        rng.choice([None, "hot", "hot", *[str(rng.randrange(4000))] * 7])
        for _ in range(size)
    ]
    ids += ["", "a", "A", "a "] * (size // 1000)
    rows = [
        (
            event_id,
            rng.choice([None, 0.0, -0.0, NAN]),
            rng.choice([None, "", "x"]),
            rng.choice([None, at(1), at(2)]),
        )
        for event_id in ids
    ]
    payloads_by_id = defaultdict(list)
    times_by_id = defaultdict(list)
    for event_id, amount, country, received in rows:
        payloads_by_id[event_id].append(("NaN" if amount is NAN else amount, country))
        times_by_id[event_id] += [received] if received else []
    expected = [
        (
            event_id,
            len(payloads),
            len(set(payloads)),
            min(times_by_id[event_id], default=None),
            max(times_by_id[event_id], default=None),
        )
        for event_id, payloads in payloads_by_id.items()
        if event_id is not None and len(payloads) > 1
    ]
    events_df = frame(
        spark, "id string, amount float, country string, received timestamp", rows
    )
    result_df = find_duplicate_ids(events_df, "id", ["amount", "country"], "received")
    assert result_df.dtypes[1:3] == [("copies", "bigint"), ("versions", "bigint")]
    assert_rows_equal(result_df, expected)
