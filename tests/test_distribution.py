"""Test order statistics against brute force, using low thresholds to exercise the code paths for very large groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import at, frame
from tests.odd_tables import INFINITY, NAN
from tidegauge.functions.windows import DAILY_WINDOWS
from tidegauge.operators import lookup
from tidegauge.operators.clipping import clipped_stats
from tidegauge.operators.distribution import distribution_drift, exact_percentiles
from tidegauge.operators.ranks import Sample, rank_values
from tidegauge.queries.lateness import (
    WATERMARK_DELAY_CHOICE_SQL,
    watermark_delay_choice,
)
from tidegauge.session import session_settings

IGNORED_VALUES = [None, NAN, INFINITY, -INFINITY]


def generate_samples(seed):
    rng = np.random.default_rng(seed)
    return {
        "heavy tails": rng.standard_cauchy(1500) * 40,
        "tight cluster": np.append(1e9 + rng.normal(0, 0.01, 600), [1.00001e9, 0.0]),
        "huge outlier": np.append(rng.normal(50, 5, 200), 1e30),
        "mostly equal": np.append(np.full(500, 19.99), rng.uniform(19.9, 20.1, 40)),
        "all equal": np.full(30, 0.1),
        "single": np.array([-3.0]),
        None: np.array([0.0, -0.0, 5e-324, -1e-300, 2.0]),
    }


def samples_to_rows(groups):
    return [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), *IGNORED_VALUES]
    ]


@pytest.fixture(
    params=["ordinary", "crowded bands", "crowded bands, too many to broadcast"]
)
def max_band_rows(request, monkeypatch):
    if "broadcast" in request.param:
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    return 20 if "crowded" in request.param else 10_000


def test_percentiles_are_exact(spark, max_band_rows):
    groups = generate_samples(1)
    quantiles = {"low": 0, "third": 1 / 3, "median": 0.5, "tail": 0.99, "high": 1}
    df = frame(
        spark,
        "name string, value double",
        [*samples_to_rows(groups), ("nothing finite", NAN)],
    )
    result = exact_percentiles(
        df, ["name"], "value", quantiles, max_band_rows
    ).collect()
    assert {row.name: row.value_count for row in result} == {
        name: len(values) for name, values in groups.items()
    }
    for name, _, *actual in result:
        assert actual == pytest.approx(
            np.quantile(groups[name], [*quantiles.values(), 1]), rel=1e-14
        )


def test_ranks_are_exact_without_grouping(spark):
    values = np.repeat(np.linspace(100, 101, 90), 3)
    df = frame(spark, "value double", [(value,) for value in values.tolist()])
    ranked_df = rank_values(
        df,
        [],
        F.col("value"),
        [Sample("n", F.lit(True))],
        F.lit(True),
        max_band_rows=10,
    )
    expected = [
        (value, 3 * index, 3, 270)
        for index, value in enumerate(np.unique(values).tolist())
    ]
    assert_rows_equal(
        ranked_df.select("_value", "n_below", "n_at", "n_total"), expected
    )


def test_drift_equals_ks_statistic_between_consecutive_days(spark, max_band_rows):
    samples_by_day = {
        0: generate_samples(1),
        1: generate_samples(2),
        3: generate_samples(3),
    }
    samples_by_day[1]["huge outlier"] = samples_by_day[1]["huge outlier"] * 100
    rows = [
        (at(24 * day + 5), *row)
        for day, groups in samples_by_day.items()
        for row in samples_to_rows(groups)
    ]
    events_df = frame(
        spark,
        "time timestamp, name string, value double",
        [*rows, (None, "single", 1.0)],
    )

    def compute_ks_statistic(sample_a, sample_b):
        return max(
            float(abs(np.mean(sample_a <= x) - np.mean(sample_b <= x)))
            for x in [*sample_a, *sample_b]
        )

    expected = [
        (
            at(24),
            name,
            len(values),
            len(values),
            compute_ks_statistic(values, samples_by_day[0][name]),
        )
        for name, values in samples_by_day[1].items()
    ]
    assert_rows_equal(
        distribution_drift(
            events_df, "time", DAILY_WINDOWS, ["name"], "value", max_band_rows
        ),
        expected,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, lookup.MAX_BROADCAST_BYTES])
def test_clipping_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_bytes
):
    def sigma_clip(values):
        retained, passes = values, 0
        while passes < 6 and np.ptp(retained) > 0:
            inliers = retained[
                abs(retained - retained.mean()) <= 3 * retained.std(ddof=1)
            ]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        return (
            passes,
            len(retained),
            len(values) - len(retained),
            retained.mean(),
            retained.std(ddof=1) if len(retained) > 1 else None,
        )

    groups = generate_samples(4)
    df = frame(spark, "name string, value double", samples_to_rows(groups))
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    result = clipped_stats(df, ["name"], "value", max_passes=6).collect()
    assert len(result) == len(groups) and max(row.passes for row in result) == 6
    for name, *actual, stddev in result:
        *expected, expected_stddev = sigma_clip(groups[name])
        assert actual == pytest.approx(expected, rel=1e-12)
        assert stddev == (
            None
            if name == "single"
            else pytest.approx(expected_stddev, rel=1e-6, abs=1e-12)
        )


def test_watermark_delay_choice_matches_sql_without_broadcast(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        watermark_delay_choice(spark, awkward_tables),
        awkward_tables,
        WATERMARK_DELAY_CHOICE_SQL,
    )


def test_shuffle_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(4000).select(F.lit("hot").alias("key"), "id")
    lookup_table = lookup.write_lookup(
        frame(spark, "key string, figure int", [("hot", 1), ("cold", 2)]),
        ["key"],
        "figures",
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = lookup_table.join(skewed_df, ["figure"]).select(
            F.spark_partition_id().alias("task"), "figure"
        )
        partition_sizes = [
            size for _, size in joined_df.groupBy("task").sum("figure").collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1200
