from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.helpers import frame
from tidegauge.llm.components import connected_components
from tidegauge.llm.groups import with_group_aggregates
from tidegauge.llm.shared_keys import (
    _PACKET_SCHEMA,
    _build_initial_packets,
    _reshuffle_packets,
    _find_shared_keys_in_shard,
    _plan_hop_spans,
    shared_keys,
)
from tidegauge.llm.texts import to_record_batch, iter_batch_rows
from tidegauge.llm.training import bounded_sample
from tidegauge.llm.workspace import workspace
from tidegauge.session import session_settings


def test_connected_components_resolves_chain_and_large_star_across_tasks(spark):
    chain = random.Random(0).sample(range(100, 400), 60)
    leaves = range(1000, 1200)
    edges = [
        *itertools.pairwise(chain),
        *((5000, leaf) for leaf in leaves),
        (7, 7),
        (9, 8),
        (8, 9),
    ]
    expected = [
        (node, min(group))
        for group in (chain, [*leaves, 5000], [8, 9])
        for node in sorted(group)[1:]
    ]
    with workspace(spark, "trial") as save:
        assert_rows_equal(
            connected_components(
                frame(spark, "a long, b long", edges), save, links_per_task=50
            ),
            expected,
        )


def test_group_aggregates_do_not_shuffle_hot_key_into_one_partition(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS key")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result = (
            with_group_aggregates(df, "key", "id", size=(F.sum, F.lit(1)))
            .select("size", F.spark_partition_id())
            .collect()
        )
    assert Counter(size for size, _ in result) == {2990: 2990, 1: 10}
    assert max(Counter(partition_id for _, partition_id in result).values()) < 1600


@pytest.mark.parametrize("parcels_per_load", [4096, 6, 3])
def test_finds_shared_keys_with_and_without_skew(spark, parcels_per_load):
    rows = [(owner, bytes([0, owner])) for owner in range(10, 60)] + [
        (1, b"\0\1"),
        (2, b"\1\2\2\3"),
        (3, b""),
    ]
    df = frame(spark, "owner long, data binary", rows[:50]).coalesce(1)
    df = df.union(frame(spark, "owner long, data binary", rows[50:]))
    result = shared_keys(
        df, lambda data: np.array(list(data), np.uint64), 100, parcels_per_load
    )
    assert_rows_equal(
        result.select("owner", "key"),
        [(owner, key) for owner, data in rows for key in data if key < 3],
    )
    assert result.select("key", "company").distinct().count() == 3


def test_hot_key_is_distributed_across_all_shards():
    packets = _build_initial_packets(
        np.zeros(8000, np.uint64), np.arange(8000), shards=16
    )
    assert max(len(keys) // 8 for _, keys, _, _ in packets) < 600


def test_avoids_tiny_packets_when_shards_outnumber_keys_per_batch():
    keys, num_shards = np.arange(1 << 19), 3_000_000
    first_span, last_span = _plan_hop_spans(num_shards, 4096)
    packets = _build_initial_packets(
        keys.view(np.uint64), keys // 100, num_shards, first_span
    )
    assert last_span == 1 and min(len(keys) // 8 for _, keys, _, _ in packets) > 10


def test_multi_hop_shuffle_is_balanced_and_matches_direct_shuffle(spark):
    batches = [
        (keys.view(np.uint64), keys // 10)
        for keys in np.arange(64_000).reshape(400, -1)
    ]

    def build_packets(span):
        return [
            packet
            for batch in batches
            for packet in _build_initial_packets(*batch, shards=64, span=span)
        ]

    def map_keys_to_shards(packets):
        return {
            key: shard
            for shard, keys, _, _ in packets
            for key in np.frombuffer(keys, np.uint64).tolist()
        }

    first_hop_counts = Counter(map_keys_to_shards(build_packets(span=8)).values())
    assert len(first_hop_counts) == 64 and max(first_hop_counts.values()) < 1500
    result = _reshuffle_packets(
        frame(
            spark,
            "stop long, keys binary, owners binary, roles binary",
            build_packets(span=8),
        ),
        64,
        span=1,
    )
    assert map_keys_to_shards(result.collect()) == map_keys_to_shards(
        build_packets(span=1)
    )


def test_shard_emits_bounded_batches_for_key_that_is_hot_only_across_batches(
    monkeypatch,
):
    monkeypatch.setattr("tidegauge.llm.shared_keys.KEYS_PER_LOAD", 1000)
    batches = (
        _build_initial_packets(
            np.uint64([7, 10 + owner]), np.int64([owner, owner]), shards=1
        )
        for owner in range(3000)
    )
    result = list(
        _find_shared_keys_in_shard(
            to_record_batch(list(packets), _PACKET_SCHEMA) for packets in batches
        )
    )
    assert max(map(len, result)) < 400
    assert sorted(row for batch in result for row in iter_batch_rows(batch)) == [
        (owner, 7, 7) for owner in range(3000)
    ]


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=n), 100, "id").collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
