"""Tests for the physical plan properties that determine how queries scale."""

from __future__ import annotations

import re

import pytest

from tidegauge.queries import (
    amounts,
    crosstabs,
    decoding,
    estimates,
    lateness,
    quality,
    trends,
    upkeep,
    windows,
)


@pytest.fixture
def plan_of(spark, recorded_tables, capsys):
    def get_final_plan(query):
        result_df = query(spark, recorded_tables)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        windows.table_profile,
        windows.group_window_only,
        windows.window_long_overlap,
        windows.count_windows,
        windows.pivot_windows,
        quality.column_profile,
        quality.dominant_values,
        quality.duplicate_ids,
        quality.nested_profile,
        quality.payload_key_profile,
        crosstabs.crosstab_association,
        estimates.approx_distinct_accuracy,
        trends.top_countries,
        trends.window_change,
        upkeep.index_daily_rollup,
    ],
)
def test_input_is_scanned_once_and_aggregated_before_first_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1 and "Python" not in plan
    first_stage = plan.split("FileScan")[0].rpartition("Exchange")[2]
    assert "Aggregate" in first_stage


@pytest.mark.parametrize(
    "query",
    [
        crosstabs.channel_cells,
        amounts.amount_drift,
        lateness.watermark_delay_choice,
        trends.volume_forecast,
    ],
)
def test_joins_are_equi_joins(plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [decoding.decoded_transactions, decoding.event_time_mixed, windows.table_profile],
)
def test_payloads_are_parsed_once_and_rechecked_only_on_error(plan_of, query):
    assert re.findall(r"from_json\(StructField\(([a-z]+)", plan_of(query)) == [
        "fault",
        "content",
    ]


def test_decoding_pushes_down_topic_filter_and_avoids_shuffle(plan_of):
    plan = plan_of(decoding.decoded_transactions)
    assert (
        "EqualTo(topic,models)" in plan
        and "Exchange" not in plan
        and "msg_key" not in plan
    )


def test_profile_prunes_columns_and_pushes_down_event_time_null_filter(plan_of):
    plan = plan_of(windows.project_output)
    assert "ReadSchema: struct<id:string,time_field:timestamp,country:string>" in plan
    assert "IsNotNull(time_field)" in plan


@pytest.mark.parametrize(
    "query", [windows.window_long_overlap, windows.transaction_profile]
)
def test_long_overlaps_and_distinct_counts_do_not_expand_events_into_windows(
    plan_of, query
):
    assert "Expand" not in plan_of(query)
