"""Exact DISTINCT aggregates for streams, which Structured Streaming does not support natively.

The query runs a single regular aggregation with the distinct columns added to its grouping key. Spark then manages the
state, partitions it by value and evicts it as the watermark advances. The emitted rows are rolled up per window and
group before being written to the sink.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import empty_dataframe, null_safe_join, quoted
from tidegauge.functions.windows import WINDOW_COLUMNS
from tidegauge.operators.profile import window_profile
from tidegauge.operators.slices import Metric
from tidegauge.plans.profile import (
    EVENT_TIME,
    Result,
    group_fields,
    find_referenced_fields,
    mergeable_metrics,
    get_metric_expressions,
    plan_profile,
    profile_aggregates,
    profile_windows,
    with_event_time,
)
from tidegauge.settings import Profile
from tidegauge.sinks.base import BatchSink
from tidegauge.sinks.keyed_table import UpsertTableSink

_COPIES_PER_ROW = 4096


@dataclass(frozen=True)
class ValueStream:
    """Aggregated `rows` keyed by `groups` and `values`, with a function that rolls a micro-batch up into the result."""

    rows: DataFrame
    groups: Sequence[str]
    values: Sequence[str]
    roll_up: Callable[[DataFrame], Result]


@dataclass(frozen=True)
class _AggregationPlan:
    """The derived input columns, extra state keys, stateful aggregates and rollup aggregates of a `ValueStream`."""

    inputs: Mapping[str, Column]
    values: Sequence[str]
    in_state: Sequence[Column]
    in_roll_up: Sequence[Column]
    unfold: Callable[[DataFrame], DataFrame] = lambda df: df


def plan_value_stream(events: DataFrame, profile: Profile) -> ValueStream:
    """Build the streaming aggregation for a profile with DISTINCT aggregates."""
    result = plan_profile(empty_dataframe(events.sparkSession, events.schema), profile)
    metrics = mergeable_metrics(profile, result.rows.schema)
    plan = (
        _plan_by_distinct_values(metrics)
        if metrics
        else _plan_by_distinct_records(events, profile)
    )
    group_cols = {
        f"_group_{index}": F.col(name)
        for index, name in enumerate(group_fields(profile))
    }
    input_df = with_event_time(events, profile).withColumns(
        {**group_cols, **plan.inputs}
    )
    state_keys = [*group_cols, *map(quoted, plan.values)]
    state_df = window_profile(
        input_df, EVENT_TIME, profile_windows(profile), state_keys, plan.in_state
    )

    def roll_up(batch_df: DataFrame) -> Result:
        totals_df = (
            plan.unfold(batch_df)
            .groupBy(*WINDOW_COLUMNS, *group_cols)
            .agg(*plan.in_roll_up)
        )
        return replace(
            result,
            rows=totals_df.toDF(*result.rows.columns).to(
                result.rows.schema.toNullable()
            ),
        )

    return ValueStream(state_df, [*WINDOW_COLUMNS, *group_cols], plan.values, roll_up)


def _plan_by_distinct_values(metrics: Mapping[str, Metric]) -> _AggregationPlan:
    """Add only the distinct-count columns to the state key, and store other metrics as partial aggregates."""
    inputs = {}
    distinct_cols = []
    state_aggs = [F.count("*").alias("_copies")]
    rollup_aggs = []
    # With a single distinct column, values are already unique per window and group. With several, they can repeat.
    has_single_distinct = (
        sum(metric.function == "count_distinct" for metric in metrics.values()) == 1
    )
    for index, metric in enumerate(metrics.values()):
        name = f"_value_{index}"
        inputs[name] = metric.summand
        if metric.function == "count_distinct":
            distinct_cols.append(name)
            rollup_aggs.append(
                F.count(name) if has_single_distinct else F.count_distinct(name)
            )
        else:
            partials, merge_expr = metric.in_two_steps(name)
            state_aggs += partials.values()
            rollup_aggs.append(merge_expr)
    return _AggregationPlan(inputs, distinct_cols, state_aggs, rollup_aggs)


def _plan_by_distinct_records(events: DataFrame, profile: Profile) -> _AggregationPlan:
    """Plan non-mergeable aggregates by counting each combination of their fields, so the input can be rebuilt."""

    def replicate_rows(counts_df: DataFrame) -> DataFrame:
        chunks = counts_df.selectExpr(
            "*", f"explode(sequence(1L, _copies, {_COPIES_PER_ROW})) AS _from"
        )
        return chunks.selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_COPIES_PER_ROW - 1}, _copies))) AS _n",
        )

    fields = find_referenced_fields(events.columns, get_metric_expressions(profile))
    return _AggregationPlan(
        {},
        fields,
        [F.count("*").alias("_copies")],
        profile_aggregates(events, profile),
        replicate_rows,
    )


class RollupSink(BatchSink):
    """Rolls up each micro-batch of a `ValueStream`, applies `publish` and writes the rows to `sink`.

    In append and complete modes, a batch contains all rows of its windows and is rolled up directly. In update mode it
    contains only the changed values, so these are upserted into a table at `values_path` and the affected groups are
    recomputed from that table.
    """

    def __init__(
        self,
        stream: ValueStream,
        publish: Callable[[Result], DataFrame],
        sink: BatchSink,
        values_path: str | None,
    ):
        self._stream = stream
        self._publish = publish
        self._sink = sink
        schema = stream.rows.schema.toNullable().add("_changed_in", "long")
        keys = [*stream.groups, *stream.values]
        self._values = values_path and UpsertTableSink(
            stream.rows.sparkSession, values_path, schema, keys
        )

    def write(self, batch_df: DataFrame, version: int) -> None:
        full_groups_df = (
            self._touched_groups(batch_df, version) if self._values else batch_df
        )
        self._sink.write(self._publish(self._stream.roll_up(full_groups_df)), version)

    def read(self) -> DataFrame:
        return self._sink.read()

    def superseded(self) -> list[str]:
        return self._sink.superseded() + (
            self._values.superseded() if self._values else []
        )

    def _touched_groups(self, changes_df: DataFrame, version: int) -> DataFrame:
        self._values.write(
            changes_df.withColumn("_changed_in", F.lit(version).cast("long")), version
        )
        changed_keys = (
            self._values.batches(version)
            .filter(F.col("_changed_in") == version)
            .select(*self._stream.groups)
        )
        # A literal lower bound lets the scan skip files that only contain older windows.
        min_start = F.lit(
            changed_keys.agg(F.unix_micros(F.min("window_start"))).first()[0]
        ).cast("long")
        recent_df = self._values.read().filter(
            F.col("window_start") >= F.timestamp_micros(min_start)
        )
        return null_safe_join(
            recent_df, changed_keys.distinct(), self._stream.groups, "left_semi"
        )
