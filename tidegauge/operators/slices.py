"""Sliding-window aggregation that avoids exploding each event into all of its windows.

Windows are numbered and grouped into blocks of 64, so an event's window membership is a bitmask in one or a few blocks.
Events with the same mask form a slice. Metrics are pre-aggregated per slice, and only the slices are exploded into
windows.

Distinct counts stay exact: the masks of all occurrences of a value are combined with a bitwise OR, which sets one bit
per window containing the value. Each value is therefore shuffled once per block rather than once per window. Every
stage uses a fixed-size buffer and map-side partial aggregation, so no task collects all rows of a group or value.

With many small groups, such as accounts, pre-aggregation barely reduces the data. These groups can instead be shuffled
once and aggregated within their partitions, leaving the multi-stage path for hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import quoted
from tidegauge.functions.windows import Windows
from tidegauge.operators.skew import aggregate_by_key

BLOCK_SIZE = 64

# The sum of squared deviations from the overall mean has a within-slice and a between-slice term, both weighted by
# count. The latter uses covariances to avoid the precision loss of subtracting sums of squares.
_MOMENTS = ["count", "avg", "var_pop", "min"]
_SQUARED_DEVIATIONS_SQL = """(sum({0} * {2}) + count({1}) * greatest(0D,
    covar_pop({0} * MEAN, MEAN) - try_divide(sum({0} * MEAN), sum({0})) * covar_pop({0}, MEAN)))""".replace(
    "MEAN", "if({2} = 0, {3}, {1})"
)

# Maps each function to its per-slice partial aggregates and the SQL template that merges them per window.
_PARTIALS_AND_MERGE = {
    "count": (["count"], "sum({0})"),
    "count_distinct": (["count"], "sum({0})"),
    "sum": (["sum"], "sum({0})"),
    "avg": (["sum", "count"], "try_divide(sum({0}), sum({1}))"),
    "min": (["min"], "min({0})"),
    "max": (["max"], "max({0})"),
    "var_pop": (_MOMENTS, f"try_divide({_SQUARED_DEVIATIONS_SQL}, sum({{0}}))"),
    "var_samp": (_MOMENTS, f"try_divide({_SQUARED_DEVIATIONS_SQL}, sum({{0}}) - 1)"),
    "stddev_pop": (
        _MOMENTS,
        f"sqrt(try_divide({_SQUARED_DEVIATIONS_SQL}, sum({{0}})))",
    ),
    "stddev_samp": (
        _MOMENTS,
        f"sqrt(try_divide({_SQUARED_DEVIATIONS_SQL}, sum({{0}}) - 1))",
    ),
}


@dataclass(frozen=True)
class Metric:
    """A count, distinct count, sum, mean, min, max, variance or standard deviation of a column's non-null values."""

    function: str
    value: Column

    @property
    def summand(self) -> Column:
        """The aggregation input, cast to double for means, variances and standard deviations."""
        needs_double = (
            self.function == "avg" or _PARTIALS_AND_MERGE[self.function][0] == _MOMENTS
        )
        return self.value.cast("double") if needs_double else self.value

    def in_two_steps(self, column: str) -> tuple[dict[str, Column], Column]:
        """Return the named partial aggregates of `column`, which holds `summand`, and their merge expression."""
        functions, merge_sql = _PARTIALS_AND_MERGE[self.function]
        partials = {
            f"{column}_{func}": F.expr(f"{func}({column}) AS {column}_{func}")
            for func in functions
        }
        return partials, F.expr(merge_sql.format(*partials))


def sliced_profile(
    events: DataFrame,
    time_field: str,
    windows: Windows,
    group_cols: Sequence[str],
    metrics: Mapping[str, Metric],
    many_groups: bool = False,
) -> DataFrame:
    """Return one row per non-empty window and group: `window_start`, `window_end`, group columns, then metrics.

    With `many_groups`, an extra pass counts events to find the groups small enough to aggregate in a single shuffle.
    """
    inputs, distinct_cols, regular_partials, distinct_partials, merge_exprs = (
        {},
        [],
        {},
        {},
        {},
    )
    for index, (name, metric) in enumerate(metrics.items()):
        column = f"_value_{index}"
        # A regular count only needs a non-null flag, which keeps long strings out of the shuffle.
        inputs[column] = (
            F.when(metric.value.isNotNull(), True)
            if metric.function == "count"
            else metric.summand
        )
        partials, merge_exprs[name] = metric.in_two_steps(column)
        if metric.function == "count_distinct":
            distinct_cols.append(column)
            distinct_partials |= partials
        else:
            regular_partials |= partials

    masked_df = with_window_masks(events, time_field, windows, group_cols, inputs)
    keys = [quoted(name) for name in masked_df.columns[: len(group_cols)]]

    def aggregate_sliced(df: DataFrame) -> DataFrame:
        regular_aggs = list(regular_partials.values())
        if distinct_cols:
            df = _merge_window_masks(
                df, keys, list(inputs), distinct_cols, regular_aggs
            )
            # One row per slice now holds the regular aggregates; they are empty on the distinct-value rows.
            regular_aggs = [
                F.max(partial).alias(partial) for partial in regular_partials
            ]
        slices_df = df.groupBy(*keys, "_block", "_mask").agg(
            *regular_aggs, *distinct_partials.values()
        )
        return aggregate_windows(slices_df, windows, keys, merge_exprs)

    def aggregate_directly(df: DataFrame) -> DataFrame:
        return _aggregate_events(df, windows, keys, list(inputs), metrics)

    if not (many_groups and group_cols):
        return aggregate_sliced(masked_df)
    return aggregate_by_key(
        masked_df,
        keys,
        aggregate_directly,
        aggregate_sliced,
        distinct=["_block", *distinct_cols],
        fan_out=windows.overlap,
    )


def distinct_value_profile(
    events: DataFrame,
    time_field: str,
    windows: Windows,
    group_cols: Sequence[str],
    fields: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Like `sliced_profile`, but apply arbitrary aggregates to the distinct values of `fields` in each window.

    Each aggregate must reference only one of the fields and ignore nulls.
    """
    df = with_window_masks(
        events,
        time_field,
        windows,
        group_cols,
        {field: F.col(field) for field in fields},
    )
    return aggregate_windows(
        _merge_window_masks(df, group_cols, fields, fields, []),
        windows,
        group_cols,
        aggregates,
    )


def with_window_masks(
    events: DataFrame,
    time_field: str,
    windows: Windows,
    group_cols: Sequence[str],
    inputs: Mapping[str, Column],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per event and `_block`, with its group columns, inputs and window membership `_mask`.

    `block_size` must be a power of two, at most 64.
    """
    first = windows.first_number(time_field)
    last = windows.last_number(time_field)
    numbered_df = events.filter(F.isnotnull(time_field)).select(
        *group_cols,
        *(expr.alias(name) for name, expr in inputs.items()),
        first.alias("_first"),
        last.alias("_last"),
    )
    shift = block_size.bit_length() - 1
    return (
        numbered_df.selectExpr(
            "*", f"explode(sequence(_first >> {shift}, _last >> {shift})) AS _block"
        )
        .selectExpr(
            "*",
            f"""(-1L << int(greatest(_first - _block * {block_size}, 0)))
                & (-1L >>> int(63 - least(_last - _block * {block_size}, {block_size - 1}))) AS _mask""",
        )
        .drop("_first", "_last")
    )


def aggregate_windows(
    masked_df: DataFrame,
    windows: Windows,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Explode rows into the windows encoded by `_block` and `_mask`, then aggregate per window and group."""
    return (
        masked_df.selectExpr("*", f"explode(sequence(0, {BLOCK_SIZE - 1})) AS _bit")
        .filter("bit_get(_mask, _bit) = 1")
        .groupBy(F.expr(f"_block * {BLOCK_SIZE} + _bit AS _number"), *group_cols)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            *windows.bounds(F.col("_number")), *group_cols, *map(quoted, aggregates)
        )
    )


def _aggregate_events(
    df: DataFrame,
    windows: Windows,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Compute each metric over its column in `value_cols`, without a shuffle if `df` is partitioned by group.

    For distinct counts, an occurrence of a value counts only in windows not covered by a preceding occurrence.
    """
    aggregates = {}
    for column, (name, metric) in zip(value_cols, metrics.items()):
        if metric.function == "count_distinct":
            window_spec = Window.partitionBy(*group_cols, "_block", column).orderBy(
                "_mask"
            )
            seen_mask = F.bit_or("_mask").over(
                window_spec.rowsBetween(Window.unboundedPreceding, -1)
            )
            df = df.withColumn(f"{column}_seen", F.coalesce(seen_mask, F.lit(0)))
            aggregates[name] = F.expr(
                f"count_if({column} IS NOT NULL AND bit_get({column}_seen, _bit) = 0)"
            )
        else:
            aggregates[name] = F.expr(f"{metric.function}({column})")
    return aggregate_windows(df, windows, group_cols, aggregates)


def _merge_window_masks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    distinct_cols: Sequence[str],
    slice_aggs: Sequence[Column],
) -> DataFrame:
    """Deduplicate each of `distinct_cols` per group and block, combining the window masks with a bitwise OR.

    To cover all `value_cols` in one scan, each event is expanded into grouping sets identified by `_lane`: one per
    distinct column, plus one keyed by mask for `slice_aggs`. A value is null outside its own grouping set.
    """
    slice_set_id = len(distinct_cols)
    set_ids_sql = ", ".join(
        str(set_id) for set_id in range(slice_set_id + bool(slice_aggs))
    )
    set_ids = {
        col: distinct_cols.index(col) if col in distinct_cols else slice_set_id
        for col in value_cols
    }
    return (
        df.selectExpr("*", f"explode(array({set_ids_sql})) AS _lane")
        .withColumns(
            {
                col: F.expr(f"if(_lane = {set_id}, {quoted(col)}, NULL)")
                for col, set_id in set_ids.items()
            }
        )
        .groupBy(
            *group_cols,
            "_block",
            F.expr(f"if(_lane = {slice_set_id}, _mask, NULL) AS _slice"),
            *distinct_cols,
        )
        .agg(F.bit_or("_mask").alias("_mask"), *slice_aggs)
    )
