"""Build DataFrames from `Profile` and `Crosstab` settings.

Each step is resolved against the input schema as it is built, so an invalid setting is reported by name before any data
is read. The same functions handle batch and streaming DataFrames.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType, TimestampNTZType, TimestampType

from tidegauge.functions.columns import quoted
from tidegauge.functions.event_time import from_utc_ntz
from tidegauge.functions.windows import WINDOW_COLUMNS, Windows, parse_duration_micros
from tidegauge.operators.crosstab import count_pairs
from tidegauge.operators.profile import pivot_conditions, window_profile
from tidegauge.operators.slices import Metric, sliced_profile
from tidegauge.plans.errors import blame, require
from tidegauge.plans.metrics import (
    parse_metrics,
    extract_mergeable_calls,
    uses_distinct,
)
from tidegauge.settings import METRICS, STATS, Crosstab, Job, Pivot, Profile, Source

EVENT_TIME = "_event_time"

# Up to this many windows per event, aggregating each event once per window is cheaper than slicing's extra shuffle.
_MAX_CHEAP_OVERLAP = 4


@dataclass(frozen=True)
class Result:
    """An aggregated DataFrame, its leading key columns, and the fields to select for output."""

    rows: DataFrame
    keys: Sequence[str]
    select_fields: Sequence[str] = ("*",)
    nested_window: bool = False

    @property
    def published_keys(self) -> Sequence[str]:
        """The key column names as they appear in the output when `*` is selected."""
        return (
            ["window", *self.keys[len(WINDOW_COLUMNS) :]]
            if self.nested_window
            else self.keys
        )

    def published(self, *extra_columns: Column) -> DataFrame:
        """Select the output fields, followed by any extra columns."""
        df, fields = self.rows, self.select_fields
        if self.nested_window:
            df = df.selectExpr(
                "struct(window_start AS start, window_end AS end) AS window", "*"
            )
            fields = [
                "* EXCEPT (window_start, window_end)" if expr.strip() == "*" else expr
                for expr in fields
            ]
        return df.select(*map(F.expr, fields), *extra_columns)


def apply_profile(events: DataFrame, profile: Profile) -> DataFrame:
    """Compute a profile over a batch or streaming DataFrame and select its output fields."""
    return plan_profile(events, profile).published()


def plan_job(events: DataFrame, job: Job) -> dict[str, Result]:
    """Plan the job's results over `events`, keyed by name: `metrics`, `stats` or both."""
    enabled = {
        METRICS: job.profile and (job.output or job.preview),
        STATS: job.crosstab,
    }
    return {
        name: plan_result(events, job, name)
        for name, is_enabled in enabled.items()
        if is_enabled
    }


def plan_result(events: DataFrame, job: Job, name: str) -> Result:
    """Plan the job's `metrics` or `stats` result, depending on `name`."""
    return (
        plan_profile(events, job.profile)
        if name == METRICS
        else plan_crosstab(events, job.crosstab, job.profile)
    )


def plan_profile(events: DataFrame, profile: Profile) -> Result:
    """Plan the profile's aggregation, with one row per non-empty window and group."""
    windows = profile_windows(profile)
    timed_events = with_event_time(events, profile)
    group_columns = _groups(events, profile)
    aggregates = profile_aggregates(events, profile)
    require(aggregates, "aggregations", "at least one aggregate is needed")
    with blame("aggregations"):
        df = window_profile(
            timed_events, EVENT_TIME, windows, group_columns, aggregates
        )
    _require_unique_column_names(df, "aggregations")
    prefer_slicing = windows.overlap > (
        1 if uses_distinct(profile.aggregations) else _MAX_CHEAP_OVERLAP
    )
    if not events.isStreaming and prefer_slicing:
        df = (
            _plan_sliced_metrics(timed_events, profile, df.schema)
            or _plan_sliced_formulas(timed_events, profile, df.schema)
            or df
        )
    keys = df.columns[: len(WINDOW_COLUMNS) + len(group_columns)]
    result = Result(df, keys, profile.select_fields, profile.nested_window)
    require(
        _require_strings(profile.select_fields, "select_fields"),
        "select_fields",
        "at least one field is needed",
    )
    with blame("select_fields"):
        _require_unique_column_names(result.published(), "select_fields")
    return result


def plan_crosstab(
    events: DataFrame, crosstab: Crosstab, profile: Profile | None = None
) -> Result:
    """Plan one row per observed value pair, with its `pair_count`. A windowed crosstab uses the profile's windows."""
    pair_fields = (crosstab.rows, crosstab.columns)
    with blame("crosstab"):
        counts = count_pairs(events, *_require_strings(pair_fields, "crosstab"))
    _require_unique_column_names(counts, "crosstab")
    if not crosstab.windowed:
        return Result(counts, counts.columns[:2])
    require(
        profile, "profile", "a windowed crosstab takes its windows from the profile"
    )
    crosstab_profile = replace(
        profile,
        group_by_fields=pair_fields,
        group_by_keys=(),
        aggregations=("count(*) AS pair_count",),
        pivot=None,
        select_fields=("*",),
    )
    return plan_profile(events, crosstab_profile)


def prune_source_fields(job: Job, *result_names: str) -> Source:
    """Prune the job's source to the fields the named results (default: all) reference, so no others are parsed."""
    result_names = result_names or (METRICS, STATS)
    expressions = []
    profile = job.profile
    crosstab = job.crosstab if STATS in result_names else None
    if crosstab:
        expressions += [crosstab.rows, crosstab.columns]
    if profile and (METRICS in result_names or crosstab.windowed):
        expressions += [profile.window_field, profile.watermark_field or ""]
    if profile and METRICS in result_names:
        expressions += [*group_fields(profile), *get_metric_expressions(profile)]
    used_fields = find_referenced_fields(job.source.record_type.fields, expressions)
    return (
        replace(job.source, record_type=job.source.record_type.only(*used_fields))
        if used_fields
        else job.source
    )


def get_metric_expressions(profile: Profile) -> list[str]:
    """Return the SQL expressions used to compute a profile's metrics."""
    return [
        *profile.aggregations,
        *([profile.pivot.field, profile.pivot.measure] if profile.pivot else []),
    ]


def find_referenced_fields(
    fields: Iterable[str], expressions: Sequence[str]
) -> list[str]:
    """Return the fields the SQL expressions may reference, by name or through a wildcard function argument."""
    sql_text = " ".join(expressions).lower().replace("count(*)", "")
    if re.search(r"[(,.]\s*(distinct\s*)?\*", sql_text):
        return list(fields)
    return [
        name
        for name in fields
        if re.search(
            rf"(?<!\w){re.escape(name.lower().replace('`', '``'))}(?!\w)", sql_text
        )
    ]


def profile_aggregates(events: DataFrame, profile: Profile) -> list[Column]:
    """Build the profile's aggregate columns, followed by its pivot aggregates."""
    return [
        *_parse_aggregates(events, profile.aggregations),
        *_build_pivot_aggregates(events, profile.pivot),
    ]


def profile_windows(profile: Profile) -> Windows:
    """Build the window specification from the profile's window and slide durations."""
    with blame("window_duration"):
        Windows.of(profile.window_duration)
    with blame("slide_duration"):
        return Windows.of(profile.window_duration, profile.slide_duration)


def has_window_watermark(profile: Profile) -> bool:
    """Return whether the window field has a watermark, which a stream needs to close its windows."""
    watermark_field = profile.watermark_field or profile.window_field
    return (
        profile.watermark_duration is not None
        and watermark_field.lower() == profile.window_field.lower()
    )


def needs_key_count_pass(profile: Profile) -> bool:
    """Return whether a batch input may be rescanned to find entity keys whose distinct counts need only one shuffle."""
    has_low_overlap = 1 < profile_windows(profile).overlap <= _MAX_CHEAP_OVERLAP
    return (
        bool(profile.group_by_keys)
        and has_low_overlap
        and uses_distinct(profile.aggregations)
    )


def with_event_time(events: DataFrame, profile: Profile) -> DataFrame:
    """Add the `_event_time` column used for window assignment and apply the profile's watermark, if any."""
    timed_events = events.withColumn(
        EVENT_TIME, to_event_timestamp(events, profile.window_field, "window_field")
    )
    if profile.watermark_duration is None:
        return timed_events
    with blame("watermark_duration"):
        delay = f"{parse_duration_micros(profile.watermark_duration)} microseconds"
    watermark_column = EVENT_TIME if has_window_watermark(profile) else "_watched_time"
    if watermark_column != EVENT_TIME:
        timed_events = timed_events.withColumn(
            watermark_column,
            to_event_timestamp(events, profile.watermark_field, "watermark_field"),
        )
    # Skip the watermark for batch DataFrames, where its only effect is to block predicate pushdown.
    return (
        timed_events.withWatermark(watermark_column, delay)
        if events.isStreaming
        else timed_events
    )


def group_fields(profile: Profile) -> list[str]:
    """Return the dimensions followed by the entity keys, deduplicated case-insensitively."""
    unique_fields: dict[str, str] = {}
    for name in (*profile.group_by_fields, *profile.group_by_keys):
        unique_fields.setdefault(name.lower(), name)
    return list(unique_fields.values())


def mergeable_metrics(
    profile: Profile, result_schema: StructType
) -> dict[str, Metric] | None:
    """Return the metrics by result column name, or None if any cannot be merged exactly from partial aggregates."""
    metrics = parse_metrics(profile.aggregations, profile.pivot)
    if metrics is None:
        return None
    metric_fields = result_schema.fields[-len(metrics) :]
    # Averages are merged as doubles, which would lose decimal precision and cannot represent intervals.
    if any(
        metric.function == "avg" and field.dataType != DoubleType()
        for field, metric in zip(metric_fields, metrics)
    ):
        return None
    return {field.name: metric for field, metric in zip(metric_fields, metrics)}


def to_event_timestamp(events: DataFrame, field: str, setting: str) -> Column:
    """Return `field` as a TIMESTAMP, treating TIMESTAMP_NTZ as UTC. Other types raise `SettingError` for `setting`."""
    require(isinstance(field, str), setting, "a field name is needed")
    with blame(setting):
        data_types = [column.dataType for column in events.select(field).schema]
    require(
        data_types in ([TimestampType()], [TimestampNTZType()]),
        setting,
        f"{field} is not a timestamp",
    )
    return (
        F.col(field) if data_types == [TimestampType()] else from_utc_ntz(F.col(field))
    )


def _plan_sliced_metrics(
    timed_events: DataFrame, profile: Profile, result_schema: StructType
) -> DataFrame | None:
    """Plan the profile from time slices to avoid duplicating events across windows.

    Returns None unless every aggregation is a single mergeable aggregate call.
    """
    metrics = mergeable_metrics(profile, result_schema)
    if not metrics:
        return None
    windows = profile_windows(profile)
    group_columns = group_fields(profile)
    df = sliced_profile(
        timed_events,
        EVENT_TIME,
        windows,
        group_columns,
        metrics,
        many_groups=needs_key_count_pass(profile),
    )
    return df.to(result_schema.toNullable())


def _plan_sliced_formulas(
    timed_events: DataFrame, profile: Profile, result_schema: StructType
) -> DataFrame | None:
    """Plan formulas over mergeable aggregates, such as ratios and ranges, from time slices.

    Returns None if the aggregations cannot be rewritten this way.
    """
    calls, formulas = extract_mergeable_calls(profile.aggregations)
    if (
        not calls
        or parse_metrics(calls, profile.pivot) is None
        or find_referenced_fields(timed_events.columns, formulas)
    ):
        return None
    base_profile = replace(profile, aggregations=calls)
    windows = profile_windows(profile)
    group_columns = group_fields(profile)
    try:
        expanded = window_profile(
            timed_events,
            EVENT_TIME,
            windows,
            group_columns,
            profile_aggregates(timed_events, base_profile),
        )
        if (
            base_metrics := _plan_sliced_metrics(
                timed_events, base_profile, expanded.schema
            )
        ) is None:
            return None
        columns = list(map(quoted, base_metrics.columns))
        num_keys = len(WINDOW_COLUMNS) + len(group_columns)
        df = base_metrics.selectExpr(
            *columns[:num_keys], *formulas, *columns[num_keys + len(calls) :]
        )
        return df.toDF(*result_schema.names).to(result_schema.toNullable())
    except AnalysisException:
        # A formula still contains a non-mergeable aggregate, which needs the raw events.
        return None


def _groups(events: DataFrame, profile: Profile) -> list[str]:
    for setting, names in (
        ("group_by_fields", profile.group_by_fields),
        ("group_by_keys", profile.group_by_keys),
    ):
        if _require_strings(names, setting):
            require(
                not any(name.endswith("*") for name in names),
                setting,
                "a star is not a field",
            )
            with blame(setting):
                events.groupBy(*names).count()
    return group_fields(profile)


def _parse_aggregates(events: DataFrame, aggregations: Sequence[str]) -> list[Column]:
    aggregates = []
    for expr in _require_strings(aggregations, "aggregations"):
        with blame("aggregations"):
            aggregates.append(F.expr(expr))
            # select() is equivalent to agg() only if the expression contains an aggregate function.
            is_aggregate = events.agg(aggregates[-1]).sameSemantics(
                events.select(aggregates[-1])
            )
        require(is_aggregate, "aggregations", f"{expr!r} is not an aggregate")
    return aggregates


def _build_pivot_aggregates(events: DataFrame, pivot: Pivot | None) -> list[Column]:
    if pivot is None:
        return []
    require(pivot.values, "pivot", "at least one value is needed")
    with blame("pivot"):
        measure = F.expr(pivot.measure)
        aggregates = [
            F.call_function(pivot.function, F.when(condition, measure)).alias(name)
            for name, condition in pivot_conditions(
                pivot.field, pivot.values, pivot.suffix, pivot.others
            )
        ]
        _require_unique_column_names(events.agg(*aggregates), "pivot")
    return aggregates


def _require_strings(values: Sequence[str], setting: str) -> Sequence[str]:
    is_list = isinstance(values, Sequence) and not isinstance(values, str)
    require(
        is_list and all(isinstance(value, str) for value in values),
        setting,
        "a list of texts is needed",
    )
    return values


def _require_unique_column_names(df: DataFrame, setting: str) -> None:
    duplicates = [
        name for name, count in Counter(map(str.lower, df.columns)).items() if count > 1
    ]
    require(
        not duplicates,
        setting,
        f"more than one column would be named {', '.join(duplicates)}",
    )
