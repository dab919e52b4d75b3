"""Run a table of user-written job definitions against a single source."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from tidegauge.functions.columns import empty_dataframe, quoted, union_all
from tidegauge.functions.windows import WINDOW_COLUMNS
from tidegauge.jobs.stream import open_job
from tidegauge.plans.errors import SettingError, require
from tidegauge.plans.profile import group_fields
from tidegauge.settings import FILE_FORMATS, Job, Output, Profile, Source, State
from tidegauge.storage import encode_folder_name
from tidegauge.streaming.runner import Runner

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 8

_ALIAS_PATTERN = re.compile(
    r"(?P<expression>.*[\s)])as\s+(?:(?P<word>\w+)|`(?P<quoted>.+)`)\s*",
    re.IGNORECASE | re.DOTALL,
)
# SQLSTATE codes for expressions that fail at runtime: data exceptions (22xxx) and user-raised errors (P0001).
_EXPRESSION_ERROR_PATTERN = re.compile(
    r"\[[A-Z_.]+\](?:(?!SQLSTATE).)*SQLSTATE: (?:22...|P0001)", re.DOTALL
)
_METRIC_SCHEMA = """job_name string, window_start timestamp, window_end timestamp, group_values array<string>,
                     metric string, metric_value double"""


@dataclass(frozen=True)
class NamedJobsResult:
    """The `metrics` of successful jobs by window, group and aggregate, and the error for each `refused` job."""

    metrics: DataFrame
    refused: Mapping[str, SettingError]


@dataclass(frozen=True)
class JobDefinition:
    """A job and its metric `aliases`. Metrics are named by position to avoid collisions with grouping columns."""

    job: Job
    aliases: Sequence[str]


def run_job_table(
    definitions: DataFrame,
    source: Source,
    folder: str,
    state: State = State(),
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> NamedJobsResult:
    """Validate every definition, then stream all available data through the valid jobs, `max_workers` at a time.

    Each job has its own checkpoint and output under `folder`. A job whose aggregation fails on the data is rejected
    like an invalid definition, and the other jobs continue. Any other error, such as a storage failure, is raised.
    """
    spark = definitions.sparkSession
    valid_jobs: dict[str, tuple[JobDefinition, Runner]] = {}
    rejected_jobs: dict[str, SettingError] = {}
    for row in definitions.toLocalIterator():
        try:
            definition = parse_job_definition(row, source, state)
            runner = open_job(
                spark,
                definition.job.under(f"{folder}/{encode_folder_name(row.job_name)}"),
            )
            valid_jobs[row.job_name] = definition, runner
        except SettingError as error:
            rejected_jobs[row.job_name] = error
    with ThreadPoolExecutor(max_workers) as pool:
        run_errors = dict(
            zip(
                valid_jobs,
                pool.map(_run_job, (runner for _, runner in valid_jobs.values())),
            )
        )
    rejected_jobs |= {
        name: run_error for name, run_error in run_errors.items() if run_error
    }
    for name, error in rejected_jobs.items():
        log.warning("Job %s is refused: %s", name, error)
    successful_jobs = (
        pair for name, pair in valid_jobs.items() if not run_errors[name]
    )
    metric_dfs = [
        _unpivot_metrics(definition, runner.read())
        for definition, runner in successful_jobs
    ]
    return NamedJobsResult(
        union_all(
            [empty_dataframe(spark, StructType.fromDDL(_METRIC_SCHEMA)), *metric_dfs]
        ),
        rejected_jobs,
    )


def parse_job_definition(
    row: Row, source: Source, state: State = State()
) -> JobDefinition:
    """Parse one row of a job definitions table. All settings are required."""
    for setting, value in row.asDict().items():
        require(
            value is not None and not (isinstance(value, list) and None in value),
            setting,
            "a value is needed",
        )
    require(
        row.output_format in FILE_FORMATS,
        "output_format",
        f"unknown format {row.output_format!r}",
    )
    aggregations, aliases = [], []
    for index, agg_expr in enumerate(row.aggregations):
        alias_match = _ALIAS_PATTERN.fullmatch(agg_expr)
        require(
            alias_match,
            "aggregations",
            f"{agg_expr!r} is not of the form 'expression as alias'",
        )
        aggregations.append(f"{alias_match['expression']} AS metric_{index}")
        aliases.append(alias_match["word"] or alias_match["quoted"].replace("``", "`"))
    require(
        len(set(aliases)) == len(aliases),
        "aggregations",
        "two aggregates have the same alias",
    )
    profile = Profile(
        window_field=row.window_field,
        window_duration=row.window_duration,
        slide_duration=row.slide_duration,
        group_by_fields=tuple(row.group_by_fields),
        group_by_keys=tuple(row.group_by_keys),
        aggregations=tuple(aggregations),
        watermark_field=row.watermark_field,
        watermark_duration=row.watermark_duration,
    )
    # Store state on disk when grouping by entity keys, since the number of open groups grows with the data.
    state = State(state.partitions, state.on_disk or bool(row.group_by_keys))
    output = Output(row.output_format, row.output_mode)
    return JobDefinition(
        Job(row.job_name, source, profile, output, state=state), aliases
    )


def _run_job(runner: Runner) -> SettingError | None:
    """Run one job and return its aggregation error, if any. Other errors propagate."""
    try:
        runner.run_available()
    except AnalysisException as error:
        return SettingError("aggregations", str(error).strip().splitlines()[0])
    except StreamingQueryException as error:
        if not (
            error_match := _EXPRESSION_ERROR_PATTERN.search(
                str(error).partition("terminated with exception")[2]
            )
        ):
            raise
        return SettingError("aggregations", error_match[0])
    return None


def _unpivot_metrics(definition: JobDefinition, output_df: DataFrame) -> DataFrame:
    profile = definition.job.profile
    group_names = [name.lower() for name in group_fields(profile)]
    columns = output_df.columns[len(WINDOW_COLUMNS) :]
    column_by_group = dict(zip(group_names, columns))
    configured_groups = (*profile.group_by_fields, *profile.group_by_keys)
    group_values = (
        F.col(quoted(column_by_group[name.lower()])).cast("string")
        for name in configured_groups
    )
    metric_structs = (
        F.struct(
            F.lit(alias).alias("metric"),
            _metric_as_double(output_df, name).alias("metric_value"),
        )
        for alias, name in zip(definition.aliases, columns[len(group_names) :])
    )
    return output_df.select(
        F.lit(definition.job.name).alias("job_name"),
        *WINDOW_COLUMNS,
        F.array(*group_values).cast("array<string>").alias("group_values"),
        F.inline(F.array(*metric_structs)),
    )


def _metric_as_double(output_df: DataFrame, name: str) -> Column:
    """Cast a metric to double, or return null if it cannot be cast."""
    if isinstance(
        output_df.schema[name].dataType,
        (NumericType, BooleanType, StringType, TimestampType),
    ):
        return F.col(quoted(name)).try_cast("double")
    return F.lit(None).cast("double")
