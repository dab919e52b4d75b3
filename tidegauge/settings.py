"""Job settings for sources, aggregations and outputs. Settings are immutable, so they cannot leak between jobs."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import urlparse

from tidegauge.record_types import RecordType

METRICS = "metrics"
STATS = "stats"

KAFKA = "kafka"
RECORDED_TOPIC = "recorded_topic"
JSON_LINES = "jsonl"

SEARCH_INDEX = "es"
CONSOLE = "console"
PREVIEW_ROWS = 20
FILE_FORMATS = ("parquet", "json", "orc", "csv")

# Supported file layouts for each output mode. The first is the default.
LAYOUTS = {
    "append": ("files", "table", "log"),
    "update": ("table", "log"),
    "complete": ("snapshot", "log"),
}


@dataclass(frozen=True)
class Source:
    """Settings for a job's input source.

    `format` is `kafka`, `recorded_topic` (broker records in Parquet) or `jsonl` for JSON messages. Any other format is
    passed through to Spark along with `options`. Its rows are typed records, unless `payload` names a string or binary
    column of JSON messages. In that case, setting `topic` filters rows on the `topic` column.

    A topic is read from `starting_offsets` on the job's first run, and from its checkpoint afterwards. `envelope`
    lists broker metadata columns, such as `partition_no`, that the job may use in addition to the record's fields.
    """

    format: str
    record_type: RecordType
    path: str | None = None
    topic: str | None = None
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    envelope: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    payload: str | None = None

    @property
    def holds_messages(self) -> bool:
        """Whether the source's records must be decoded from JSON."""
        return (
            self.format in (KAFKA, RECORDED_TOPIC, JSON_LINES)
            or self.payload is not None
        )


@dataclass(frozen=True)
class Pivot:
    """A pivot with one column per declared value of `field`, computing `function(measure)` over the matching rows.

    Each column is named after its value plus `suffix`. `others` names a catch-all column for the remaining rows.
    """

    field: str
    values: Sequence[str | int | bool]
    function: str = "count"
    measure: str = "1"
    suffix: str = ""
    others: str | None = None


@dataclass(frozen=True)
class Profile:
    """Metrics per event-time window and group.

    Result columns are `window_start`, `window_end`, the dimensions in `group_by_fields`, the entity keys in
    `group_by_keys`, the `aggregations` (SQL expressions such as `count(id) AS ids`) and the pivot columns.
    `select_fields` selects or derives the output columns; `*` keeps all. With `nested_window`, `*` returns the window
    bounds as a `window` struct of `start` and `end`, which is the document structure dashboards expect.

    Without a slide duration, windows are tumbling. In a stream, a window closes once `watermark_field` (by default
    `window_field`) is `watermark_duration` past the window end. Without a watermark duration, windows never close.
    """

    window_field: str
    window_duration: str
    slide_duration: str | None = None
    group_by_fields: Sequence[str] = ()
    group_by_keys: Sequence[str] = ()
    aggregations: Sequence[str] = ()
    pivot: Pivot | None = None
    select_fields: Sequence[str] = ("*",)
    watermark_field: str | None = None
    watermark_duration: str | None = None
    nested_window: bool = False


@dataclass(frozen=True)
class Crosstab:
    """Record counts for each pair of values of two fields, either overall or per profile window."""

    rows: str
    columns: str
    windowed: bool = False


@dataclass(frozen=True)
class Output:
    """Settings for an output sink.

    `format` is a file format, `es` for a search index, `console`, or any other Spark sink. `mode` is Spark's output
    mode: `append` emits closed windows, `update` emits changed groups and `complete` emits the full result.

    `layout` controls storage under `path`: `files` is append-only, `table` holds one current row per window and group,
    `snapshot` holds the latest full result, and `log` keeps every micro-batch. `target` is the search index, as `index`
    or `index/type`; documents are buffered in bulk-load files under `path` while the index is unreachable.
    """

    format: str
    mode: str = "append"
    path: str | None = None
    target: str | None = None
    layout: str | None = None
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def file_layout(self) -> str:
        """The configured layout, or the default for the output mode."""
        return self.layout or LAYOUTS[self.mode][0]


@dataclass(frozen=True)
class State:
    """State store settings for a stream. Both are fixed by the checkpoint on the first run.

    `partitions` defaults to the session's shuffle partitions. `on_disk` keeps state in RocksDB instead of the heap,
    for jobs whose number of groups grows with the data.
    """

    partitions: int | None = None
    on_disk: bool = False


@dataclass(frozen=True)
class Job:
    """A named job that reads one source and writes a profile to `output`, a crosstab to `stats_output`, or both.

    `trigger` is the micro-batch interval, in milliseconds or as an interval string; 0 means as soon as possible. Each
    output has its own checkpoint under `checkpoint_location`. With `preview`, the job shows its latest rows and
    writes nothing. `spark_settings` are session settings that apply only to this job's writes.

    A checkpoint is compatible only with the windows, groups and aggregations it was created with. Increment
    `settings_version` to migrate a stopped job to new ones (see `plans.handover`).
    """

    name: str
    source: Source
    profile: Profile | None = None
    output: Output | None = None
    crosstab: Crosstab | None = None
    stats_output: Output | None = None
    checkpoint_location: str | None = None
    trigger: int | str = 0
    state: State = State()
    preview: bool = False
    spark_settings: Mapping[str, str] = field(default_factory=dict)
    settings_version: int = 1

    @property
    def outputs(self) -> dict[str, Output | None]:
        """The job's outputs, keyed by result name."""
        return {METRICS: self.output, STATS: self.stats_output}

    def versioned(self, path: str) -> str:
        """Return `path` suffixed with the settings version, or unchanged for version 1."""
        return (
            path
            if self.settings_version == 1
            else f"{path.rstrip('/')}_v{self.settings_version}"
        )

    def under(self, base_dir: str) -> Job:
        """Return a copy with checkpoint and output paths resolved against `base_dir`. Absolute paths are unchanged."""

        def resolve_path(path: str) -> str:
            return path if urlparse(path).scheme else posixpath.join(base_dir, path)

        def resolve_output(output: Output | None, default_path: str) -> Output | None:
            if output is None or output.format not in (*FILE_FORMATS, SEARCH_INDEX):
                return output
            return replace(
                output, path=resolve_path(output.path or output.target or default_path)
            )

        return replace(
            self,
            output=resolve_output(self.output, "metrics"),
            stats_output=resolve_output(self.stats_output, "stats"),
            checkpoint_location=resolve_path(self.checkpoint_location or "checkpoint"),
        )
