"""Load job definitions from a TOML file whose tables and keys mirror the classes in `settings`."""

from __future__ import annotations

import dataclasses
import tomllib
from collections.abc import Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any, TypeVar

from tidegauge.plans.errors import blame, require
from tidegauge.record_types import RECORD_TYPES, RecordType
from tidegauge.settings import Crosstab, Job, Output, Pivot, Profile, Source, State

Settings = TypeVar("Settings")

_SECTIONS = {
    "source": Source,
    "profile": Profile,
    "pivot": Pivot,
    "output": Output,
    "crosstab": Crosstab,
    "stats_output": Output,
    "state": State,
}


def load_job(
    name: str, path: str | Path | None = None, environment: str | Path | None = None
) -> Job:
    """Load the job defined under `[jobs.<name>]` in `path`, defaulting to the bundled job file.

    A `[connectors.<format>]` table sets default options for every source and output of that format. Connector options
    in an `environment` file override the job file's, so the same jobs can run against another broker or index.
    """
    config = _read(
        Path(path) if path else resources.files(__package__) / "standard_jobs.toml"
    )
    jobs = config.get("jobs", {})
    require(
        name in jobs,
        "name",
        f"there is no job {name!r}; the file defines {', '.join(jobs) or 'none'}",
    )
    shared = _SharedDefinitions(dict(RECORD_TYPES), config.get("connectors", {}))
    for connector, options in (
        (_read(Path(environment)) if environment else {}).get("connectors", {}).items()
    ):
        shared.connectors.setdefault(connector, {}).update(options)
    for type_name, values in config.get("record_types", {}).items():
        shared.record_types[type_name] = _build_settings(
            RecordType, values, f"record_types.{type_name}.", shared
        )
    return _build_settings(Job, {**jobs[name], "name": name}, "", shared)


@dataclasses.dataclass(frozen=True)
class _SharedDefinitions:
    """Record types and connector options shared by all jobs in a file."""

    record_types: dict[str, RecordType]
    connectors: dict[str, dict[str, str]]


def _read(file: Traversable) -> dict[str, Any]:
    return tomllib.loads(file.read_text(encoding="utf-8"))


def _build_settings(
    settings_cls: type[Settings], values: Any, prefix: str, shared: _SharedDefinitions
) -> Settings:
    require(
        isinstance(values, Mapping), prefix.rstrip("."), "a table of settings is needed"
    )
    fields = {field.name: field for field in dataclasses.fields(settings_cls)}
    for key in values:
        require(key in fields, prefix + key, "there is no such setting")
    for key, field in fields.items():
        has_default = (
            field.default is not dataclasses.MISSING
            or field.default_factory is not dataclasses.MISSING
        )
        require(has_default or key in values, prefix + key, "this setting is required")

    kwargs = dict(values)
    for key, section_cls in _SECTIONS.items():
        if key in values:
            kwargs[key] = _build_settings(
                section_cls, values[key], f"{prefix}{key}.", shared
            )
    if "format" in values:
        kwargs["options"] = {
            **shared.connectors.get(str(values["format"]), {}),
            **values.get("options", {}),
        }
    if "record_type" in values:
        type_name = str(values["record_type"])
        require(
            type_name in shared.record_types,
            prefix + "record_type",
            f"unknown record type {type_name!r}",
        )
        kwargs["record_type"] = shared.record_types[type_name]
    with blame(prefix.rstrip(".")):
        return settings_cls(**kwargs)
