"""Migrate a running job to new settings.

State built for different groups or aggregates cannot be reused because it does not retain the input records. Changed
settings therefore get a new `settings_version` with its own checkpoint and output directory, which replays the source
from the start. In append mode it publishes only the windows that earlier versions had not finalized. Since those
windows were never closed, they receive exactly the records they would have received without the change.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import SparkSession

from tidegauge.plans.errors import SettingError, require
from tidegauge.settings import KAFKA, METRICS, Job
from tidegauge.streaming.checkpoints import Checkpoint

log = logging.getLogger(__name__)

_WINDOW_SETTINGS = ("window_field", "window_duration", "slide_duration")
_METRIC_SETTINGS = ("group_by_fields", "group_by_keys", "aggregations", "pivot")


def get_checkpoint(
    spark: SparkSession, job: Job, name: str, version: int | None = None
) -> Checkpoint:
    """Return the named output's checkpoint for `version`, defaulting to the job's settings version."""
    versioned_job = (
        job if version is None else dataclasses.replace(job, settings_version=version)
    )
    return Checkpoint(
        spark, versioned_job.versioned(f"{job.checkpoint_location}/{name}")
    )


def state_settings(job: Job, name: str) -> dict[str, object]:
    """Return the settings that the streaming state of the `metrics` or `stats` output depends on."""
    profile = dataclasses.asdict(job.profile) if job.profile else {}
    if name == METRICS:
        return {
            setting: profile[setting]
            for setting in (*_WINDOW_SETTINGS, *_METRIC_SETTINGS)
        }
    window_settings = (
        {setting: profile[setting] for setting in _WINDOW_SETTINGS}
        if job.crosstab.windowed
        else {}
    )
    return {"crosstab": dataclasses.asdict(job.crosstab), **window_settings}


def hand_over(spark: SparkSession, job: Job) -> Job:
    """Return the job at the latest settings version, or at the next one if its checkpoints are incompatible."""
    names = [name for name, output in job.outputs.items() if output]
    while any(
        get_checkpoint(spark, job, name, job.settings_version + 1).was_started()
        for name in names
    ):
        job = dataclasses.replace(job, settings_version=job.settings_version + 1)
    changed = [
        key
        for name in names
        for key in get_checkpoint(spark, job, name).changed(state_settings(job, name))
    ]
    if not changed:
        return job
    job = dataclasses.replace(job, settings_version=job.settings_version + 1)
    message = "Job %s no longer fits its checkpoint in %s; it continues as version %d"
    log.warning(message, job.name, ", ".join(changed), job.settings_version)
    return job


def get_handover_cutoff(spark: SparkSession, job: Job, name: str) -> int:
    """Return the watermark, in epoch milliseconds, up to which earlier versions appended windows, or 0 if none did.

    Raises `SettingError` if starting the query now could drop, duplicate or undercount a window.
    """
    version = job.settings_version
    for setting in get_checkpoint(spark, job, name).changed(state_settings(job, name)):
        raise SettingError(
            setting,
            f"it no longer fits the checkpoint; hand over with settings_version {version + 1}",
        )
    is_superseded = get_checkpoint(spark, job, name, version + 1).was_started()
    require(
        not is_superseded,
        "settings_version",
        f"the job has been handed over to version {version + 1}",
    )
    if version == 1:
        return 0
    can_replay = job.source.format != KAFKA or job.source.starting_offsets != "latest"
    require(
        can_replay,
        "source.starting_offsets",
        "a handover reads the open windows again; start before them",
    )
    previous = [
        get_checkpoint(spark, job, name, prior_version)
        for prior_version in range(1, version)
    ]
    require(
        previous[-1].is_between_batches(),
        "settings_version",
        f"let version {version - 1} catch up and stop first",
    )
    return (
        max(checkpoint.watermark_millis() for checkpoint in previous)
        if job.outputs[name].mode == "append"
        else 0
    )
