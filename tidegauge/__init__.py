"""Windowed profiling of event streams and tables on Apache Spark."""

from tidegauge.jobs.batch import run_batch
from tidegauge.jobs.outputs import read_output
from tidegauge.jobs.stream import open_job, replay_job, run_job
from tidegauge.plans.errors import SettingError
from tidegauge.plans.handover import hand_over
from tidegauge.plans.job_file import load_job
from tidegauge.plans.profile import apply_profile
from tidegauge.plans.validation import validate_job
from tidegauge.record_types import RecordType
from tidegauge.session import build_session
from tidegauge.settings import Crosstab, Job, Output, Pivot, Profile, Source, State

__all__ = [
    "Crosstab",
    "Job",
    "Output",
    "Pivot",
    "Profile",
    "RecordType",
    "SettingError",
    "Source",
    "State",
    "apply_profile",
    "build_session",
    "hand_over",
    "load_job",
    "open_job",
    "read_output",
    "replay_job",
    "run_batch",
    "run_job",
    "validate_job",
]
