from __future__ import annotations

from dataclasses import replace

import pytest

from tidegauge import (
    Crosstab,
    Job,
    Output,
    Pivot,
    Profile,
    SettingError,
    Source,
    State,
    load_job,
    validate_job,
)
from tidegauge.plans.profile import prune_source_fields
from tidegauge.plans.validation import trigger_millis
from tidegauge.record_types import TRANSACTION, RecordType

PROFILE = Profile(
    "time_field",
    "12 hours",
    "4 hours",
    ["country"],
    [],
    ["count(Id) AS n"],
    watermark_duration="1 hour",
)
SOURCE = Source("jsonl", TRANSACTION, "/nowhere/in")
JOB = Job(
    "sound",
    SOURCE,
    PROFILE,
    Output("parquet", path="/nowhere/out"),
    checkpoint_location="/nowhere/checkpoint",
)
CROSSTAB = Crosstab("country", "channel")


def with_profile(**overrides):
    return replace(JOB, profile=replace(PROFILE, **overrides))


def with_output(job=JOB, **overrides):
    return replace(job, output=replace(JOB.output, **overrides))


INVALID_JOB_CASES = [
    ("window_field", with_profile(window_field="seen")),
    ("window_field", with_profile(window_field="amount")),
    ("window_duration", with_profile(window_duration="1 month")),
    ("window_duration", with_profile(window_duration="0 hours")),
    ("window_duration", with_profile(window_duration="99999999999 weeks")),
    ("slide_duration", with_profile(slide_duration="13 hours")),
    ("watermark_duration", with_profile(watermark_duration="a while")),
    ("watermark_duration", with_profile(watermark_duration=None)),
    ("watermark_field", with_profile(watermark_field="seen")),
    ("group_by_fields", with_profile(group_by_fields=["district"])),
    ("group_by_fields", with_profile(group_by_fields="country")),
    ("group_by_keys", with_profile(group_by_keys=["*"])),
    ("aggregations", with_profile(aggregations=[])),
    ("aggregations", with_profile(aggregations=["sum(discount) AS n"])),
    ("aggregations", with_profile(aggregations=["sum(amount AS n"])),
    ("aggregations", with_profile(aggregations=["country AS n"])),
    ("aggregations", with_profile(aggregations=["count(*) AS n", "abs(-1) AS one"])),
    ("aggregations", with_profile(aggregations=["no_such_function(id) AS n"])),
    ("aggregations", with_profile(aggregations=["count(*) AS n", "count(id) AS N"])),
    ("pivot", with_profile(pivot=Pivot("channel", []))),
    ("pivot", with_profile(pivot=Pivot("channel", ["a.b", "a b"]))),
    ("select_fields", with_profile(select_fields=["amount"])),
    ("select_fields", with_output(with_profile(select_fields=["n"]), mode="update")),
    (
        "select_fields",
        with_profile(select_fields=["*", "rank() OVER (ORDER BY n) AS place"]),
    ),
    ("select_fields", with_profile(select_fields=["*", "n AS Output_Version"])),
    ("output", replace(JOB, output=None)),
    ("output.mode", with_output(mode="overwrite")),
    ("output.format", with_output(format="spreadsheet")),
    ("output.layout", with_output(mode="update", layout="files")),
    ("output.path", with_output(path=None)),
    ("output.target", with_output(format="es")),
    ("output.partition_by", with_output(partition_by=["channel"])),
    (
        "output.format",
        with_output(
            with_profile(aggregations=["collect_set(channel) AS n"]), format="csv"
        ),
    ),
    ("stats_output", replace(JOB, crosstab=CROSSTAB)),
    (
        "stats_output.mode",
        replace(
            JOB,
            crosstab=CROSSTAB,
            stats_output=Output("json", "append", "/nowhere/stats"),
        ),
    ),
    (
        "stats_output.path",
        replace(
            JOB,
            crosstab=CROSSTAB,
            stats_output=Output("json", "update", "/nowhere/out"),
        ),
    ),
    (
        "crosstab",
        replace(
            JOB,
            crosstab=Crosstab("country", "district"),
            stats_output=Output("console", "update"),
        ),
    ),
    ("trigger", replace(JOB, trigger=-5)),
    ("checkpoint_location", replace(JOB, checkpoint_location=None)),
    ("state.partitions", replace(JOB, state=State(partitions=0))),
    ("settings_version", replace(JOB, settings_version=0)),
    ("source.topic", replace(JOB, source=replace(SOURCE, format="kafka"))),
    (
        "source.options",
        replace(JOB, source=replace(SOURCE, format="kafka", topic="models")),
    ),
    ("source.envelope", replace(JOB, source=replace(SOURCE, envelope=["msg_offset"]))),
    (
        "source.record_type",
        replace(JOB, source=replace(SOURCE, record_type=RecordType({"id": "words"}))),
    ),
]


@pytest.mark.parametrize(
    ("setting", "job"),
    INVALID_JOB_CASES,
    ids=[setting for setting, _ in INVALID_JOB_CASES],
)
def test_validate_job_reports_invalid_setting(spark, setting, job):
    with pytest.raises(SettingError) as exc_info:
        validate_job(spark, job)
    assert exc_info.value.setting == setting


@pytest.mark.parametrize(
    "name", ["job1", "amount_metrics", "basket_metrics", "pair_stats"]
)
def test_builtin_jobs_validate_without_broker(spark, name):
    validate_job(spark, load_job(name).under("/nowhere"))


def test_batch_job_does_not_require_watermark_or_checkpoint(spark):
    validate_job(
        spark,
        replace(with_profile(watermark_duration=None), checkpoint_location=None),
        streaming=False,
    )


@pytest.mark.parametrize(
    ("trigger", "millis"), [(0, 0), (1500, 1500), ("250", 250), ("2 seconds", 2000)]
)
def test_trigger_accepts_milliseconds_or_interval_string(trigger, millis):
    assert trigger_millis(trigger) == millis


def test_only_relative_paths_resolve_against_job_directory():
    job = replace(
        JOB, checkpoint_location=None, stats_output=Output("es", target="a/b")
    ).under("hdfs://names/run")
    assert job.checkpoint_location == "hdfs://names/run/checkpoint"
    assert (job.output.path, job.stats_output.path) == (
        "/nowhere/out",
        "hdfs://names/run/a/b",
    )


def test_prunes_unreferenced_source_fields():
    assert list(prune_source_fields(JOB).record_type.fields) == [
        "id",
        "time_field",
        "country",
    ]
    assert (
        prune_source_fields(with_profile(aggregations=["max(hash(*)) AS n"])) == SOURCE
    )
    assert list(
        prune_source_fields(replace(JOB, crosstab=CROSSTAB), "stats").record_type.fields
    ) == ["country", "channel"]
    assert prune_source_fields(
        replace(JOB, crosstab=CROSSTAB), "metrics"
    ) == prune_source_fields(JOB)


VALID_CONFIG_TOML = """
[record_types.reading]
fields = { taken = "timestamp", level = "double" }
time_form = "seconds"

[jobs.levels]
source = { format = "jsonl", path = "/nowhere", record_type = "reading" }
profile = { window_field = "taken", window_duration = "1 hour", aggregations = ["percentile(level, 0.5) AS mid"] }
output = { format = "orc", mode = "complete" }
"""


def test_job_config_can_define_custom_record_types(spark, tmp_path):
    (tmp_path / "jobs.toml").write_text(VALID_CONFIG_TOML)
    job = load_job("levels", tmp_path / "jobs.toml")
    assert job.source.record_type == RecordType(
        {"taken": "timestamp", "level": "double"}, time_form="seconds"
    )
    validate_job(spark, job.under("/nowhere"))


def test_environment_overrides_connector_defaults_but_not_job_options(tmp_path):
    jobs_path = tmp_path / "jobs.toml"
    env_path = tmp_path / "environment.toml"
    jobs_path.write_text(
        VALID_CONFIG_TOML.replace("mode =", 'options = { a = "job" }, mode =')
        + "[connectors.orc]\nb = 1\nc = 1"
    )
    env_path.write_text(
        '[connectors.orc]\na = 2\nb = 2\n[connectors.es]\n"es.nodes" = "search.invalid"'
    )
    job = load_job("levels", jobs_path, env_path)
    assert (job.source.options, job.output.options) == (
        {},
        {"a": "job", "b": 2, "c": 1},
    )
    assert load_job("job1", environment=env_path).output.options == {
        "es.nodes": "search.invalid"
    }


@pytest.mark.parametrize(
    ("sound", "faulty", "setting"),
    [
        ("jobs.levels", "jobs.other", "name"),
        ('record_type = "reading"', 'record_type = "writing"', "source.record_type"),
        ('window_field = "taken", ', "", "profile.window_field"),
        ("mode =", "mood =", "output.mood"),
        ('"seconds"', '"fortnights"', "record_types.reading"),
    ],
)
def test_load_job_reports_invalid_setting(tmp_path, sound, faulty, setting):
    (tmp_path / "jobs.toml").write_text(VALID_CONFIG_TOML.replace(sound, faulty))
    with pytest.raises(SettingError) as exc_info:
        load_job("levels", tmp_path / "jobs.toml")
    assert exc_info.value.setting == setting
