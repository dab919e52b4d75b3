"""Runs one named job from a job file, or one ready-made query."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tidegauge.jobs.batch import PreviewResult, run_batch
from tidegauge.jobs.stream import open_job, run_job
from tidegauge.plans.errors import SettingError
from tidegauge.plans.job_file import load_job
from tidegauge.plans.validation import validate_job
from tidegauge.queries.catalog import discover_queries
from tidegauge.session import build_session
from tidegauge.settings import Job
from tidegauge.storage import encode_folder_name, shared_root


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return 0 on success or 2 for an invalid setting. Other errors propagate."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.action(options, spark)
    except SettingError as error:
        print(f"The job is refused: {error}", file=sys.stderr)
        return 2
    return 0


def _run_job(options: argparse.Namespace, spark: SparkSession | None) -> None:
    job = load_job(options.job, options.jobs, options.environment)
    spark = spark or build_session(f"tidegauge {job.name}", options.master)
    mode = "batch" if options.command is _run_batch else "stream"
    folder = (
        options.folder or f"{shared_root(spark)}/{encode_folder_name(job.name)}/{mode}"
    )
    options.command(
        spark, replace(job, preview=job.preview or options.preview).under(folder)
    )


def _run_query(options: argparse.Namespace, spark: SparkSession | None) -> None:
    spark = spark or build_session(f"tidegauge {options.query}", options.master)
    result = discover_queries()[options.query](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_queries(options: argparse.Namespace, spark: SparkSession | None) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _stream(spark: SparkSession, job: Job) -> None:
    """run as a stream, without end"""
    open_job(spark, job).run_forever()


def _run_catch_up(spark: SparkSession, job: Job) -> None:
    """stream what has arrived since the last run, then stop"""
    run_job(spark, job)


def _run_batch(spark: SparkSession, job: Job) -> None:
    """compute all windows of the whole input and replace the outputs"""
    run = run_batch(spark, job)
    if isinstance(run, PreviewResult):
        for df in run.results.values():
            df.show(truncate=False)
    else:
        print(
            f"Read {run.records_read} records; dropped {run.records_dropped} without an event time"
        )


def _validate_job(spark: SparkSession, job: Job) -> None:
    """validate the settings for a stream, reading no data"""
    validate_job(spark, job)
    print(f"Job {job.name} is sound")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidegauge", description=__doc__)
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in {
        "stream": _stream,
        "catch-up": _run_catch_up,
        "batch": _run_batch,
        "check": _validate_job,
    }.items():
        subparser = subparsers.add_parser(
            name, parents=[spark_parser], help=command.__doc__
        )
        subparser.set_defaults(action=_run_job, command=command)
        subparser.add_argument("job", help="the job's name in the job file")
        subparser.add_argument(
            "--jobs",
            metavar="FILE",
            help="a TOML job file (default: the standard jobs)",
        )
        subparser.add_argument(
            "--environment",
            metavar="FILE",
            help="a TOML file that names the broker and the index",
        )
        subparser.add_argument(
            "--folder",
            help="for the checkpoint and outputs (default: under spark.checkpoint.dir)",
        )
        subparser.add_argument(
            "--preview",
            action="store_true",
            help="show the newest rows and write nothing",
        )

    subparsers.add_parser(
        "list", help="say what each ready-made query does"
    ).set_defaults(action=_list_queries)
    subparser = subparsers.add_parser(
        "query",
        parents=[spark_parser],
        help="run a ready-made query on recorded tables",
    )
    subparser.set_defaults(action=_run_query)
    subparser.add_argument(
        "query",
        choices=discover_queries(),
        metavar="query",
        help="a name that `list` gives",
    )
    subparser.add_argument("tables", help="the folder of Parquet tables")
    subparser.add_argument(
        "--output",
        help="a new folder for the whole result (default: show its first rows)",
    )
    return parser
