"""Motor-racing results and lap-timing analytics on Apache Spark."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lapledger import (
    archive,
    audits,
    battles,
    careers,
    championship,
    intervals,
    laps,
    learning,
    live,
    names,
    networks,
    pace,
    phases,
    qualifying,
    reliability,
    reports,
    results,
    seasons,
    slams,
    strategy,
)
from lapledger.loading import SourceError, load_archive, read_csv_table
from lapledger.salvage import salvage_csv
from lapledger.schemas import TABLE_SCHEMAS
from lapledger.season_views import refresh_places_moved
from lapledger.settings import SPARK_CONF, Settings
from lapledger.storage import (
    get_current_build_path,
    list_committed_versions,
    publish_version,
)

_JOB_MODULES = (
    seasons,
    phases,
    results,
    reliability,
    laps,
    archive,
    pace,
    battles,
    strategy,
    qualifying,
    intervals,
    championship,
    careers,
    slams,
    audits,
    names,
    networks,
    learning,
    reports,
)


def _required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


# A job is any public function whose required parameters are exactly `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job) and inspect.getmodule(job) is module
    if not name.startswith("_") and _required_params(job) == ["spark", "data_dir"]
}

LIVE_JOBS = {
    "lap_ingest": live.ingest_laps,
    "laps_led": live.follow_laps_led,
    "places_moved": live.follow_places_moved,
    "points_table": live.follow_points_table,
    "slam_watch": live.watch_for_slams,
    "teammate_h2h": live.follow_head_to_head,
}

_FOLDER_ARG_HELP = {
    "source": "folder of the ten CSV files",
    "data": "folder of a Parquet archive, or the output of `load`",
    "inbox": "folder in which Parquet files arrive, in one subfolder per table",
    "output": "folder to publish to",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        settings = parse_settings(args.set)
    except ValueError as error:
        parser.error(str(error))

    spark = (
        SparkSession.builder.appName("lapledger").config(map=SPARK_CONF).getOrCreate()
    )
    if "data" in args and list_committed_versions(spark, args.data):
        args.data = get_current_build_path(spark, args.data)
    try:
        result = args.action(spark, args, settings)
        if result is not None:
            # The leading columns of a result are its keys or its rank.
            result.orderBy(*result.columns[:3]).show(args.rows)
    except (SourceError, archive.ConflictError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def parse_settings(assignments: Sequence[str]) -> Settings:
    """Parse `name=value` strings into settings. Numbers and lists use JSON syntax."""
    defaults = {field.name: field.default for field in fields(Settings)}
    overrides = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"there is no setting {name!r}; choose from {', '.join(defaults)}"
            )
        try:
            overrides[name] = (
                raw_value if isinstance(defaults[name], str) else json.loads(raw_value)
            )
        except json.JSONDecodeError:
            raise ValueError(f"{name} cannot be {raw_value!r}") from None
    return Settings(**overrides)


def _report(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Build and publish the JSON report on the focus driver from the CSV files."""
    summary = reports.build_report(
        spark, args.source, args.output, settings, args.single_line
    )
    print(summary, summary.indented, summary.compact, sep="\n")


def _republish(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Replace the latest report from a Parquet archive, and print the metrics that changed."""
    report_diff = reports.republish_report(
        spark, args.data, args.output, settings, args.before
    )
    return report_diff.filter(report_diff.verdict != "same")


def _load(spark: SparkSession, args: argparse.Namespace, _: Settings) -> DataFrame:
    """Load the CSV files into a Parquet archive, and print a data profile."""
    return load_archive(spark, args.source, args.output, args.single_line)


def _salvage(spark: SparkSession, args: argparse.Namespace, _: Settings) -> DataFrame:
    """Load usable rows from a malformed CSV, quarantine the rest, and print an error summary."""
    return salvage_csv(spark, args.file, args.table, args.output, args.max_quarantined)


def _sync(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Sync the lap and pit stop archive with a source snapshot, and print the change counts."""
    update_fn = archive.amend_archive if args.amend else archive.sync_archive
    updated_archive = update_fn(
        *archive.read_source_tables(spark, args.data), args.output, args.buckets
    )
    if args.places_moved:
        refresh_places_moved(updated_archive, args.places_moved, settings)
    return updated_archive.changes().groupBy("year", "table_name", "change").count()


def _run(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a job, publish its result if there is an output folder, and print the first rows."""
    job = JOBS[args.job]
    available_kwargs = {"settings": settings, "output": args.output}
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    result = job(spark, args.data, **job_kwargs)
    if not args.output or "output" in job_kwargs:
        return result
    with publish_version(spark, args.output) as path:
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def _refresh(spark: SparkSession, args: argparse.Namespace, _: Settings) -> DataFrame:
    """Merge a batch of results into the stored season totals."""
    results_batch = read_csv_table(spark, args.results, "results")
    entries = results.race_entries(spark, args.data, results_batch)
    return live.refresh_season_totals(entries, args.delivery, args.output)


def _follow(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a streaming job from its checkpoint, and print the first rows of its output table."""
    job = LIVE_JOBS[args.job]
    trigger = {"processingTime": args.every} if args.every else live.CATCH_UP
    job_kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(job).parameters
        else {}
    )
    return job(spark, args.inbox, args.data, args.output, trigger, **job_kwargs)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` takes.")

    def add_command(
        name: str, action: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, set=[])
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_ARG_HELP[folder]
            )
        return subparser

    report = add_command("report", _report, "source", "output")
    republish = add_command("republish", _republish, "data", "output")
    republish.add_argument(
        "--before",
        type=datetime.date.fromisoformat,
        help="cover only races before this date",
    )
    load = add_command("load", _load, "source", "output")
    salvage = add_command("salvage", _salvage, "output")
    salvage.add_argument("table", choices=TABLE_SCHEMAS, metavar="TABLE")
    salvage.add_argument(
        "--file", required=True, help="the table's CSV file or folder of parts"
    )
    salvage.add_argument(
        "--max-quarantined",
        type=float,
        default=1.0,
        help="give up beyond this share of the lines",
    )
    sync = add_command("sync", _sync, "data", "output")
    sync.add_argument(
        "--buckets", type=int, help="files per season; by default it fits the size"
    )
    sync.add_argument(
        "--amend", action="store_true", help="keep the races the data leaves out"
    )
    sync.add_argument("--places-moved", help="folder of season totals to keep in step")
    run = add_command("run", _run, "data")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--output", help=_FOLDER_ARG_HELP["output"])
    refresh = add_command("refresh", _refresh, "data", "output")
    refresh.add_argument(
        "--results", required=True, help="CSV file of new and corrected results"
    )
    refresh.add_argument(
        "--delivery", required=True, type=int, help="rising delivery number"
    )
    follow = add_command("follow", _follow, "data", "inbox", "output")
    follow.add_argument("job", choices=LIVE_JOBS)
    follow.add_argument(
        "--every", help='keep running, with a batch every "10 seconds" or so'
    )
    for subparser in (republish, load, salvage, sync, run, refresh, follow):
        subparser.add_argument(
            "--rows", type=int, default=50, help="number of rows to print"
        )
    for subparser in (report, load):
        subparser.add_argument(
            "--single-line",
            nargs="+",
            default=[],
            choices=TABLE_SCHEMAS,
            metavar="TABLE",
            help="tables in which no field holds a line break, so that their files can be split",
        )
    for subparser in (report, republish, sync, run, follow):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a setting",
        )
    return parser
