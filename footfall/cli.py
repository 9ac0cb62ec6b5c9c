"""Command-line interface for batch jobs, warehouse builds, file loads and streaming jobs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from footfall.plans.build import Build
from footfall.plans.catalog import Job, discover_jobs
from footfall.plans.warehouse import LAYERS
from footfall.session import get_session
from footfall.sources import csv_exports, json_files, tracker
from footfall.sources.external import register_external_tables
from footfall.storage.scratch import temporary_scratch
from footfall.storage.table import Table
from footfall.streaming.activities import (
    ActivityOccurrences,
    HourlyActivities,
    SessionConversions,
)
from footfall.streaming.base import DEFAULT_SHARDS
from footfall.streaming.identity import DeviceSummaries, ResolvedPageViews
from footfall.streaming.ingest import FileIngest

STREAMING_JOBS = {
    "file-ingest": FileIngest,
    "hourly-activities": HourlyActivities,
    "activity-occurrences": ActivityOccurrences,
    "session-conversions": SessionConversions,
    "device-summaries": DeviceSummaries,
    "resolved-page-views": ResolvedPageViews,
}

# Parsers for job parameter values, keyed by the type of the parameter's default.
_PARAMETER_PARSERS = {
    dt.datetime: dt.datetime.fromisoformat,
    dt.date: dt.date.fromisoformat,
    int: int,
    float: float,
    str: str,
    tuple: lambda text: tuple(text.split(",")),
    type(None): str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments) or 0


def _list(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> int:
    """Run a job and show its result, optionally writing it to a table."""
    job = discover_jobs()[arguments.job]
    parameters = _parse_job_parameters(job, arguments.set)
    spark = get_session()
    with temporary_scratch():
        result = job(spark, arguments.data_dir, **parameters)
        if arguments.output:
            result = Table(spark, arguments.output).replace(result)
        result.show()
        return int(arguments.fail_on_rows and not result.isEmpty())


def _build(arguments: argparse.Namespace) -> None:
    """Build or update every model, or resume an interrupted run."""
    paths = arguments.data_dir, arguments.warehouse
    build = Build(get_session(), *paths, arguments.run_date, arguments.full_refresh)
    build.run(arguments.through_layer)
    build.inventory().show(truncate=False)


def _refresh_sources(arguments: argparse.Namespace) -> None:
    """Register tracker files as external tables, or refresh the tables to pick up new files."""
    actions = register_external_tables(
        get_session(),
        arguments.landing,
        tracker.CATALOG_TABLES,
        select=arguments.select,
        full_refresh=arguments.full_refresh,
    )
    for name, action in actions.items():
        print(f"{name}: {action}")


def _load_exports(arguments: argparse.Namespace) -> None:
    """Load reseller CSV exports and quarantine invalid records."""
    with temporary_scratch():
        loaded = csv_exports.load_reseller_exports(
            get_session(), arguments.landing, arguments.warehouse
        )
    loaded.groupBy("export_name").count().show()


def _load_json(arguments: argparse.Namespace) -> None:
    """Load JSON Lines files with both the lenient and the strict bad-record policy."""
    with temporary_scratch():
        json_files.load_with_policies(
            get_session(), arguments.landing, arguments.warehouse
        ).show()


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job, either once over the available data or continuously."""
    job_class = STREAMING_JOBS[arguments.job]
    job = job_class(get_session(), arguments.inbox, arguments.folder, arguments.shards)
    if arguments.every:
        job.start(arguments.every).awaitTermination()
    else:
        job.catch_up()


def _parse_job_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    parsers = {
        name: _PARAMETER_PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(job).parameters.items()
        if type(parameter.default) in _PARAMETER_PARSERS
    }
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    parameters = {"as_of": now} if "as_of" in parsers else {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            valid_names = ", ".join(parsers) or "none"
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has {valid_names}"
            )
        try:
            parameters[name] = parsers[name](raw_value)
        except ValueError as error:
            raise SystemExit(f"Bad value for {name}: {error}") from error
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in path_options:
            subparser.add_argument(option, required=True)
        return subparser

    add_command("list", _list)
    run = add_command("run", _run, "--data-dir")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    run.add_argument("--output", help="publish the result as a table in this folder")
    run.add_argument(
        "--fail-on-rows", action="store_true", help="exit with 1 if there are any"
    )
    build = add_command("build", _build, "--data-dir", "--warehouse")
    build.add_argument("--through-layer", choices=list(LAYERS), default="mart")
    build.add_argument(
        "--run-date", type=dt.date.fromisoformat, help="today by default"
    )
    build.add_argument(
        "--full-refresh", action="store_true", help="rebuild the identity layer too"
    )
    refresh = add_command("refresh-sources", _refresh_sources, "--landing")
    refresh.add_argument(
        "--select", default="%", help="a LIKE pattern for the table names"
    )
    refresh.add_argument(
        "--full-refresh", action="store_true", help="recreate existing tables"
    )
    add_command("load-exports", _load_exports, "--landing", "--warehouse")
    add_command("load-json", _load_json, "--landing", "--warehouse")
    stream = add_command("stream", _stream, "--inbox", "--folder")
    stream.add_argument("job", choices=list(STREAMING_JOBS))
    stream.add_argument(
        "--shards", type=int, default=DEFAULT_SHARDS, help="folders of keyed state"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, like '1 minute'"
    )
    return parser
