"""Command-line interface. See ``python -m sightline --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from sightline.catalog import discover_jobs
from sightline.functions.values import MISSING_MARKERS
from sightline.operators.events import parse_log_events
from sightline.operators.lookup import read_lookup_file
from sightline.plans.batch.report import build_report, run_report
from sightline.session import build_session
from sightline.sources.text import read_lines, write_delimited
from sightline.streaming.alarms import LowViewAlerts, RejectMonitor
from sightline.streaming.events import UniqueEvents
from sightline.streaming.matches import ViewMatches
from sightline.streaming.rates import CategoryCounts, HourlyRates, LiveReport
from sightline.streaming.visits import ViewerSessions

STREAMS = {
    "report": LiveReport,
    "hourly": HourlyRates,
    "dedupe": UniqueEvents,
    "matches": ViewMatches,
    "sessions": ViewerSessions,
    "rejects": RejectMonitor,
    "low-views": LowViewAlerts,
}
# Parsers for job option values, keyed by the type of the parameter's default.
OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    str: str,
    type(None): str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.handler(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sightline", description="Ad viewability analytics."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True)

    report = commands.add_parser(
        "report", help="write the view rate report from text files"
    )
    report.add_argument("logs", help="log file, glob or folder")
    report.add_argument("categories", help="file of placement,category lines")
    report.add_argument("output", help="folder for the tab-separated report")
    report.add_argument("rejects", help="folder for the lines that cannot be read")
    report.add_argument(
        "--drop-missing", action="store_true", help='take "" and "-" as absent'
    )
    report.add_argument(
        "--single-file", action="store_true", help="write one sorted file"
    )
    report.add_argument(
        "--text-rejects", action="store_true", help="write rejects as plain text"
    )
    report.add_argument("--explain", action="store_true", help="print the plan first")
    report.set_defaults(handler=_report)

    commands.add_parser("list", help="list the jobs").set_defaults(handler=_list)

    run = commands.add_parser("run", help="run a job over the Parquet tables")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir", help="folder that holds the tables")
    run.add_argument(
        "options", nargs="*", metavar="name=value", help="the job's own parameters"
    )
    run.add_argument(
        "--save", help="folder for the result; without it, the first rows are shown"
    )
    run.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    run.add_argument("--explain", action="store_true", help="print the plan first")
    run.set_defaults(handler=_run)

    stream = commands.add_parser(
        "stream", help="follow a folder that log files arrive in"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "inbox", help="folder of text files for report, of Parquet for the others"
    )
    stream.add_argument("output_dir", help="folder for the job's tables and checkpoint")
    stream.add_argument("--categories", help="file of placement,category lines")
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument("--batch-bytes", type=int, help="most input per micro-batch")
    stream.set_defaults(handler=_stream)
    return parser


def _report(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    if arguments.explain:
        lookup = read_lookup_file(spark, arguments.categories).accepted
        build_report(
            parse_log_events(read_lines(spark, arguments.logs)), lookup
        ).explain("formatted")
    run_report(
        spark,
        arguments.logs,
        arguments.categories,
        arguments.output,
        arguments.rejects,
        missing_markers=MISSING_MARKERS if arguments.drop_missing else (),
        single_file=arguments.single_file,
        text_rejects=arguments.text_rejects,
    )


def _list(arguments: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = _parse_job_options(job, arguments.options)
    result = job(build_session(arguments.master), arguments.data_dir, **options)
    if arguments.explain:
        result.explain("formatted")
    if not arguments.save:
        result.show(truncate=60)
    elif arguments.format == "tsv":
        write_delimited(result, arguments.save)
    else:
        result.write.parquet(arguments.save)


def _parse_job_options(job: Callable, raw_options: Sequence[str]) -> dict:
    parsers = {
        name: OPTION_PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(job).parameters.items()
        if type(parameter.default) in OPTION_PARSERS
    }
    options = {}
    for name, _, value in (option.partition("=") for option in raw_options):
        if name not in parsers:
            raise SystemExit(
                f"{job.__name__} has no option {name!r}; it takes {sorted(parsers)}"
            )
        options[name] = parsers[name](value)
    return options


def _stream(arguments: argparse.Namespace) -> None:
    job_class = STREAMS[arguments.job]
    needs_lookup = issubclass(job_class, CategoryCounts)
    if needs_lookup and not arguments.categories:
        raise SystemExit(f"the {arguments.job} stream needs --categories")
    spark = build_session(arguments.master)
    lookups = (
        [read_lines(spark, arguments.categories, "csv_line")] if needs_lookup else []
    )
    job = job_class(spark, *lookups, output_dir=arguments.output_dir)
    job.start(
        job.watch(arguments.inbox, arguments.batch_bytes), arguments.every
    ).awaitTermination()
