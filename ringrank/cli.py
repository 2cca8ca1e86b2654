"""Command-line interface: `python -m ringrank JOB --data-dir FOLDER [options]`.

A job's keyword-only parameters become CLI options, and its docstring becomes the help text.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ringrank.models.weights import load_weights
from ringrank.plans.catalog import JOBS
from ringrank.session import build_session
from ringrank.settings import DEFAULTS, Period, Settings
from ringrank.sources.outputs import OverwriteTable
from ringrank.sources.tables import TIME_ZONE_SETTING


def period(text: str) -> Period:
    """Parse a START/END string into a `Period`."""
    return Period(*map(datetime.fromisoformat, text.split("/")))


# Maps each option type to its parser and argparse metavar.
_OPTION_TYPES = {
    str: (str, None),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "TIME"),
    Period: (period, "START/END"),
    Mapping: (json.loads, "JSON"),
}

# Options whose CLI default is derived from the run's as-of time. When called from Python, these
# jobs look ahead of the as-of time instead.
_CLOCK_DEFAULTS = {
    ("incremental_rescore", "refresh_at"): lambda as_of: as_of,
    ("saved_model_scores", "day"): datetime.date,
    ("kpi_scorecard", "period"): Period.month_before,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ringrank", description="Contact scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            epilog=inspect.getmodule(job).__doc__,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output-dir", help="folder to store the result in")
        subparser.add_argument(
            "--time-zone", help="the dialer's zone, if the inputs hold instants"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        if _has_parameter(job, "settings"):
            _add_settings_options(subparser)
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def _has_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        p for p in parameters if p.kind is p.KEYWORD_ONLY and p.name != "output_dir"
    ]


def _add_settings_options(parser: argparse.ArgumentParser) -> None:
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    parser.add_argument(
        "--as-of", **time_kwargs, help="the clock of the run (default: now)"
    )
    parser.add_argument(
        "--since",
        **time_kwargs,
        help=f"first time to count (default: {DEFAULTS.since})",
    )
    parser.add_argument(
        "--settings", type=Path, metavar="FILE", help="JSON with other settings"
    )
    parser.add_argument(
        "--weights", metavar="FOLDER", help="use the weights saved there"
    )


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    annotation = option.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type = (
        Mapping
        if get_origin(annotation) is Mapping
        else (get_args(annotation) or [annotation])[0]
    )
    parse, metavar = _OPTION_TYPES[value_type]
    parser.add_argument(
        flag,
        type=parse,
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=option.default,
        metavar=metavar,
        help="default: %(default)s" if option.default else None,
    )


def resolve_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    """Return the defaults as of now, overridden by the settings file and then by CLI options."""
    settings = replace(DEFAULTS, as_of=datetime.now())
    if args.settings:
        settings = settings.overridden(json.loads(args.settings.read_text()))
    if args.weights:
        settings = replace(settings, weights=load_weights(spark, args.weights))
    time_overrides = {"as_of": args.as_of, "since": args.since}
    return replace(
        settings, **{name: value for name, value in time_overrides.items() if value}
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result.

    If the job doesn't write its own output, the result is written to `--output-dir` when given.
    """
    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if _has_parameter(job, "settings"):
        options["settings"] = resolve_settings(spark, args)
    for (job_name, option), get_default in _CLOCK_DEFAULTS.items():
        if job_name == args.job and options[option] is None:
            options[option] = get_default(options["settings"].as_of)
    if args.time_zone:
        spark.conf.set(TIME_ZONE_SETTING, args.time_zone)
    if _has_parameter(job, "output_dir"):
        return job(spark, args.data_dir, output_dir=args.output_dir, **options)
    result = job(spark, args.data_dir, **options)
    return (
        OverwriteTable(spark, args.output_dir).publish(result)
        if args.output_dir
        else result
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("ringrank").setLevel(logging.INFO)
    result = run(build_session(f"ringrank {args.job}"), args)
    if args.show:
        result.show(args.show, truncate=40)
