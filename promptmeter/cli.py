"""Command-line interface for listing and running jobs, and for deploying and querying views."""

from __future__ import annotations

import argparse
import csv
import inspect
import os
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame

from promptmeter.deploy import Settings, deploy, describe_views, register_views
from promptmeter.functions.times import start_of_day
from promptmeter.operators.costs import Rate
from promptmeter.plans import inputs
from promptmeter.plans.registry import JOBS
from promptmeter.session import build_session, session_settings

_JOB_OPTIONS = ("output", "cut", "strict", "prices")
_SETTING_OPTIONS = {
    "project_id": inputs.PROJECT_SETTING,
    "routed_path": inputs.ROUTED_PATH_SETTING,
    "first_date": inputs.FIRST_DATE_SETTING,
    "last_date": inputs.LAST_DATE_SETTING,
    "methods": inputs.METHODS_SETTING,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Arguments are validated before a Spark session starts."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        _run_job(parser, args)
    else:
        _use_views(parser, args)


def _parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print without --save",
    )

    settings_parser = argparse.ArgumentParser(add_help=False)
    for name, default in asdict(Settings.from_environment(os.environ)).items():
        settings_parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: '%(default)s'",
        )

    parser = argparse.ArgumentParser(
        prog="promptmeter", description="Usage and token analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the ready-made jobs")
    commands.add_parser(
        "deploy",
        parents=[settings_parser, output_parser],
        help="route new entries and describe the views",
    )
    commands.add_parser(
        "sql", parents=[settings_parser, output_parser], help="query the deployed views"
    ).add_argument("query")

    run_parser = commands.add_parser("run", parents=[output_parser], help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "folder", help="the folder of the input tables, or of the archive files"
    )
    run_parser.add_argument(
        "--project-id",
        help=f"whose activity log to read; default: '{inputs.DEFAULT_PROJECT}'",
    )
    run_parser.add_argument(
        "--output", help="where a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--routed-path", help="report from the routed table here instead of the raw log"
    )
    run_parser.add_argument(
        "--first-date",
        type=date.fromisoformat,
        metavar="DATE",
        help="the first date to report on",
    )
    run_parser.add_argument(
        "--last-date",
        type=date.fromisoformat,
        metavar="DATE",
        help="the last date to report on",
    )
    run_parser.add_argument(
        "--methods", help="the methods to report on, parted by commas"
    )
    run_parser.add_argument(
        "--prices",
        type=_read_rates,
        metavar="CSV",
        help="lines of model,first date,input,output price",
    )
    run_parser.add_argument(
        "--cut",
        type=_parse_utc_midnight,
        metavar="DATE",
        help="a learning job trains on the dates before this",
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad archive line"
    )
    return parser


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = {name: value for name in _JOB_OPTIONS if (value := getattr(args, name))}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    spark = build_session()
    overrides = {
        setting: str(value)
        for name, setting in _SETTING_OPTIONS.items()
        if (value := getattr(args, name))
    }
    with session_settings(spark, overrides):
        _output_result(job(spark, args.folder, **options), args)


def _use_views(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    settings = Settings(**{name: getattr(args, name) for name in asdict(Settings())})
    try:
        settings.check()
    except ValueError as error:
        parser.error(str(error))
    spark = build_session()
    if args.command == "deploy":
        deploy(spark, settings)
        _output_result(describe_views(spark, settings), args)
    else:
        register_views(spark, settings, for_query=args.query)
        _output_result(spark.sql(args.query), args)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=60)


def _parse_utc_midnight(text: str) -> datetime:
    return start_of_day(date.fromisoformat(text))


def _read_rates(path: str) -> list[Rate]:
    with open(path, encoding="utf-8", newline="") as file:
        rows = list(filter(None, csv.reader(file)))
    return [
        Rate(model, date.fromisoformat(start_date), *map(float, prices))
        for model, start_date, *prices in rows
    ]
