"""Command-line interface to list jobs, run a single job or run the scheduled refresh."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from labtally import (
    explore,
    indexes,
    models,
    publishing,
    quality,
    reports,
    streaming,
    surveillance,
)
from labtally.errors import LabTallyError
from labtally.plans.presets import REPORT_NAMES, SCHEDULED_REPORTS
from labtally.publishing.attaching import attach
from labtally.reports.routines import create_report_functions, get_standard_plans
from labtally.session import session_builder
from labtally.settings import DEFAULTS, Settings
from labtally.sources.catalog import Database, IsolatedSession
from labtally.sources.catalog_store import open_store
from labtally.sources.linked import load_linked_tables
from labtally.sources.tables import (
    LabTables,
    Source,
    open_tables,
    read_catalog_table,
    read_parquet_table,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        reports,
        publishing,
        indexes,
        explore,
        quality,
        surveillance,
        models,
        streaming,
    )
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. User errors exit with a one-line message instead of a traceback."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("labtally").setLevel(logging.INFO)
    try:
        args.command(args)
    except (AnalysisException, LabTallyError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {str(error).splitlines()[0]}\n")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, help="folder of <table>.parquet"
    )
    common_parser.add_argument(
        "--catalog", action="store_true", help="the source is a catalog namespace"
    )
    common_parser.add_argument(
        "--linked", action="store_true", help="tags and groups are in link tables"
    )
    common_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="time stamped on published rows, with a zone (default: now)",
    )
    _add_key_value_option(
        common_parser, "--set", "override a code or id of the settings"
    )

    parser = argparse.ArgumentParser(prog="labtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe the jobs").set_defaults(
        command=_list_jobs
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[common_parser], help="publish reports"
    )
    refresh_parser.add_argument(
        "--target", required=True, help="a folder, or catalog:<database>"
    )
    refresh_parser.add_argument(
        "--reports", nargs="+", choices=REPORT_NAMES, default=SCHEDULED_REPORTS
    )
    refresh_parser.set_defaults(command=_refresh)

    define_parser = subparsers.add_parser(
        "define", help="keep reports in the catalog as SQL functions"
    )
    define_parser.add_argument(
        "--database", required=True, help="where the functions go"
    )
    define_parser.add_argument(
        "--tables", help="namespace of the lab tables (default: the database)"
    )
    define_parser.add_argument(
        "--reports", nargs="+", choices=REPORT_NAMES, default=SCHEDULED_REPORTS
    )
    _add_key_value_option(
        define_parser, "--set", "override a code or id of the settings"
    )
    define_parser.set_defaults(command=_define)

    attach_parser = subparsers.add_parser(
        "attach", help="give folders names and report functions in SQL"
    )
    attach_parser.add_argument(
        "--database", default="lab", help="where the names go (default: lab)"
    )
    attach_parser.add_argument("--source", help="folder of <table>.parquet")
    attach_parser.add_argument(
        "--published", help="folder that figures have been published to"
    )
    attach_parser.add_argument(
        "--reports", nargs="+", choices=REPORT_NAMES, default=SCHEDULED_REPORTS
    )
    attach_parser.add_argument("--sql", help="a query to run on the names")
    attach_parser.add_argument(
        "--output", help="new folder for its result as Parquet (default: show it)"
    )
    _add_key_value_option(
        attach_parser, "--set", "override a code or id of the settings"
    )
    attach_parser.set_defaults(command=_attach)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet (default: show it)"
    )
    run_parser.add_argument(
        "--published", help="read periods and stored values from this target"
    )
    _add_key_value_option(
        run_parser, "--param", "pass a parameter of the job, such as target=<folder>"
    )
    run_parser.set_defaults(command=_run_job)
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _refresh(args: argparse.Namespace) -> None:
    settings = _settings(args.set)
    spark = session_builder().getOrCreate()
    summary = publishing.refresh_reports(
        spark, _source(spark, args), args.target, args.reports, args.run_time, settings
    )
    summary.show(truncate=False)


def _define(args: argparse.Namespace) -> None:
    plans = get_standard_plans(args.reports, _settings(args.set))
    create_report_functions(
        Database(session_builder().getOrCreate(), args.database), plans, args.tables
    )


def _attach(args: argparse.Namespace) -> None:
    if args.output and not args.sql:
        raise ValueError("--output needs --sql")
    plans = get_standard_plans(args.reports, _settings(args.set))
    database = Database(session_builder().getOrCreate(), args.database)
    attach(database, args.source, args.published, plans)
    if args.sql:
        _write_or_show(IsolatedSession(database).sql(args.sql), args.output)


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    common_kwargs = {"settings": _settings(args.set), "run_time": args.run_time}
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in parameters
    }
    for name, raw_value in args.param:
        if name not in parameters:
            raise ValueError(f"{args.job} has no parameter {name}")
        job_kwargs[name] = _parse_parameter(parameters[name], raw_value)
    for name, parameter in list(parameters.items())[2:]:
        if parameter.default is parameter.empty and name not in job_kwargs:
            raise ValueError(f"{args.job} needs --param {name}=...")

    spark = session_builder().getOrCreate()
    source = _source(spark, args)
    if args.published:
        source = open_store(spark, args.published).overlay(open_tables(spark, source))
    _write_or_show(job(spark, source, **job_kwargs), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    reader = partial(
        read_catalog_table if args.catalog else read_parquet_table, spark, args.source
    )
    if args.linked:
        return load_linked_tables(spark, reader)
    return LabTables.from_reader(spark, reader) if args.catalog else args.source


def _settings(overrides: list[tuple[str, str]]) -> Settings:
    defaults = asdict(DEFAULTS)
    if unknown := [name for name, _ in overrides if name not in defaults]:
        raise ValueError(
            f"unknown settings {unknown}; choose from {', '.join(defaults)}"
        )

    def parse_value(default: object, text: str) -> object:
        if isinstance(default, tuple):
            return tuple(int(part) for part in text.split(",") if part)
        return type(default)(text)

    return replace(
        DEFAULTS,
        **{name: parse_value(defaults[name], text) for name, text in overrides},
    )


def _parse_parameter(parameter: inspect.Parameter, raw_value: str) -> object:
    """Parse a value as a datetime or string if annotated as one, otherwise as JSON if valid."""
    if parameter.annotation.startswith("datetime"):
        return datetime.fromisoformat(raw_value)
    try:
        return (
            raw_value
            if parameter.annotation.startswith("str")
            else json.loads(raw_value)
        )
    except json.JSONDecodeError:
        return raw_value
