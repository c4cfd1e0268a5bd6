"""The command line: ``python -m orderlake <command>``."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import Job, discover_jobs
from orderlake.plans.arrangement import enable_core_bucketing
from orderlake.plans.migration import CORE_SCHEMAS, LoadCancelled, load_core
from orderlake.plans.refresh import refresh_warehouse
from orderlake.plans.staging import STAGING_SCHEMAS, stage_exports
from orderlake.plans.totals import core_totals, row_counts
from orderlake.reports.ad_hoc import run_query
from orderlake.schema import TABLES
from orderlake.session import build_session
from orderlake.shop import Shop, Warehouse, open_shop
from orderlake.sources.csv_exports import MalformedExport

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


class UsageError(ValueError):
    """The arguments are well formed but make no sense."""


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if the data was refused, and 2 for wrong usage."""
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, job in discover_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        result = options.command(spark or build_session(options.cores), options)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.show, truncate=False)
    except (LoadCancelled, MalformedExport) as refusal:
        print(refusal, file=sys.stderr)
        return 1
    except (UsageError, AnalysisException) as mistake:
        print(mistake, file=sys.stderr)
        return 2
    return 0


def _create(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create or reset a warehouse, with all declared tables empty."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.staging.create(STAGING_SCHEMAS, drop_existing=True)
    return core_totals(warehouse.core.create(CORE_SCHEMAS, drop_existing=True))


def _stage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replace a warehouse's staging with a folder of CSV exports."""
    layer = Warehouse(spark, options.warehouse).staging
    return row_counts(
        stage_exports(layer, options.exports, options.by_header), "n_staged"
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replace a warehouse's core with its newest staging."""
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.staging.latest_version():
        raise UsageError(f"Nothing is staged in {options.warehouse}")
    shop = Shop.from_snapshots(warehouse.staging.snapshot(), zone=options.zone)
    return core_totals(load_core(shop, warehouse.core, strict=not options.quarantine))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stage a folder of CSV exports and migrate them."""
    strict = not options.quarantine
    return refresh_warehouse(
        spark,
        options.exports,
        options.warehouse,
        strict,
        options.by_header,
        options.zone,
    )


def _arrange(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a warehouse's core bucketed by order and split by status from now on."""
    core = Warehouse(spark, options.warehouse).core
    if not core.latest_version():
        raise UsageError(f"Nothing is loaded in {options.warehouse}")
    return core_totals(enable_core_bucketing(core, options.buckets))


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on a warehouse or a landing folder."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise UsageError(
            f"No job is called {options.job}; the command 'jobs' lists them"
        )
    parameters = {
        name: _parse_job_parameter(job, name, text) for name, text in options.set
    }
    cancellations = []
    if "on_cancelled" in inspect.signature(job).parameters:
        parameters["on_cancelled"] = cancellations.append
    result = job(spark, options.source, **parameters)
    if cancellations:
        raise cancellations[0]
    return result


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the views staging_<table> and core_<table>."""
    return run_query(
        open_shop(spark, options.source), options.statement, **dict(options.set)
    )


def _unused(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the data folders that a warehouse's newest load does not need."""
    folders = Warehouse(spark, options.warehouse).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _parse_job_parameter(job: Job, name: str, text: str) -> object:
    """A parameter's value, of the kind that its default shows."""
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise UsageError(f"{job.__name__} has no parameter {name}")
    try:
        if parameter.annotation in (str, str | None):
            return text
        if parameter.default is TABLES:
            return [
                {table.name: table for table in TABLES}[wanted]
                for wanted in text.split(",")
            ]
        return (
            Decimal(text)
            if isinstance(parameter.default, Decimal)
            else json.loads(text)
        )
    except (ArithmeticError, KeyError, ValueError) as problem:
        raise UsageError(f"{text!r} is no value for {name}") from problem


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs.").set_defaults(command=None)

    def add(command: Command, *positional: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        sub.set_defaults(command=command)
        for name in positional:
            sub.add_argument(name)
        sub.add_argument("--cores", type=int, help="run on this many local threads")
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--show", type=int, default=50, help="rows to print without --output"
        )
        return sub

    add(_create, "warehouse")
    stage = add(_stage, "exports", "warehouse")
    migrate = add(_migrate, "warehouse")
    refresh = add(_refresh, "exports", "warehouse")
    for sub in (stage, refresh):
        sub.add_argument(
            "--by-header", action="store_true", help="bind fields by header name"
        )
    for sub in (migrate, refresh):
        sub.add_argument(
            "--quarantine", action="store_true", help="publish despite refused rows"
        )
        sub.add_argument(
            "--zone", default="UTC", help="time zone of the status history"
        )
    for sub in (add(_run, "job", "source"), add(_sql, "source", "statement")):
        sub.add_argument(
            "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
        )
    add(_arrange, "warehouse").add_argument(
        "--buckets", type=int, help="default: by table size"
    )
    add(_unused, "warehouse")
    return parser
