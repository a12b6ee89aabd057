"""The command line. Arguments can also be kept in a file, one per line, and passed as ``@file``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators.delivery import HIGH_USAGE, LEAK
from meterworks.operators.retention import RETENTION_MONTHS
from meterworks.plans import loads
from meterworks.plans.alerts import resend_undelivered
from meterworks.plans.facts import FEEDS, FactSource
from meterworks.plans.nightly import Job, NightlySettings, run_nightly
from meterworks.queries import (
    alerts,
    billing,
    facts,
    leaks,
    master_data,
    models,
    readings,
    usage,
)
from meterworks.queries.common import Site
from meterworks.rules import HighUsageRule, LeakRule, ProjectionRule
from meterworks.session import create_session_builder
from meterworks.sinks.csv_export import export_sql_file
from meterworks.sinks.senders import NotificationService
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.database import Database, with_billing_tables
from meterworks.sources.inputs import Inputs

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (alerts, billing, facts, leaks, master_data, models, readings, usage)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_FEEDS = {feed.name: feed for feed in FEEDS}


def _get_spark_session() -> SparkSession:
    """Return the active session, or create one with a persistent Hive catalog."""
    return (
        SparkSession.getActiveSession()
        or create_session_builder().enableHiveSupport().getOrCreate()
    )


def _build_inputs(args: argparse.Namespace) -> Inputs:
    spark = _get_spark_session()
    if args.input_database:
        inputs = Inputs.from_catalog(spark, args.input_database)
    else:
        inputs = Inputs.from_folder(spark, args.input_folder)
    overrides = dict(source.split("=", 1) for source in args.source)
    return inputs.replacing(
        **{
            input_name: spark.table(table_name)
            for input_name, table_name in overrides.items()
        }
    )


def _build_database(args: argparse.Namespace) -> Database | None:
    options = (
        json.loads(args.jdbc_options_file.read_text(encoding="utf-8"))
        if args.jdbc_options_file
        else {}
    )
    return (
        Database(args.jdbc_url, options, args.jdbc_connections)
        if args.jdbc_url
        else None
    )


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), args.warehouse, args.warehouse_location)


def _build_notification_service(args: argparse.Namespace) -> NotificationService:
    endpoints = {
        kind: url
        for kind, url in (
            (HIGH_USAGE, args.high_usage_address),
            (LEAK, args.leak_address),
        )
        if url
    }
    if not (endpoints and args.authorization_file):
        raise ValueError("sending alerts needs an address and --authorization-file")
    authorization = args.authorization_file.read_text(encoding="utf-8").strip()
    return NotificationService(
        endpoints, lambda: authorization, connections=args.connections
    )


def _nightly(args: argparse.Namespace) -> object:
    settings = NightlySettings(
        run_time=args.run_time,
        jobs=[job for job in Job if getattr(args, job)],
        daily_look_back_a=args.daily_look_back_a,
        daily_look_back_b=args.daily_look_back_b,
        retention_months=args.retention_months,
        projection=ProjectionRule(args.projection_months, args.projection_districts),
        high_usage=HighUsageRule(
            args.high_usage_months,
            args.high_usage_deviations,
            args.high_usage_floor,
            args.high_usage_region,
        ),
        leak=LeakRule(args.leak_window_hours, args.leak_minimum),
        service=(
            _build_notification_service(args) if args.high_usage or args.leaks else None
        ),
        database=_build_database(args),
    )
    return run_nightly(_build_inputs(args), _warehouse(args), settings)


def _resend(args: argparse.Namespace) -> object:
    service = _build_notification_service(args)
    return dict(
        resend_undelivered(_warehouse(args), service, args.run_time)
        .groupBy("outcome")
        .count()
        .collect()
    )


def _repair(args: argparse.Namespace) -> object:
    source = FactSource(_build_inputs(args), args.run_time, args.retention_months)
    changes = loads.repair_hourly(
        source, _warehouse(args), _FEEDS[args.feed], args.purged, args.first_day
    )
    return {"meter_days_changed": changes.count()}


def _purge(args: argparse.Namespace) -> object:
    report = loads.purge_tables(_warehouse(args), args.run_time, args.retention_months)
    return dict(report.groupBy("outcome").sum("row_count").collect())


def _export(args: argparse.Namespace) -> object:
    return {"header": export_sql_file(_get_spark_session(), args.sql_file, args.folder)}


def _report(args: argparse.Namespace) -> object:
    spark = _get_spark_session()
    report_fn = REPORTS[args.name]
    report_kwargs = (
        {"run_time": args.run_time}
        if "run_time" in inspect.signature(report_fn).parameters
        else {}
    )
    inputs = _build_inputs(args)
    database = _build_database(args)
    location = Site(
        with_billing_tables(inputs, spark, database) if database else inputs,
        Warehouse(spark, args.warehouse) if args.warehouse else None,
    )
    report_fn(spark, location, **report_kwargs).write.parquet(
        args.folder, mode="errorifexists"
    )
    return {"rows": spark.read.parquet(args.folder).count()}


def _utc_time(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _add_run_time_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=_utc_time,
        default="now",
        help="ISO 8601, UTC unless it has an offset",
    )


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--input-folder", help="folder that holds <table>.parquet for each input"
    )
    group.add_argument(
        "--input-database", help="catalog database that holds the inputs"
    )
    parser.add_argument(
        "--source",
        action="append",
        default=[],
        metavar="INPUT=TABLE",
        help="take one input from a catalog table",
    )


def _add_database_args(parser: argparse.ArgumentParser, description: str) -> None:
    group = parser.add_argument_group("relational database", description)
    group.add_argument("--jdbc-url", metavar="URL")
    group.add_argument(
        "--jdbc-options-file",
        type=Path,
        help="JSON object with user, password and other options",
    )
    group.add_argument("--jdbc-connections", type=int, default=Database.connections)


def _add_warehouse_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="catalog database of the output tables"
    )
    parser.add_argument("--warehouse-location", help="where to create that database")
    parser.add_argument("--retention-months", type=int, default=RETENTION_MONTHS)
    _add_run_time_arg(parser)


def _add_nightly_args(parser: argparse.ArgumentParser) -> None:
    job_group = parser.add_argument_group(
        "jobs, all off by default and run in this order"
    )
    for job in Job:
        job_group.add_argument(f"--{job.replace('_', '-')}", action="store_true")
    threshold_group = parser.add_argument_group("thresholds")
    for option, default in {
        "--daily-look-back-a": NightlySettings.daily_look_back_a,
        "--daily-look-back-b": NightlySettings.daily_look_back_b,
        "--projection-months": ProjectionRule.months,
        "--projection-districts": ProjectionRule.districts,
        "--high-usage-months": HighUsageRule.months,
        "--high-usage-deviations": HighUsageRule.deviations,
        "--high-usage-floor": HighUsageRule.floor,
        "--high-usage-region": HighUsageRule.region,
        "--leak-window-hours": LeakRule.window_hours,
        "--leak-minimum": LeakRule.minimum,
    }.items():
        threshold_group.add_argument(
            option,
            type=type(default),
            default=default,
            metavar="VALUE",
            help="%(default)s",
        )


def _add_service_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("notification service")
    group.add_argument("--high-usage-address", metavar="URL")
    group.add_argument("--leak-address", metavar="URL")
    group.add_argument(
        "--authorization-file",
        type=Path,
        help="holds the value of the Authorization header",
    )
    group.add_argument(
        "--connections", type=int, default=NotificationService.connections
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterworks", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], object], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        return subparser

    nightly = add_command(
        "nightly", _nightly, "run the chosen loads, projections and alerts"
    )
    _add_input_args(nightly)
    _add_warehouse_args(nightly)
    _add_nightly_args(nightly)
    _add_service_args(nightly)
    _add_database_args(
        nightly, "holds the billing tables and receives all five output tables"
    )

    resend = add_command("resend", _resend, "send undelivered alerts again")
    _add_warehouse_args(resend)
    _add_service_args(resend)

    repair = add_command("repair", _repair, "take late readings into the hourly table")
    _add_input_args(repair)
    _add_warehouse_args(repair)
    repair.add_argument("--feed", required=True, choices=_FEEDS)
    repair.add_argument(
        "--first-day", type=date.fromisoformat, help="leave earlier days unchecked"
    )
    repair.add_argument(
        "--purged", action=argparse.BooleanOptionalAction, help="keep only whole hours"
    )

    _add_warehouse_args(
        add_command("purge", _purge, "delete expired and irregular facts")
    )

    export = add_command(
        "export", _export, "write the result of a SQL file to a new folder of CSV files"
    )
    export.add_argument("sql_file")
    export.add_argument("folder")

    report = add_command(
        "report",
        _report,
        "write a ready-made query's result to a new folder of Parquet files",
    )
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="%(choices)s"
    )
    report.add_argument("folder")
    report.add_argument(
        "--warehouse",
        help="read the facts stored in this catalog database, not the raw feeds",
    )
    _add_input_args(report)
    _add_database_args(report, "holds the billing tables")
    _add_run_time_arg(report)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its result as JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    print(json.dumps(args.run(args)))
