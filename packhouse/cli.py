"""Command-line interface with one subcommand per job, each operating on a warehouse directory."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from packhouse.entities import ENTITIES
from packhouse.functions.clock import now
from packhouse.operators.csv_records import summarize_files
from packhouse.operators.history import EMPLOYEE_HISTORY
from packhouse.operators.merge import pending_changes
from packhouse.plans import bronze, first_build, gold, merges, reports, serving, views
from packhouse.plans.cycle import (
    DEFAULT_INTERVAL,
    FOLLOW_UPS,
    Cycle,
    CycleStopped,
    cycle_log,
    refresh_dashboards,
)
from packhouse.plans.dimensions import read_dimension, run_history
from packhouse.plans.feeds import BronzeFeed, ExtractFeed, Feed
from packhouse.plans.profiles import PROFILES
from packhouse.session import start_session
from packhouse.sources.extract import Extract
from packhouse.sources.landing import open_landing
from packhouse.sources.warehouse import Warehouse
from packhouse.streaming.monitors import MONITORS, run_monitor

# A job returns an optional report to print. Its docstring is used as the subcommand's help text.
Job = Callable[[Warehouse, Namespace], DataFrame | None]

# While this marker file exists in the warehouse directory, a cycle stops before its next phase.
STOP_FILE = "STOP"

_logger = logging.getLogger(__package__)

_OPTIONS = {
    "--landing": {"required": True, "help": "the folder in which CSV files arrive"},
    "--extract": {
        "help": "a folder of typed Parquet tables, to read instead of bronze"
    },
    "--finished": {
        "action": "store_true",
        "help": "all loads of the extract are whole, so wait for no manifest",
    },
    "--on-bad-line": {
        "type": bronze.OnBadLine,
        "default": bronze.OnBadLine.FAIL_FILE,
        "metavar": "{fail-file,skip-line}",
        "help": "what a line that can't be typed does to its file (default: fail-file)",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to record, such as 2024-07-01 (default: now)",
    },
    "--every": {
        "nargs": "?",
        "const": DEFAULT_INTERVAL,
        "help": f"keep running, by default every {DEFAULT_INTERVAL}",
    },
    "--strict": {
        "action": "store_true",
        "help": "hold changes to all rules of the full load",
    },
    "--hold-orphans": {
        "action": "store_true",
        "help": "keep events until their order and employee arrive",
    },
    "--load-by-load": {
        "action": "store_true",
        "help": "store the tables after each waiting load",
    },
    "--no-dashboards": {
        "action": "store_true",
        "help": "leave the dashboards, which read all of gold, to their job",
    },
    "--catalog-schema": {
        "help": "also register the tables in this schema of the Spark catalog"
    },
    "--role": {"help": "the reader's role (default: a restricted one)"},
    "statement": {"help": "a SELECT statement"},
    "profile": {
        "choices": PROFILES,
        "metavar": "profile",
        "help": "one of %(choices)s",
    },
    "report": {
        "choices": reports.reports(now()),
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "monitor": {
        "choices": MONITORS,
        "metavar": "monitor",
        "help": "one of %(choices)s",
    },
}


def _create_feed(warehouse: Warehouse, given: Namespace) -> Feed:
    finished = getattr(given, "finished", False)
    if finished and given.every:
        raise SystemExit(
            "a finished extract gets no further loads; leave out --every or --finished"
        )
    return (
        ExtractFeed(Extract(warehouse.spark, given.extract, finished))
        if given.extract
        else BronzeFeed(warehouse)
    )


def check(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """List the delivered files and store their bad lines, without loading anything."""
    landing = open_landing(warehouse.spark, given.landing)
    bad_counts = (
        bronze.validate_files(warehouse, landing)
        .groupBy("file_name")
        .count()
        .toDF("file_name", "bad_lines")
    )
    return (
        summarize_files(landing.lines())
        .join(bad_counts, "file_name", "left")
        .fillna(0)
        .orderBy("file_name")
    )


def load(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Append each newly arrived CSV file to bronze exactly once."""
    landing = open_landing(warehouse.spark, given.landing)
    bronze.load_files(
        warehouse, landing, on_bad_line=given.on_bad_line, every=given.every
    )
    return (
        bronze.file_log_table(warehouse)
        .read()
        .orderBy("loaded_at", "status", "file_name", ascending=[False, True, True])
    )


def profile(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Profile the full load before it is cleaned, and store the result."""
    return warehouse.report(given.profile).replace(
        PROFILES[given.profile](_create_feed(warehouse, given).raw)
    )


def build(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Build silver, gold and the anomaly table from the full load."""
    first_build.build(
        warehouse, _create_feed(warehouse, given).raw, given.run_time or now()
    )
    return first_build.build_summary(warehouse)


def pending(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Show the changes not yet merged into silver, without consuming them."""
    feed = _create_feed(warehouse, given)
    watermarks = {
        entity: merges.get_last_consumed_load_time(warehouse, entity)
        for entity in ENTITIES
    }
    return pending_changes(feed.raw, feed.changes, watermarks).orderBy(
        "loaded_at", "entity"
    )


def cycle(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Merge new changes, update both histories, republish gold, and refresh the anomalies and dashboards."""
    feed = _create_feed(warehouse, given)
    options = merges.MergeOptions(given.strict, given.hold_orphans)
    follow_ups = [
        task
        for task in FOLLOW_UPS
        if task is not refresh_dashboards or not given.no_dashboards
    ]

    def should_stop(phase: str, loaded_at: datetime) -> bool:
        return warehouse.root.holds(STOP_FILE)

    try:
        job = Cycle(
            warehouse,
            feed,
            options,
            given.load_by_load,
            should_stop,
            follow_ups,
            given.catalog_schema,
        )
        job.run(given.every)
    except CycleStopped as exc:
        _logger.warning("%s; remove the file %s to carry on", exc, STOP_FILE)
    return cycle_log(warehouse).orderBy("loaded_at", ascending=False)


def merge(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Only merge new changes into silver, for deployments that schedule the cycle's steps separately."""
    options = merges.MergeOptions(given.strict, given.hold_orphans)
    merges.run_merges(
        warehouse, _create_feed(warehouse, given), options=options, every=given.every
    )
    return merges.merge_report(warehouse).orderBy(
        "loaded_at", "entity", ascending=[False, True]
    )


def refusals(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Count rejected changes by load and rule."""
    return merges.rejection_report(warehouse).orderBy(
        "loaded_at", "changes", ascending=False
    )


def history(warehouse: Warehouse, given: Namespace) -> None:
    """Only bring customer and employee history up to date."""
    run_history(
        warehouse,
        _create_feed(warehouse, given),
        load_by_load=given.load_by_load,
        every=given.every,
    )


def anomalies(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Only republish the facts and the stock snapshot, and rebuild the anomaly table from them."""
    gold.publish_snapshots(warehouse)
    return (
        gold.rebuild_anomalies(warehouse, given.run_time or now())
        .groupBy("issue_type")
        .count()
    )


def dashboards(warehouse: Warehouse, given: Namespace) -> None:
    """Recompute the tables behind the dashboards."""
    serving.publish_dashboards(warehouse, given.catalog_schema)


def report(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Run an analysis or model on the gold tables, and store its result."""
    return reports.run_report(warehouse, given.report, given.run_time or now())


def sql(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Query the gold tables and views by name, with role-based access to customer data."""
    views.set_role(warehouse.spark, given.role)
    views.register_views(warehouse)
    return warehouse.spark.sql(given.statement)


def watch(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Keep a live table up to date from bronze or an extract."""
    read_employees = partial(read_dimension, warehouse, EMPLOYEE_HISTORY)
    return run_monitor(
        given.monitor,
        warehouse,
        _create_feed(warehouse, given),
        read_employees,
        given.every,
    )


def compact(warehouse: Warehouse, given: Namespace) -> None:
    """Compact fragmented tables, and print the folders that are no longer needed."""
    for table in warehouse.tables("bronze", "silver", "audit", "live"):
        table.compact()
    print(*warehouse.unused_folders(), sep="\n")


_INCREMENTAL_OPTIONS = ("--extract", "--finished", "--every")

_JOB_OPTIONS: dict[Job, tuple[str, ...]] = {
    check: ("--landing",),
    load: ("--landing", "--on-bad-line", "--every"),
    profile: ("profile", "--extract"),
    build: ("--extract", "--run-time"),
    pending: ("--extract",),
    cycle: (
        *_INCREMENTAL_OPTIONS,
        "--strict",
        "--hold-orphans",
        "--load-by-load",
        "--no-dashboards",
        "--catalog-schema",
    ),
    merge: (*_INCREMENTAL_OPTIONS, "--strict", "--hold-orphans"),
    history: (*_INCREMENTAL_OPTIONS, "--load-by-load"),
    anomalies: ("--run-time",),
    refusals: (),
    dashboards: ("--catalog-schema",),
    report: ("report", "--run-time"),
    sql: ("statement", "--role"),
    watch: ("monitor", *_INCREMENTAL_OPTIONS),
    compact: (),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="packhouse",
        description="Bronze, silver and gold tables for order fulfilment data.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _JOB_OPTIONS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "warehouse", help="the folder that holds all tables and stream positions"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows of the report to print"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _logger.setLevel(logging.INFO)
    result = args.job(Warehouse(start_session(), args.warehouse), args)
    if result is not None:
        result.show(args.rows, truncate=False)
