"""Windowed counts, updated incrementally as events arrive.

Scanner clocks can report 1970 or run a year ahead, so an event-time watermark would drop valid events. No watermark
is used: late events always update their window, and each batch upserts only the affected windows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.entities import EVENTS
from packhouse.functions.clock import truncate_to_hour
from packhouse.functions.scans import is_failed_check, is_stage, is_timestamped_scan
from packhouse.operators.csv_records import LOAD_KINDS
from packhouse.operators.joins import lookup_join
from packhouse.plans.feeds import Batch, Consumer, Feed, consume
from packhouse.sources.tables import Layout
from packhouse.sources.warehouse import Warehouse
from packhouse.streaming.dedup import first_sightings

MISPICK_WINDOW = "24 hours"
MISPICK_SLIDE = "6 hours"

# A window raises an alert if it has at least this many checks and its failure rate exceeds this percentage.
ALERT_MIN_CHECKS = 5
ALERT_FAIL_PERCENT = 10

_THROUGHPUT_KEY = ("hour", "event_type")
_THROUGHPUT_SCHEMA = "hour timestamp_ntz, event_type string, events bigint"
_MISPICK_KEY = ("hub_id", "window_start")
_MISPICK_SCHEMA = "hub_id string, window_start timestamp_ntz, checks bigint, failed_checks bigint, alert boolean"


def track_throughput(
    warehouse: Warehouse,
    feed: Feed,
    kinds: Sequence[str] = LOAD_KINDS,
    every: str | None = None,
) -> DataFrame:
    """Keep ``live/throughput``, the distinct scans per hour and stage, current. Returns that table."""
    table = warehouse.live("throughput", _THROUGHPUT_SCHEMA, Layout(_THROUGHPUT_KEY))

    def process_batch(batch: Batch) -> None:
        scans = batch.changes[EVENTS].filter(is_timestamped_scan())
        hour = truncate_to_hour("event_time").alias("hour")
        new_scans = first_sightings(
            warehouse, "throughput_seen", EVENTS, scans, batch.step, hour, "event_type"
        )
        counts = (
            new_scans.groupBy(*_THROUGHPUT_KEY)
            .count()
            .join(table.read(), list(_THROUGHPUT_KEY), "left")
        )
        table.upsert(
            counts.withColumn("events", F.zeroifnull("events") + F.col("count")).drop(
                "count"
            ),
            batch.step,
        )

    consume(
        Consumer(warehouse, "throughput", [EVENTS], kinds), feed, process_batch, every
    )
    return table.read()


def track_mispick_rate(
    warehouse: Warehouse,
    feed: Feed,
    employees: Callable[[], DataFrame],
    kinds: Sequence[str] = LOAD_KINDS,
    every: str | None = None,
) -> DataFrame:
    """Update ``live/mispick_rate`` with failed checks per hub over a 24-hour sliding window and return that table.

    Each check is attributed to the hub in its employee's active dimension row; unmatched checks are dropped.
    ``employees`` reloads the dimension for every batch, so a running monitor picks up new employees.
    """
    table = warehouse.live("mispick_rate", _MISPICK_SCHEMA, Layout(_MISPICK_KEY))

    def process_batch(batch: Batch) -> None:
        checks = batch.changes[EVENTS].filter(is_stage("qc") & is_timestamped_scan())
        columns = (
            "employee_id",
            truncate_to_hour("event_time").alias("hour"),
            is_failed_check().alias("failed"),
        )
        hourly = (
            first_sightings(
                warehouse, "mispick_rate_seen", EVENTS, checks, batch.step, *columns
            )
            .groupBy("employee_id", "hour")
            .agg(
                F.count("*").alias("checks"),
                F.count_if("failed").alias("failed_checks"),
            )
        )
        by_hub = lookup_join(
            hourly,
            employees().filter("is_active").select("employee_id", "hub_id"),
            "employee_id",
            "inner",
        )
        table.upsert(_update_window_counts(table.read(), by_hub), batch.step)

    consume(
        Consumer(warehouse, "mispick_rate", [EVENTS], kinds), feed, process_batch, every
    )
    return table.read()


def _update_window_counts(windows: DataFrame, hourly_counts: DataFrame) -> DataFrame:
    """Add ``hourly_counts`` to the totals in ``windows`` and return only the affected windows."""
    increments = (
        hourly_counts.withColumn(
            "window_start", F.window("hour", MISPICK_WINDOW, MISPICK_SLIDE).start
        )
        .groupBy(*_MISPICK_KEY)
        .agg(
            F.sum("checks").alias("added_checks"),
            F.sum("failed_checks").alias("added_failures"),
        )
    )
    total_checks = F.zeroifnull("checks") + F.col("added_checks")
    failed_checks = F.zeroifnull("failed_checks") + F.col("added_failures")
    return lookup_join(increments, windows, _MISPICK_KEY, nulls_match=True).select(
        *_MISPICK_KEY,
        total_checks.alias("checks"),
        failed_checks.alias("failed_checks"),
        (
            (total_checks >= ALERT_MIN_CHECKS)
            & (failed_checks * 100 > total_checks * ALERT_FAIL_PERCENT)
        ).alias("alert"),
    )
