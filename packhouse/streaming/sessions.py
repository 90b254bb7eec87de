"""Incremental sessionization of each employee's scan events, which may arrive out of order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.entities import EVENTS
from packhouse.functions.arithmetic import integer_divide
from packhouse.functions.clock import to_whole_seconds
from packhouse.functions.scans import is_timestamped_scan
from packhouse.operators.csv_records import LOAD_KINDS
from packhouse.operators.joins import lookup_join, union_all
from packhouse.plans.feeds import Batch, Consumer, Feed, consume
from packhouse.sources.tables import Layout
from packhouse.sources.warehouse import Warehouse
from packhouse.streaming.dedup import first_sightings

_KEY = ("employee_id", "session_start")
_SCHEMA = "employee_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"


def work_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the stored sessions, excluding the zero-event tombstones of sessions that were merged into others."""
    return warehouse.live("work_sessions", _SCHEMA).read().filter(F.col("events") > 0)


def track_work_sessions(
    warehouse: Warehouse,
    feed: Feed,
    kinds: Sequence[str] = LOAD_KINDS,
    max_gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> DataFrame:
    """Update and return ``work_sessions``. An inactivity gap longer than ``max_gap`` ends a session.

    Spark's ``session_window`` requires a watermark, which would drop late events and withhold the most recent
    sessions. Here a late event is still counted and may merge two existing sessions.
    """
    table = warehouse.live(
        "work_sessions", _SCHEMA, Layout(_KEY, sorted_by=["employee_id"])
    )

    def process_batch(batch: Batch) -> None:
        scans = batch.changes[EVENTS].filter(
            is_timestamped_scan() & F.col("employee_id").isNotNull()
        )
        new_scans = first_sightings(
            warehouse,
            "work_sessions_seen",
            EVENTS,
            scans,
            batch.step,
            "employee_id",
            "event_time",
        )
        existing = table.read_matching(new_scans, "employee_id").filter(
            F.col("events") > 0
        )
        table.upsert(
            _get_changed_sessions(
                existing, _aggregate_scans_by_slot(new_scans, max_gap), max_gap
            ),
            batch.step,
        )

    consume(
        Consumer(warehouse, "work_sessions", [EVENTS], kinds),
        feed,
        process_batch,
        every,
    )
    return work_sessions(warehouse)


def _aggregate_scans_by_slot(scans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate scans by employee and time slot of length ``max_gap``; each group belongs to a single session.

    This limits skew from shared logins, which produce at most one row per slot regardless of scan volume.
    """
    slot = integer_divide(
        to_whole_seconds(F.col("event_time")), F.lit(int(max_gap.total_seconds()))
    )
    return (
        scans.groupBy("employee_id", slot.alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("events"),
        )
        .drop("slot")
    )


def _get_changed_sessions(
    existing: DataFrame, new_slots: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return sessions created or extended by ``new_slots``, plus zero-event tombstones for those merged into them."""
    start = F.col("session_start")
    end = F.col("session_end")
    gap = F.lit(max_gap)
    bounds = new_slots.groupBy("employee_id").agg(
        (F.min(start) - gap).alias("since"), (F.max(end) + gap).alias("until")
    )
    overlaps_bounds = (end >= F.col("since")) & (start <= F.col("until"))
    candidates = lookup_join(
        existing, bounds, "employee_id", "left_semi", condition=overlaps_bounds
    )

    employee_window = Window.partitionBy("employee_id").orderBy(start, end)
    previous_max_end = F.max(end).over(
        employee_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        union_all(
            [
                new_slots.withColumn("is_news", F.lit(True)),
                candidates.withColumn("is_news", F.lit(False)),
            ]
        )
        .withColumn(
            "opening",
            F.when(previous_max_end.isNull() | (start > previous_max_end + gap), start),
        )
        .withColumn("joint_start", F.max("opening").over(employee_window))
    )
    update = F.struct(
        F.col("joint_start").alias("session_start"), end, "events", "is_news"
    )
    tombstone = F.struct(
        start,
        end,
        F.lit(0).cast("bigint").alias("events"),
        F.lit(True).alias("is_news"),
    )
    is_merged = ~F.col("is_news") & (start != F.col("joint_start"))
    return (
        intervals.select(
            "employee_id",
            F.inline(
                F.when(is_merged, F.array(update, tombstone)).otherwise(F.array(update))
            ),
        )
        .groupBy(*_KEY)
        .agg(
            F.max(end).alias("session_end"),
            F.sum("events").alias("events"),
            F.bool_or("is_news").alias("is_news"),
        )
        .filter("is_news")
        .drop("is_news")
    )
