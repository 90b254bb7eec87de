"""The streaming monitors, each run until it has taken all records that are there."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.entities import EMPLOYEES
from packhouse.operators import quality
from packhouse.operators.csv_records import LOAD_KINDS, MASTER
from packhouse.operators.history import EMPLOYEE_HISTORY, first_versions
from packhouse.operators.joins import union_all
from packhouse.plans import bronze
from packhouse.plans.feeds import BronzeFeed, ExtractFeed
from packhouse.queries.anomalies import FAILED_CHECK_SQL
from packhouse.queries.bronze import landing_path
from packhouse.queries.dimensions import INITIAL_EMPLOYEE_VERSIONS_SQL
from packhouse.queries.inputs import RUN_TIME, Inputs
from packhouse.queries.runs import (
    INCREMENT_TABLES_SQL,
    INCREMENT_TIME,
    MASTER_TABLES_SQL,
)
from packhouse.queries.silver import SILVER_EVENTS_SQL, STAGES_SQL
from packhouse.session import map_concurrently
from packhouse.sources.landing import LineArchive
from packhouse.sources.warehouse import Warehouse
from packhouse.streaming import alerts, dedup, lateness, progress, rates, sessions
from packhouse.streaming.monitors import MONITORS, run_monitor

_SCANS_SQL = f"SELECT DISTINCT * FROM events_raw WHERE event_time IS NOT NULL AND event_type IN {STAGES_SQL}"


def _create_feed(spark: SparkSession, sf_dir: str) -> ExtractFeed:
    return ExtractFeed(Inputs(spark, sf_dir))


def stream_events_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct event of the full load and the change feed, passed on once."""
    return dedup.keep_distinct_events(
        Warehouse.temporary(spark), _create_feed(spark, sf_dir)
    )


STREAM_EVENTS_DEDUP_SQL = "SELECT * FROM events_raw UNION SELECT * EXCLUDE (change_id, loaded_at) FROM events_inc"


def stream_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct scans per hour and stage."""
    return rates.track_throughput(
        Warehouse.temporary(spark), _create_feed(spark, sf_dir), [MASTER]
    )


STREAM_THROUGHPUT_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour, event_type, count(*) AS events
FROM ({_SCANS_SQL}) GROUP BY ALL
"""


def stream_mispick_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Failed checks per hub over a day that slides by six hours, with an alert where too many fail."""
    inputs = Inputs(spark, sf_dir)
    employees = partial(inputs.first_versions, EMPLOYEE_HISTORY)
    return rates.track_mispick_rate(
        Warehouse.temporary(spark), ExtractFeed(inputs), employees, [MASTER]
    )


STREAM_MISPICK_RATE_SQL = f"""
SELECT hub_id, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(hours_back) AS window_start,
       count(*) AS checks, count(*) FILTER ({FAILED_CHECK_SQL}) AS failed_checks,
       checks >= 5 AND failed_checks * 10 > checks AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM ({_SCANS_SQL}) WHERE event_type = 'qc')
JOIN ({INITIAL_EMPLOYEE_VERSIONS_SQL}) USING (employee_id)
GROUP BY hub_id, window_start
"""


def stream_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per load, how many event changes a two-hour watermark would have dropped."""
    return lateness.track_late_events(
        Warehouse.temporary(spark), _create_feed(spark, sf_dir)
    )


STREAM_LATE_EVENTS_SQL = """
WITH marks AS (
    SELECT loaded_at, (
        SELECT max(event_time) - INTERVAL 2 HOUR FROM events_inc earlier
        WHERE earlier.loaded_at < loads.loaded_at AND event_time <= earlier.loaded_at
    ) AS watermark
    FROM (SELECT DISTINCT loaded_at FROM events_inc) loads
)
SELECT loaded_at, watermark, count(*) AS received, count(*) - count(event_time) AS untimed,
       count(*) FILTER (event_time > loaded_at) AS clock_errors, count(*) FILTER (event_time < watermark) AS late
FROM events_inc JOIN marks USING (loaded_at) GROUP BY loaded_at, watermark
"""


def stream_order_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each order's stage times and furthest stage, from validated events that arrive in any order."""
    inputs = Inputs(spark, sf_dir)
    return progress.track_order_progress(
        Warehouse.temporary(spark), ExtractFeed(inputs), inputs.raw, [MASTER]
    )


STREAM_ORDER_LIFECYCLE_SQL = f"""
SELECT order_id,
       min(event_time) FILTER (event_type = 'pick') AS pick_time,
       min(event_time) FILTER (event_type = 'pack') AS pack_time,
       min(event_time) FILTER (event_type = 'qc') AS qc_time,
       min(event_time) FILTER (event_type = 'ship') AS ship_time,
       max(event_time) AS last_event_time,
       arg_max(event_type, list_position(['pick', 'pack', 'qc', 'ship'], event_type)) AS furthest_stage
FROM ({SILVER_EVENTS_SQL}) GROUP BY order_id
"""


def stream_work_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each employee's stretches of work without a pause of more than 30 minutes."""
    return sessions.track_work_sessions(
        Warehouse.temporary(spark), _create_feed(spark, sf_dir), [MASTER]
    )


STREAM_WORK_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT employee_id, event_time,
           event_time > lag(event_time) OVER (PARTITION BY employee_id ORDER BY event_time) + INTERVAL 30 MINUTE
               AS after_pause
    FROM ({_SCANS_SQL}) WHERE employee_id IS NOT NULL
)
SELECT employee_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY employee_id ORDER BY event_time) AS session_no
    FROM pauses
)
GROUP BY employee_id, session_no
"""


def stream_sla_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An alert for each late shipment that the order and event feeds together show."""
    return alerts.raise_sla_alerts(
        Warehouse.temporary(spark), _create_feed(spark, sf_dir)
    )


STREAM_SLA_ALERTS_SQL = """
SELECT DISTINCT order_id, promised_ship_date, event_time AS ship_time,
       date_sub('hour', promised_ship_date::TIMESTAMP, event_time) AS hours_late
FROM orders_inc JOIN events_inc USING (order_id)
WHERE event_type = 'ship' AND event_time > promised_ship_date AND event_time <= promised_ship_date + INTERVAL 30 DAY
"""


def stream_low_stock_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An alert each time a stock record falls below its reorder level."""
    return alerts.raise_low_stock_alerts(
        Warehouse.temporary(spark), _create_feed(spark, sf_dir)
    )


STREAM_LOW_STOCK_ALERTS_SQL = """
SELECT change_id, loaded_at, inventory_id, sku_id, warehouse_id, on_hand_qty, reorder_level
FROM inventory_inc
WHERE inventory_id IS NOT NULL AND on_hand_qty IS NOT NULL AND reorder_level IS NOT NULL
QUALIFY on_hand_qty < reorder_level
    AND NOT lag(on_hand_qty < reorder_level, 1, false) OVER (PARTITION BY inventory_id ORDER BY loaded_at, change_id)
"""


# Per monitor: the query that runs it alone, that query's SQL, and the aggregate that sums up its result.
_SUMMARIES = {
    "distinct_events": (
        stream_events_dedup,
        STREAM_EVENTS_DEDUP_SQL,
        "count(event_time)",
    ),
    "throughput": (stream_throughput, STREAM_THROUGHPUT_SQL, "sum(events)"),
    "mispick_rate": (
        stream_mispick_rate,
        STREAM_MISPICK_RATE_SQL,
        "sum(failed_checks)",
    ),
    "late_events": (stream_late_events, STREAM_LATE_EVENTS_SQL, "sum(received)"),
    "order_progress": (
        stream_order_lifecycle,
        STREAM_ORDER_LIFECYCLE_SQL,
        "count(ship_time)",
    ),
    "work_sessions": (stream_work_sessions, STREAM_WORK_SESSIONS_SQL, "sum(events)"),
    "sla_alerts": (stream_sla_alerts, STREAM_SLA_ALERTS_SQL, "sum(hours_late)"),
    "low_stock_alerts": (
        stream_low_stock_alerts,
        STREAM_LOW_STOCK_ALERTS_SQL,
        "sum(on_hand_qty)",
    ),
}


def monitors_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all monitors on bronze after the master files, resume them after the increment files, and sum each up."""
    warehouse = Warehouse.temporary(spark)
    feed = BronzeFeed(warehouse)
    landing = LineArchive(spark, landing_path(sf_dir))

    def employees() -> DataFrame:
        return first_versions(
            EMPLOYEE_HISTORY, quality.clean(EMPLOYEES, feed.raw), RUN_TIME.date()
        )

    def summary(phase: str, name: str) -> DataFrame:
        query, _, aggregate = _SUMMARIES[name]
        return run_monitor(name, warehouse, feed, employees).agg(
            F.lit(phase).alias("phase"),
            F.lit(query.__name__).alias("monitor"),
            F.count("*").alias("result_rows"),
            F.zeroifnull(F.expr(aggregate)).alias("total"),
        )

    summaries = []
    for phase in LOAD_KINDS:
        bronze.load_files(warehouse, landing, [phase], clock=lambda: INCREMENT_TIME)
        summaries += map_concurrently(spark, partial(summary, phase), MONITORS).values()
    return union_all(summaries)


def _phase_sql(phase: str) -> str:
    """The monitors' own SQL over the tables as they stand after a phase.

    Hubs stay those of the master files, and progress never counts a master event whose parents came only later.
    """
    has_increments = phase != MASTER

    def tables(name: str) -> str:
        masters = {each: f"master_{each}" for each in _MONITORED_ENTITIES}
        continued = ["orders", "events"]
        if name == "order_progress":
            masters["events"] += " SEMI JOIN master_orders USING (order_id)"
            masters["events"] += " SEMI JOIN master_employees USING (employee_id)"
            continued.append("employees")
        return ", ".join(
            f"""
            {each}_raw AS (FROM {masters[each]} UNION ALL SELECT * EXCLUDE (change_id, loaded_at) FROM later_{each}
                           WHERE {has_increments and each in continued}),
            {each}_inc AS (FROM later_{each} WHERE {has_increments})"""
            for each in _MONITORED_ENTITIES
        )

    return " UNION ALL ".join(
        f"""
        SELECT '{phase}' AS phase, '{query.__name__}' AS monitor, count(*) AS result_rows,
               coalesce({aggregate}, 0)::BIGINT AS total
        FROM (WITH {tables(name)} FROM ({sql}))"""
        for name, (query, sql, aggregate) in _SUMMARIES.items()
    )


_MONITORED_ENTITIES = ("employees", "inventory", "orders", "events")

MONITORS_FROM_FILES_SQL = f"""
WITH {MASTER_TABLES_SQL}, {INCREMENT_TABLES_SQL},
{", ".join(f"master_{each} AS MATERIALIZED (FROM {each}_raw)" for each in _MONITORED_ENTITIES)},
{", ".join(f"later_{each} AS MATERIALIZED (FROM {each}_inc)" for each in _MONITORED_ENTITIES)}
{" UNION ALL ".join(map(_phase_sql, LOAD_KINDS))}
"""
