"""Order lifecycle metrics: stage timestamps, durations, backlog and SLA compliance."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.functions.arithmetic import percent, total
from packhouse.functions.clock import moment, seconds_between
from packhouse.functions.scans import STAGES, is_stage
from packhouse.operators.joins import lookup_join, union_all

LIFECYCLE_KEY = ("order_id", "customer_id", "order_date", "promised_ship_date")

STAGE_TIMES = tuple(f"{stage}_time" for stage in STAGES)

# Maps each stage transition to its start and end lifecycle columns.
LEGS = {
    "to_pick": ("order_date", "pick_time"),
    "pick_to_pack": ("pick_time", "pack_time"),
    "pack_to_qc": ("pack_time", "qc_time"),
    "qc_to_ship": ("qc_time", "ship_time"),
    "pick_to_ship": ("pick_time", "ship_time"),
}

# The SLA deadline is the start of the promised ship date. Evaluates to null for unshipped orders.
SHIPPED_LATE_SQL = "ship_time > CAST(promised_ship_date AS timestamp_ntz)"


def is_shipped_late() -> Column:
    return F.expr(SHIPPED_LATE_SQL)


def first_stage_times() -> list[Column]:
    """Return aggregate expressions for the earliest event time of each stage."""
    return [
        F.min(F.when(is_stage(stage), F.col("event_time"))).alias(name)
        for stage, name in zip(STAGES, STAGE_TIMES)
    ]


def lifecycle_sql(*stages: str) -> str:
    """Build a query for each order's earliest time per stage, with ``{orders}`` and ``{events}`` placeholders.

    Events are pre-aggregated to one row per order, so orders with many scans don't skew the join.
    Null order ids never match and are salted with a hash of the other columns to distribute them across tasks.
    """
    key = ", ".join(f"orders.{column}" for column in LIFECYCLE_KEY)
    stage_aggs = ", ".join(
        f"min(event_time) FILTER (WHERE event_type = '{stage}') AS {stage}_time"
        for stage in stages
    )
    return f"""
    SELECT {key}, {", ".join(f"{stage}_time" for stage in stages)}
    FROM (SELECT DISTINCT {key} FROM {{orders}} orders) orders
    LEFT JOIN (
        SELECT order_id, {stage_aggs} FROM {{events}}
        WHERE event_type IN ({", ".join(map(repr, stages))}) GROUP BY order_id
    ) scans ON coalesce(orders.order_id, xxhash64({key})) = scans.order_id AND orders.order_id IS NOT NULL
    """


ORDER_LIFECYCLE_SQL = lifecycle_sql(*STAGES)


def order_lifecycle(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return each order's earliest pick, pack, qc and ship times, with null for missing stages."""
    return orders.sparkSession.sql(ORDER_LIFECYCLE_SQL, orders=orders, events=events)


def with_ship_time(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``ship_time``, the time of the order's earliest ship event, to each order row."""
    shipments = (
        events.filter(is_stage("ship"))
        .groupBy("order_id")
        .agg(F.min("event_time").alias("ship_time"))
    )
    return lookup_join(orders, shipments, "order_id")


def leg_seconds(transition: str) -> Column:
    """Return the duration in seconds of a transition in ``LEGS``, or null if either timestamp is missing."""
    start, end = LEGS[transition]
    return seconds_between(F.col(start).cast("timestamp_ntz"), F.col(end))


def stage_durations(lifecycle: DataFrame) -> DataFrame:
    """Compute each order's transition durations in seconds. Negative values are kept to expose clock errors."""
    return lifecycle.select(
        *LIFECYCLE_KEY,
        *[leg_seconds(transition).alias(transition) for transition in LEGS],
    )


def overdue_orders(
    orders: DataFrame, events: DataFrame, report_time: datetime
) -> DataFrame:
    """Return order rows that are past their promised date and unshipped at ``report_time``, with their latest stage."""
    report_date = F.lit(report_time.date())
    last_stage_times = [
        F.max(F.when(is_stage(stage), F.col("event_time"))).alias(stage)
        for stage in STAGES
    ]
    progress = (
        events.filter(F.col("event_time") <= moment(report_time))
        .groupBy("order_id")
        .agg(F.max("event_time").alias("last_event_time"), *last_stage_times)
    )
    last_stage = F.coalesce(
        *[F.when(F.col(s) == F.col("last_event_time"), s) for s in reversed(STAGES)]
    )
    return (
        lookup_join(
            orders.filter(F.col("promised_ship_date") < report_date),
            progress,
            "order_id",
        )
        .filter(F.col("ship").isNull())
        .select(
            "order_id",
            "customer_id",
            "promised_ship_date",
            "order_value",
            "status",
            F.datediff(report_date, "promised_ship_date").alias("days_overdue"),
            last_stage.alias("last_stage"),
            "last_event_time",
        )
    )


def daily_backlog(lifecycle: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count orders opened, closed, still open and overdue at the end of each day in a date range.

    Each order emits +1 and -1 deltas on the days its state changes. Running totals are computed over one
    row per day, with all earlier deltas aggregated into an opening balance on the day before ``first_day``.
    """
    open_date = F.col("order_date")
    close_date = F.when(
        F.col("ship_time").isNotNull(),
        F.greatest(F.col("ship_time").cast("date"), open_date),
    )
    due_date = F.when(
        F.col("promised_ship_date").isNotNull(),
        F.greatest("promised_ship_date", open_date),
    )
    overdue_flag = (
        due_date.isNotNull() & (close_date.isNull() | (close_date > due_date))
    ).cast("int")

    def to_delta(day: Column, opened: int, closed: int, overdue: Column) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(opened).alias("opened"),
            F.lit(closed).alias("closed"),
            overdue.alias("overdue"),
        )

    deltas = F.array(
        to_delta(open_date, 1, 0, F.lit(0)),
        to_delta(due_date, 0, 0, overdue_flag),
        to_delta(close_date, 0, 1, -overdue_flag),
    )
    delta_rows = (
        lifecycle.filter(open_date.isNotNull())
        .select(F.inline(deltas))
        .filter(F.col("day") <= last_day)
    )
    calendar = lifecycle.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    daily_deltas = (
        union_all([delta_rows, calendar])
        .groupBy(
            F.greatest("day", F.lit(first_day - timedelta(days=1))).alias(
                "backlog_date"
            )
        )
        .agg(*[total(name).alias(name) for name in ("opened", "closed", "overdue")])
    )
    cumulative_window = Window.orderBy("backlog_date")
    return daily_deltas.select(
        "backlog_date",
        "opened",
        "closed",
        F.sum(F.col("opened") - F.col("closed"))
        .over(cumulative_window)
        .alias("open_orders"),
        F.sum("overdue").over(cumulative_window).alias("overdue_orders"),
    ).filter(F.col("backlog_date") >= first_day)


def sla_breakdown(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate on-time shipping by month, channel and priority, including all subtotals.

    ``rolled_up`` is a bitmask that distinguishes subtotals from real nulls: month = 4, channel = 2, priority = 1.
    The cube runs on pre-aggregated counts rather than on individual orders.
    """
    group_columns = ("order_month", "order_channel", "priority_flag")
    counts = {
        "orders": F.count("*"),
        "on_time": F.count_if(~is_shipped_late()),
        "late": F.count_if(is_shipped_late()),
        "unshipped": F.count_if(F.col("ship_time").isNull()),
    }
    return (
        with_ship_time(orders, events)
        .withColumn("order_month", F.trunc("order_date", "month"))
        .groupBy(*group_columns)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .cube(*group_columns)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in counts],
        )
        .select(
            "rolled_up",
            *group_columns,
            *counts,
            percent(F.col("on_time"), F.col("orders")).alias("sla_pct"),
        )
    )
