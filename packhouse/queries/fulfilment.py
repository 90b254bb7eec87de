"""Order fulfilment queries: stage progression, durations, backlog and SLA compliance."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import EVENTS, ORDERS
from packhouse.operators import lifecycle, process, sketches
from packhouse.plans.views import register_and_compute_view
from packhouse.queries.inputs import FIRST_DAY, LAST_DAY, RUN_TIME, Inputs
from packhouse.queries.silver import SILVER_EVENTS_SQL, SILVER_ORDERS_SQL

_STAGE_NO_SQL = "list_position(['pick', 'pack', 'qc', 'ship'], event_type)"
SCAN_ORDER_SQL = f"event_time NULLS LAST, event_id NULLS LAST, {_STAGE_NO_SQL}"


def order_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the view of each order's earliest pick, pack, QC and ship timestamps."""
    return register_and_compute_view(
        Inputs(spark, sf_dir).built(ORDERS, EVENTS), "order_lifecycle"
    )


def lifecycle_sql(orders_sql: str, events_sql: str) -> str:
    return f"""
    SELECT * FROM (SELECT DISTINCT order_id, customer_id, order_date, promised_ship_date FROM ({orders_sql}))
    LEFT JOIN (
        PIVOT ({events_sql}) ON event_type IN ('pick', 'pack', 'qc', 'ship')
        USING min(event_time) AS "time" GROUP BY order_id
    ) USING (order_id)
    """


ORDER_LIFECYCLE_SQL = lifecycle_sql(SILVER_ORDERS_SQL, SILVER_EVENTS_SQL)


def stage_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duration between stages for each order, in seconds."""
    return lifecycle.stage_durations(Inputs(spark, sf_dir).lifecycle())


STAGE_DURATIONS_SQL = f"""
SELECT order_id, customer_id, order_date, promised_ship_date,
       picked - epoch(order_date)::BIGINT AS to_pick, packed - picked AS pick_to_pack,
       checked - packed AS pack_to_qc, shipped - checked AS qc_to_ship, shipped - picked AS pick_to_ship
FROM (
    SELECT *, floor(epoch(pick_time))::BIGINT AS picked, floor(epoch(pack_time))::BIGINT AS packed,
           floor(epoch(qc_time))::BIGINT AS checked, floor(epoch(ship_time))::BIGINT AS shipped
    FROM ({ORDER_LIFECYCLE_SQL})
)
"""


def approx_stage_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of stage durations, by order month."""
    return sketches.stage_percentiles(stage_durations(spark, sf_dir))


def stage_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and median duration of each direct transition between stages."""
    return process.stage_transitions(Inputs(spark, sf_dir).clean(EVENTS))


STAGE_TRANSITIONS_SQL = f"""
WITH scans AS (
    SELECT order_id, event_type, lag(event_type, 1, 'start') OVER journey AS earlier_type,
           lead(event_type) OVER journey IS NULL AS is_last,
           floor(epoch(event_time)) - floor(epoch(lag(event_time) OVER journey)) AS gap
    FROM ({SILVER_EVENTS_SQL})
    WINDOW journey AS (PARTITION BY order_id ORDER BY {SCAN_ORDER_SQL})
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       median(gap) AS median_seconds
FROM (SELECT order_id, earlier_type AS from_stage, event_type AS to_stage, gap FROM scans
      UNION ALL SELECT order_id, event_type, 'end', NULL FROM scans WHERE is_last)
GROUP BY ALL
"""


def late_shipment_bottlenecks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the stage transitions that delayed late orders the most, by month, to identify capacity shortages."""
    return process.bottlenecks(Inputs(spark, sf_dir).lifecycle())


LATE_SHIPMENT_BOTTLENECKS_SQL = f"""
WITH legs AS (
    UNPIVOT (
        SELECT *, ship_time > promised_ship_date AS late
        FROM ({STAGE_DURATIONS_SQL}) NATURAL JOIN ({ORDER_LIFECYCLE_SQL})
        WHERE to_pick >= 0 AND pick_to_pack >= 0 AND pack_to_qc >= 0 AND qc_to_ship >= 0
    ) ON to_pick, pick_to_pack, pack_to_qc, qc_to_ship INTO NAME leg VALUE spent
),
worst AS (
    SELECT order_date, leg, spent - usual AS lost
    FROM legs JOIN (SELECT leg, median(spent) AS usual FROM legs WHERE NOT late GROUP BY leg) USING (leg)
    WHERE late
    QUALIFY row_number() OVER (
        PARTITION BY order_id, customer_id, order_date, promised_ship_date ORDER BY lost DESC, leg DESC
    ) = 1
)
SELECT date_trunc('month', order_date)::DATE AS order_month, leg, count(*) AS late_orders,
       sum(lost) / 3600 AS hours_lost
FROM worst WHERE lost > 0 GROUP BY ALL
"""


def stage_outlook(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the probability of shipment and the number of remaining scans from each stage."""
    return process.stage_outlook(Inputs(spark, sf_dir).clean(EVENTS))


def overdue_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unshipped orders past their promised ship date, which late-shipment anomalies don't cover."""
    inputs = Inputs(spark, sf_dir)
    return lifecycle.overdue_orders(inputs.clean(ORDERS), inputs.scans(), RUN_TIME)


OVERDUE_ORDERS_SQL = f"""
WITH so_far AS (SELECT * FROM ({SILVER_EVENTS_SQL}) WHERE event_time <= TIMESTAMP '{RUN_TIME}')
SELECT order_id, customer_id, promised_ship_date, order_value, status,
       (DATE '{RUN_TIME.date()}' - promised_ship_date)::INTEGER AS days_overdue,
       event_type AS last_stage, event_time AS last_event_time
FROM ({SILVER_ORDERS_SQL})
LEFT JOIN (
    SELECT * FROM so_far
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, {_STAGE_NO_SQL} DESC) = 1
) USING (order_id)
WHERE days_overdue > 0 AND order_id NOT IN (SELECT order_id FROM so_far WHERE event_type = 'ship')
"""


def daily_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count opened, closed, open and overdue orders at the end of each day of the reporting period."""
    return lifecycle.daily_backlog(
        Inputs(spark, sf_dir).lifecycle(), FIRST_DAY, LAST_DAY
    )


DAILY_BACKLOG_SQL = f"""
WITH spans AS (
    SELECT order_date AS opens, promised_ship_date AS due,
           if(ship_time IS NULL, DATE 'infinity', greatest(ship_time::DATE, order_date)) AS closes
    FROM ({ORDER_LIFECYCLE_SQL})
),
calendar AS (
    SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE AS backlog_date
)
SELECT backlog_date, count(*) FILTER (opens = backlog_date) AS opened,
       count(*) FILTER (closes = backlog_date) AS closed, count(*) FILTER (closes > backlog_date) AS open_orders,
       count(*) FILTER (closes > backlog_date AND due <= backlog_date) AS overdue_orders
FROM calendar LEFT JOIN spans ON backlog_date BETWEEN opens AND closes
GROUP BY backlog_date
"""


def sla_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate on-time shipping metrics by month, channel and priority, with all subtotals."""
    inputs = Inputs(spark, sf_dir)
    return lifecycle.sla_breakdown(inputs.clean(ORDERS), inputs.scans())


SHIPPED_ORDERS_SQL = f"""
SELECT * FROM ({SILVER_ORDERS_SQL})
LEFT JOIN (
    SELECT order_id, min(event_time) AS ship_time FROM ({SILVER_EVENTS_SQL}) WHERE event_type = 'ship' GROUP BY ALL
) USING (order_id)
"""

SLA_BREAKDOWN_SQL = f"""
SELECT grouping(order_month, order_channel, priority_flag)::INTEGER AS rolled_up,
       order_month, order_channel, priority_flag, count(*) AS orders,
       count(*) FILTER (ship_time <= promised_ship_date) AS on_time,
       count(*) FILTER (ship_time > promised_ship_date) AS late,
       count(*) - count(ship_time) AS unshipped, on_time * 100 / count(*) AS sla_pct
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ({SHIPPED_ORDERS_SQL}))
GROUP BY CUBE (order_month, order_channel, priority_flag) HAVING count(*) > 0
"""
