"""Queries for the overview and operations dashboards. Each publishes a gold table of the same name."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import EVENTS, INVENTORY, ORDERS
from packhouse.operators import dashboards, stock
from packhouse.operators.history import CUSTOMER_HISTORY, EMPLOYEE_HISTORY
from packhouse.plans.dimensions import load_dimensions
from packhouse.plans.gold import rebuild_anomalies
from packhouse.plans.serving import publish_table, publish_dashboard
from packhouse.queries.anomalies import ANOMALIES_REBUILD_SQL
from packhouse.queries.dimensions import (
    CUSTOMER_VERSIONS_SQL,
    INITIAL_EMPLOYEE_VERSIONS_SQL,
)
from packhouse.queries.fulfilment import ORDER_LIFECYCLE_SQL
from packhouse.queries.inputs import RUN_TIME, Inputs
from packhouse.queries.kpis import (
    KPI_ANOMALY_RATE_SQL,
    KPI_SLA_SQL,
    KPI_THROUGHPUT_SQL,
    rounded_ratio_sql,
)
from packhouse.queries.silver import (
    SILVER_EVENTS_SQL,
    SILVER_INVENTORY_SQL,
    SILVER_ORDERS_SQL,
)
from packhouse.sources.warehouse import Warehouse

REVENUE_SQL = "coalesce(sum(order_value), 0)::DECIMAL(20, 2)"


def executive_kpi_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the five headline KPIs: orders, revenue, on-time rate, inventory utilisation and anomaly rate."""
    warehouse = Inputs(spark, sf_dir).built(ORDERS, EVENTS, INVENTORY)
    rebuild_anomalies(warehouse, RUN_TIME)
    return publish_dashboard(warehouse, "executive_kpi_cards")


EXECUTIVE_KPI_CARDS_SQL = f"""
SELECT count(*) AS total_orders, {REVENUE_SQL} AS revenue, ({KPI_SLA_SQL}) AS sla_score,
       (SELECT {rounded_ratio_sql("100 * sum(reserved_qty)", "sum(on_hand_qty)")} FROM ({SILVER_INVENTORY_SQL}))
           AS inventory_utilisation,
       (SELECT anomaly_rate FROM ({KPI_ANOMALY_RATE_SQL})) AS anomaly_rate
FROM ({SILVER_ORDERS_SQL})
"""


def order_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish orders, buyers and revenue by day, week and month, with the previous period's revenue."""
    trend_df = dashboards.order_trend(Inputs(spark, sf_dir).clean(ORDERS))
    return publish_table(Warehouse.temporary(spark), "order_trend", trend_df)


ORDER_TREND_SQL = f"""
WITH periods AS (
    SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS orders,
           count(DISTINCT customer_id) AS customers, {REVENUE_SQL} AS revenue
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({SILVER_ORDERS_SQL}))
    GROUP BY ALL
)
SELECT periods.*, earlier.revenue AS previous_revenue
FROM periods LEFT JOIN periods earlier
  ON earlier.grain = periods.grain
 AND earlier.period_start + ('1 ' || earlier.grain)::INTERVAL = periods.period_start
"""


def event_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the distribution of events across the four fulfilment stages."""
    distribution_df = dashboards.event_distribution(Inputs(spark, sf_dir).clean(EVENTS))
    return publish_table(
        Warehouse.temporary(spark), "event_distribution", distribution_df
    )


EVENT_DISTRIBUTION_SQL = f"""
SELECT event_type, count(*) AS events, count(DISTINCT order_id) AS orders,
       count(DISTINCT employee_id) AS employees, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({SILVER_EVENTS_SQL}) GROUP BY event_type
"""


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish customers, buyers, orders and revenue by current customer segment."""
    inputs = Inputs(spark, sf_dir)
    segments_df = dashboards.customer_segments(
        inputs.all_versions(CUSTOMER_HISTORY), inputs.clean(ORDERS)
    )
    return publish_table(Warehouse.temporary(spark), "customer_segments", segments_df)


CUSTOMER_SEGMENTS_SQL = f"""
SELECT nullif(segment, '') AS segment, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS buyers,
       count(order_id) AS orders, {REVENUE_SQL} AS revenue
FROM ({CUSTOMER_VERSIONS_SQL}) LEFT JOIN ({SILVER_ORDERS_SQL}) USING (customer_id)
WHERE is_active GROUP BY 1
"""


def inventory_insights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish stock, reservations, utilisation and counts of records below reorder level, by warehouse and category."""
    insights_df = stock.inventory_insights(Inputs(spark, sf_dir).clean(INVENTORY))
    return publish_table(Warehouse.temporary(spark), "inventory_insights", insights_df)


INVENTORY_INSIGHTS_SQL = f"""
SELECT warehouse_id, category, count(*) AS stock_rows, count(DISTINCT sku_id) AS skus,
       sum(on_hand_qty)::BIGINT AS on_hand, sum(reserved_qty)::BIGINT AS reserved,
       100 * reserved / nullif(on_hand, 0) AS utilisation_pct,
       count(*) FILTER (on_hand_qty < reorder_level) AS below_reorder, min(last_restock_date) AS oldest_restock
FROM ({SILVER_INVENTORY_SQL}) GROUP BY warehouse_id, category
"""


def throughput_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish daily event counts with the peak hour and a seven-day moving average."""
    trend_df = dashboards.throughput_trend(Inputs(spark, sf_dir).clean(EVENTS))
    return publish_table(Warehouse.temporary(spark), "throughput_trend", trend_df)


THROUGHPUT_TREND_SQL = f"""
SELECT *, sum(events) OVER (ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING) / 7 AS avg_7d
FROM (
    SELECT hour::DATE AS event_date, sum(events_per_hour)::BIGINT AS events,
           first(hour(hour) ORDER BY events_per_hour DESC, hour)::INTEGER AS peak_hour,
           max(events_per_hour) AS peak_events
    FROM ({KPI_THROUGHPUT_SQL}) GROUP BY 1
)
"""


def order_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the number of orders that reach each fulfilment stage."""
    funnel_df = dashboards.order_funnel(Inputs(spark, sf_dir).lifecycle())
    return publish_table(Warehouse.temporary(spark), "order_funnel", funnel_df)


ORDER_FUNNEL_SQL = f"""
WITH marks AS (
    SELECT unnest(range(5)) AS step_no,
           [true, pick_time IS NOT NULL, pack_time IS NOT NULL, qc_time IS NOT NULL, ship_time IS NOT NULL] AS seen
    FROM ({ORDER_LIFECYCLE_SQL})
)
SELECT step_no, stage, count(*) FILTER (seen[step_no + 1]) AS reached,
       count(*) FILTER (list_bool_and(seen[:step_no + 1])) AS reached_all,
       100 * reached / nullif(count(seen), 0) AS reached_pct
FROM (VALUES (0, 'ordered'), (1, 'pick'), (2, 'pack'), (3, 'qc'), (4, 'ship')) steps(step_no, stage)
LEFT JOIN marks USING (step_no)
GROUP BY step_no, stage
"""


def anomaly_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish anomalies enriched with order or employee attributes for investigation."""
    inputs = Inputs(spark, sf_dir)
    warehouse = inputs.built(ORDERS, EVENTS, INVENTORY)
    load_dimensions(warehouse, inputs.valid, RUN_TIME.date(), [EMPLOYEE_HISTORY])
    rebuild_anomalies(warehouse, RUN_TIME)
    return publish_dashboard(warehouse, "anomaly_detail")


ANOMALY_DETAIL_SQL = f"""
WITH flagged AS (
    SELECT issue_type, id, description, count(*) AS findings,
           if(issue_type = 'PRODUCTIVITY', 'employee', 'order') AS subject
    FROM ({ANOMALIES_REBUILD_SQL}) GROUP BY issue_type, id, description
),
facts AS (
    SELECT 'order' AS subject, order_id::VARCHAR AS id, customer_id, order_date, order_value
    FROM ({SILVER_ORDERS_SQL})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_value DESC, order_date, customer_id) = 1
    UNION ALL BY NAME
    SELECT 'employee' AS subject, employee_id::VARCHAR AS id, role, hub_id FROM ({INITIAL_EMPLOYEE_VERSIONS_SQL})
)
SELECT * FROM flagged LEFT JOIN facts USING (subject, id)
"""
