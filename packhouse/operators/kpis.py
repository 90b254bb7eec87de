"""Key performance indicators (KPIs). Ratios with a zero denominator return null instead of raising an error.

KPIs that are also exposed as views are defined as SQL templates with a placeholder for each table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.arithmetic import (
    sum_money,
    rounded_percent_sql,
    rounded_ratio_sql,
)
from packhouse.functions.clock import truncate_to_hour_sql, hour_boundaries_sql
from packhouse.operators.lifecycle import SHIPPED_LATE_SQL, lifecycle_sql

SLA_SCORE_SQL = f"""
SELECT {rounded_percent_sql(f"count_if(NOT {SHIPPED_LATE_SQL})", "count(*)")} AS sla_score FROM ({lifecycle_sql("ship")})
"""

HOURLY_THROUGHPUT_SQL = f"""
SELECT {truncate_to_hour_sql("event_time")} AS hour, count(*) AS events_per_hour FROM {{events}} GROUP BY 1
"""

PRODUCTIVITY = f"""
SELECT employee_id, role, total_events, shift_hours,
       {rounded_ratio_sql("total_events", "shift_hours")} AS productivity_index
FROM (SELECT employee_id, count(*) AS total_events FROM {{events}} GROUP BY employee_id)
JOIN (
    SELECT employee_id, role, {hour_boundaries_sql("shift_start", "shift_end")} AS shift_hours
    FROM {{employees}} WHERE is_active
) USING (employee_id)
"""

# Percentage of inventory records whose stock covers reservations, for clean data (always 100) and all raw data to date.
INVENTORY_SCORES_SQL = f"""
SELECT {rounded_percent_sql("count_if(on_hand_qty >= reserved_qty)", "count(*)")} AS inventory_score,
       (SELECT max_by(raw_inventory_score, records) FROM {{raw_scores}}) AS raw_inventory_score
FROM {{inventory}}
"""

ANOMALY_RATES_SQL = f"""
SELECT {rounded_percent_sql("ids", "orders")} AS anomaly_rate, {rounded_percent_sql("typed_ids", "orders")} AS by_type_rate
FROM (
    SELECT count(DISTINCT id) AS ids, count(DISTINCT issue_type, id) AS typed_ids,
           (SELECT count(*) FROM {{orders}}) AS orders
    FROM {{findings}}
)
"""


def sla_score(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the percentage of lifecycle rows shipped on time. Unshipped orders count as misses."""
    return orders.sparkSession.sql(SLA_SCORE_SQL, orders=orders, events=events)


def hourly_throughput(events: DataFrame) -> DataFrame:
    """Count events per clock hour, omitting hours with no events."""
    return events.sparkSession.sql(HOURLY_THROUGHPUT_SQL, events=events)


def productivity(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute each employee's events per shift hour, using the shift from their active version."""
    return events.sparkSession.sql(PRODUCTIVITY, events=events, employees=employees)


def inventory_utilisation(inventory: DataFrame) -> DataFrame:
    """Compute reserved units as a percentage of units on hand."""
    return inventory.selectExpr(
        f"{rounded_percent_sql('sum(reserved_qty)', 'sum(on_hand_qty)')} AS inventory_utilisation"
    )


def anomaly_rates(findings: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the number of distinct flagged ids per 100 orders.

    ``anomaly_rate`` treats order 5 and employee 5 as the same id; ``by_type_rate`` counts an id once per issue type.
    """
    return orders.sparkSession.sql(ANOMALY_RATES_SQL, findings=findings, orders=orders)


def headline_figures(
    orders: DataFrame, events: DataFrame, inventory: DataFrame, findings: DataFrame
) -> DataFrame:
    """Return one row with order count, revenue, SLA score, inventory utilisation and anomaly rate."""
    sales = orders.agg(
        F.count("*").alias("total_orders"), sum_money("order_value").alias("revenue")
    )
    return sales.withColumns(
        {
            "sla_score": sla_score(orders, events).scalar(),
            "inventory_utilisation": inventory_utilisation(inventory).scalar(),
            "anomaly_rate": anomaly_rates(findings, orders)
            .select("anomaly_rate")
            .scalar(),
        }
    )
