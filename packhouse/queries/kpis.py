"""KPI queries, each registered as a named view over newly published gold tables."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import EVENTS, INVENTORY, ORDERS
from packhouse.functions.clock import moment
from packhouse.operators.history import EMPLOYEE_HISTORY
from packhouse.plans.gold import rebuild_anomalies
from packhouse.plans.raw_stock import add_scores
from packhouse.plans.views import register_and_compute_view
from packhouse.queries.anomalies import ANOMALIES_REBUILD_SQL
from packhouse.queries.dimensions import EMPLOYEE_VERSIONS_SQL
from packhouse.queries.fulfilment import ORDER_LIFECYCLE_SQL
from packhouse.queries.inputs import RUN_TIME, Inputs
from packhouse.queries.silver import (
    SILVER_EVENTS_SQL,
    SILVER_INVENTORY_SQL,
    SILVER_ORDERS_SQL,
)


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for the exact ratio of two integers, rounded half away from zero to two decimal places."""
    thousandths = f"(({numerator})::HUGEINT * 1000 // nullif({denominator}, 0))"
    return f"(round({thousandths}::DECIMAL(30, 0) * 0.001, 2)::DOUBLE)"


def kpi_sla(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentage of orders shipped by their promised date."""
    return register_and_compute_view(
        Inputs(spark, sf_dir).built(ORDERS, EVENTS), "kpi_sla"
    )


KPI_SLA_SQL = f"""
SELECT {rounded_ratio_sql("100 * count(*) FILTER (ship_time <= promised_ship_date)", "count(*)")} AS sla_score
FROM ({ORDER_LIFECYCLE_SQL})
"""


def kpi_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly event counts in chronological order."""
    return register_and_compute_view(
        Inputs(spark, sf_dir).built(EVENTS), "kpi_throughput"
    )


KPI_THROUGHPUT_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour, count(*) AS events_per_hour
FROM ({SILVER_EVENTS_SQL}) GROUP BY ALL
"""


def kpi_productivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each employee's event count divided by their current shift length in hours."""
    inputs = Inputs(spark, sf_dir)
    warehouse = inputs.built(EVENTS)
    inputs.store_all_versions(warehouse, EMPLOYEE_HISTORY)
    return register_and_compute_view(warehouse, "kpi_productivity")


KPI_PRODUCTIVITY_SQL = f"""
SELECT employee_id, role, total_events, date_diff('hour', shift_start, shift_end) AS shift_hours,
       {rounded_ratio_sql("total_events", "shift_hours")} AS productivity_index
FROM (SELECT employee_id, count(*) AS total_events FROM ({SILVER_EVENTS_SQL}) GROUP BY ALL)
JOIN ({EMPLOYEE_VERSIONS_SQL}) USING (employee_id)
WHERE is_active
"""


def kpi_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentages of clean and raw inventory records whose on-hand quantity covers their reservations."""
    inputs = Inputs(spark, sf_dir)
    warehouse = inputs.built(INVENTORY)
    add_scores(
        warehouse,
        inputs.raw(INVENTORY).distinct().withColumn("loaded_at", moment(RUN_TIME)),
    )
    return register_and_compute_view(warehouse, "kpi_inventory")


_STOCK_COVERAGE_SQL = rounded_ratio_sql(
    "100 * count(*) FILTER (reserved_qty <= on_hand_qty)", "count(*)"
)

KPI_INVENTORY_SQL = f"""
SELECT (SELECT {_STOCK_COVERAGE_SQL} FROM ({SILVER_INVENTORY_SQL})) AS inventory_score,
       (SELECT {_STOCK_COVERAGE_SQL} FROM (SELECT DISTINCT * FROM inventory_raw)) AS raw_inventory_score
"""


def kpi_anomaly_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return flagged IDs per 100 orders, deduplicated both across and within issue types."""
    warehouse = Inputs(spark, sf_dir).built(ORDERS, EVENTS, INVENTORY)
    rebuild_anomalies(warehouse, RUN_TIME)
    return register_and_compute_view(warehouse, "kpi_anomaly_rate")


_ORDER_COUNT_SQL = f"(SELECT count(*) FROM ({SILVER_ORDERS_SQL}))"

KPI_ANOMALY_RATE_SQL = f"""
SELECT {rounded_ratio_sql("100 * count(DISTINCT id)", _ORDER_COUNT_SQL)} AS anomaly_rate,
       {rounded_ratio_sql("100 * count(DISTINCT (issue_type, id))", _ORDER_COUNT_SQL)} AS by_type_rate
FROM ({ANOMALIES_REBUILD_SQL})
"""
