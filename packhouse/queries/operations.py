"""Hub operations reports: workforce performance and inventory replenishment."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import EVENTS, INVENTORY
from packhouse.operators import kpis, stock, workforce
from packhouse.operators.history import EMPLOYEE_HISTORY
from packhouse.plans.silver import read_silver
from packhouse.queries.anomalies import FAILED_CHECK_SQL
from packhouse.queries.changes import INVENTORY_MERGE_SQL
from packhouse.queries.dimensions import INITIAL_EMPLOYEE_VERSIONS_SQL
from packhouse.queries.inputs import Inputs
from packhouse.queries.kpis import KPI_PRODUCTIVITY_SQL
from packhouse.queries.silver import SILVER_EVENTS_SQL


def hub_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly event volume, headcount, shipments and QC failures per hub."""
    inputs = Inputs(spark, sf_dir)
    return workforce.hub_scorecard(
        inputs.clean(EVENTS), inputs.first_versions(EMPLOYEE_HISTORY)
    )


HUB_SCORECARD_SQL = f"""
SELECT hub_id, date_trunc('week', event_time)::DATE AS week_start, count(*) AS events,
       count(DISTINCT employee_id) AS employees,
       count(DISTINCT order_id) FILTER (event_type = 'ship') AS shipped_orders,
       count(*) FILTER (event_type = 'qc') AS checks, count(*) FILTER ({FAILED_CHECK_SQL}) AS failed_checks,
       100 * failed_checks / nullif(checks, 0) AS fail_pct
FROM ({SILVER_EVENTS_SQL}) LEFT JOIN ({INITIAL_EMPLOYEE_VERSIONS_SQL}) USING (employee_id)
GROUP BY hub_id, week_start
"""


def picker_error_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the QC failure rate per picker, attributing each check to the order's latest picker as of that check."""
    return workforce.picker_error_rates(Inputs(spark, sf_dir).clean(EVENTS))


PICKER_ERROR_RATES_SQL = f"""
WITH scans AS ({SILVER_EVENTS_SQL}),
picks AS (SELECT order_id, event_time, max(employee_id) AS picker FROM scans WHERE event_type = 'pick' GROUP BY ALL)
SELECT picker AS employee_id, count(*) AS checks, count(DISTINCT order_id) AS orders,
       count(*) FILTER ({FAILED_CHECK_SQL}) AS failed_checks, 100 * failed_checks / checks AS fail_pct
FROM scans ASOF JOIN picks USING (order_id, event_time)
WHERE event_type = 'qc' GROUP BY picker
"""


def productivity_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most productive employees in each role, along with the role's average."""
    inputs = Inputs(spark, sf_dir)
    productivity_df = kpis.productivity(
        inputs.clean(EVENTS), inputs.all_versions(EMPLOYEE_HISTORY)
    )
    return workforce.productivity_leaders(productivity_df)


PRODUCTIVITY_LEADERS_SQL = f"""
SELECT role, (row_number() OVER (PARTITION BY role ORDER BY productivity_index DESC, employee_id))::INTEGER AS place,
       employee_id, total_events, productivity_index, count(*) OVER (PARTITION BY role) AS role_employees,
       avg(productivity_index) OVER (PARTITION BY role) AS role_mean_index
FROM ({KPI_PRODUCTIVITY_SQL}) WHERE productivity_index IS NOT NULL
QUALIFY place <= 10
"""


def reorder_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List SKUs below their reorder level per warehouse after merging all changes, with surplus stock elsewhere."""
    return stock.reorder_list(
        read_silver(Inputs(spark, sf_dir).merged(INVENTORY), INVENTORY)
    )


REORDER_LIST_SQL = f"""
WITH shelves AS (
    SELECT sku_id, warehouse_id, max(on_hand_qty) AS on_hand, max(reorder_level) AS reorder_level,
           greatest(on_hand::BIGINT - greatest(max(reserved_qty), max(reorder_level)), 0) AS spare
    FROM ({INVENTORY_MERGE_SQL})
    WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL AND reorder_level IS NOT NULL
    GROUP BY sku_id, warehouse_id
)
SELECT own.sku_id, own.warehouse_id, own.on_hand, own.reorder_level,
       own.reorder_level::BIGINT - own.on_hand AS shortfall, coalesce(sum(other.spare), 0)::BIGINT AS spare_elsewhere,
       first(other.warehouse_id ORDER BY other.spare DESC, other.warehouse_id) FILTER (other.spare > 0) AS best_source
FROM shelves own LEFT JOIN shelves other ON other.sku_id = own.sku_id AND other.warehouse_id <> own.warehouse_id
WHERE own.on_hand < own.reorder_level
GROUP BY ALL
"""
