"""Queries that load and analyse the SCD Type 2 customer and employee dimensions."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import CUSTOMERS, EMPLOYEES, EVENTS, ORDERS, Entity
from packhouse.operators import history
from packhouse.operators.history import (
    CUSTOMER_HISTORY,
    DIMENSIONS,
    EMPLOYEE_HISTORY,
    Dimension,
)
from packhouse.operators.joins import union_all
from packhouse.plans.dimensions import load_dimensions, read_dimension, run_history
from packhouse.plans.feeds import ExtractFeed
from packhouse.plans.silver import read_silver
from packhouse.queries.changes import (
    EVENTS_MERGE_SQL,
    ORDERS_MERGE_SQL,
    VALID_CUSTOMER_CHANGES_SQL,
    VALID_EMPLOYEE_CHANGES_SQL,
)
from packhouse.queries.inputs import RUN_TIME, Inputs
from packhouse.queries.silver import (
    SILVER_CUSTOMERS_SQL,
    SILVER_EMPLOYEES_SQL,
    names_where_sql,
)
from packhouse.sources.warehouse import Warehouse


def _build_initial_warehouse(inputs: Inputs, *dimensions: Dimension) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    load_dimensions(warehouse, inputs.valid, RUN_TIME.date(), dimensions)
    return warehouse


def _load_initial_dimension(inputs: Inputs, dimension: Dimension) -> DataFrame:
    return read_dimension(_build_initial_warehouse(inputs, dimension), dimension).drop(
        "version_no", "opened_at"
    )


def _load_dimension_history(inputs: Inputs, dimension: Dimension) -> DataFrame:
    warehouse = _build_initial_warehouse(inputs, dimension)
    run_history(warehouse, ExtractFeed(inputs), [dimension])
    return read_dimension(warehouse, dimension).drop("opened_at")


def _initial_versions_sql(entity: Entity, silver_sql: str) -> str:
    order_by_sql = ", ".join(
        f"{column} DESC NULLS LAST" for column in entity.attributes
    )
    return f"""
    SELECT *, DATE '{RUN_TIME.date()}' AS effective_date, NULL::DATE AS end_date, true AS is_active
    FROM ({silver_sql}) QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY {order_by_sql}) = 1
    """


def _timeline_sql(
    entity: Entity, initial_sql: str, changes_sql: str, tracked_sql: str
) -> str:
    """Build SQL for each key's initial record and latest change per load. ``opens`` flags rows that start a version."""
    return f"""
    SELECT *, {tracked_sql} IS DISTINCT FROM lag({tracked_sql}) OVER in_turn AS opens, row_number() OVER in_turn AS turn
    FROM (
        SELECT * EXCLUDE (end_date, is_active) FROM ({initial_sql})
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_id), loaded_at::DATE AS effective_date FROM ({changes_sql})
        QUALIFY change_id = max(change_id) OVER (PARTITION BY {entity.key}, loaded_at)
    )
    WINDOW in_turn AS (PARTITION BY {entity.key} ORDER BY loaded_at NULLS FIRST)
    """


def _versions_sql(entity: Entity, timeline_sql: str) -> str:
    return f"""
    SELECT {", ".join(entity.columns)}, effective_date, lead(effective_date) OVER in_turn AS end_date,
           lead(turn) OVER in_turn IS NULL AS is_active, (row_number() OVER in_turn)::INTEGER AS version_no
    FROM ({timeline_sql}) WHERE opens
    WINDOW in_turn AS (PARTITION BY {entity.key} ORDER BY turn)
    """


# These queries omit surrogate keys, which can be any unique numbers.
INITIAL_CUSTOMER_VERSIONS_SQL = _initial_versions_sql(CUSTOMERS, SILVER_CUSTOMERS_SQL)
INITIAL_EMPLOYEE_VERSIONS_SQL = _initial_versions_sql(EMPLOYEES, SILVER_EMPLOYEES_SQL)
_CUSTOMER_TIMELINE_SQL = _timeline_sql(
    CUSTOMERS,
    INITIAL_CUSTOMER_VERSIONS_SQL,
    VALID_CUSTOMER_CHANGES_SQL,
    "[concat(city), concat(segment)]",
)
_EMPLOYEE_TIMELINE_SQL = _timeline_sql(
    EMPLOYEES,
    INITIAL_EMPLOYEE_VERSIONS_SQL,
    VALID_EMPLOYEE_CHANGES_SQL,
    "[concat(role)]",
)
CUSTOMER_VERSIONS_SQL = _versions_sql(CUSTOMERS, _CUSTOMER_TIMELINE_SQL)
EMPLOYEE_VERSIONS_SQL = _versions_sql(EMPLOYEES, _EMPLOYEE_TIMELINE_SQL)


def dim_customers_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial customer dimension load: one active version per customer, with a surrogate key."""
    return _load_initial_dimension(Inputs(spark, sf_dir), CUSTOMER_HISTORY)


def dim_employees_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial employee dimension load: one active version per employee, with a surrogate key."""
    return _load_initial_dimension(Inputs(spark, sf_dir), EMPLOYEE_HISTORY)


def dim_customers_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD2 customer dimension. A city or segment change expires the active version and inserts a new one."""
    return _load_dimension_history(Inputs(spark, sf_dir), CUSTOMER_HISTORY)


def dim_employees_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD2 employee dimension. A role change expires the active version and inserts a new one."""
    return _load_dimension_history(Inputs(spark, sf_dir), EMPLOYEE_HISTORY)


def scd2_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both dimensions after each load and report change counts per load."""
    inputs = Inputs(spark, sf_dir)
    warehouse = _build_initial_warehouse(inputs, *DIMENSIONS)
    run_history(warehouse, ExtractFeed(inputs), load_by_load=True)
    return union_all(
        history.load_report(
            dimension,
            read_dimension(warehouse, dimension),
            inputs.changes(dimension.entity),
        )
        for dimension in DIMENSIONS
    )


SCD2_RUN_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, loads.loaded_at,
           count(*) FILTER (seen.loaded_at = loads.loaded_at AND turn = 1) AS new_keys,
           count(*) FILTER (seen.loaded_at = loads.loaded_at AND turn > 1 AND opens) AS changed_keys,
           count(*) FILTER (seen.loaded_at = loads.loaded_at AND NOT opens) AS unchanged_keys,
           count(*) FILTER (turn = 1) AS active_rows,
           count(*) FILTER (opens) AS total_rows
    FROM (SELECT DISTINCT loaded_at FROM {name}_inc) loads
    LEFT JOIN ({timeline_sql}) seen ON coalesce(seen.loaded_at, '-infinity') <= loads.loaded_at
    GROUP BY loads.loaded_at
    """
    for name, timeline_sql in (
        ("customers", _CUSTOMER_TIMELINE_SQL),
        ("employees", _EMPLOYEE_TIMELINE_SQL),
    )
)


def _valid_from_sql(versions_sql: str) -> str:
    return f"""
    SELECT *, if(version_no = 1, DATE '0001-01-01', effective_date) AS valid_from
    FROM ({versions_sql}) WHERE version_no = 1 OR end_date IS DISTINCT FROM effective_date
    """


def orders_customer_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each merged order to its customer's city and segment as of the order date."""
    inputs = Inputs(spark, sf_dir)
    orders_df = read_silver(inputs.merged(ORDERS), ORDERS)
    return history.orders_with_customer_of_the_day(
        orders_df, inputs.all_versions(CUSTOMER_HISTORY)
    )


ORDERS_CUSTOMER_ASOF_SQL = f"""
SELECT order_id, placed.customer_id, order_date, order_value, version_no, city, segment
FROM ({ORDERS_MERGE_SQL}) placed
ASOF LEFT JOIN ({_valid_from_sql(CUSTOMER_VERSIONS_SQL)}) versions
  ON placed.customer_id = versions.customer_id AND coalesce(order_date, DATE '0001-01-01') >= valid_from
"""


def events_role_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily events by stage and by employee role as of the event date."""
    inputs = Inputs(spark, sf_dir)
    events_df = read_silver(inputs.merged(ORDERS, EVENTS), EVENTS)
    return history.work_by_role_of_the_day(
        events_df, inputs.all_versions(EMPLOYEE_HISTORY)
    )


EVENTS_ROLE_ASOF_SQL = f"""
SELECT event_time::DATE AS event_date, role, event_type, count(*) AS events,
       count(DISTINCT scans.employee_id) AS employees
FROM ({EVENTS_MERGE_SQL}) scans
ASOF LEFT JOIN ({_valid_from_sql(EMPLOYEE_VERSIONS_SQL)}) versions
  ON scans.employee_id = versions.employee_id AND event_time::DATE >= valid_from
WHERE event_time IS NOT NULL
GROUP BY ALL
"""


def segment_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count customer transitions between each pair of segments, with the first and last transition dates."""
    return history.segment_moves(Inputs(spark, sf_dir).all_versions(CUSTOMER_HISTORY))


SEGMENT_MIGRATION_SQL = f"""
WITH versions AS ({CUSTOMER_VERSIONS_SQL})
SELECT nullif(earlier.segment, '') AS from_segment, nullif(later.segment, '') AS to_segment, count(*) AS moves,
       count(DISTINCT later.customer_id) AS customers,
       min(later.effective_date) AS first_move, max(later.effective_date) AS last_move
FROM versions earlier
JOIN versions later ON later.customer_id = earlier.customer_id AND later.version_no = earlier.version_no + 1
WHERE concat(earlier.segment) <> concat(later.segment)
GROUP BY ALL
"""


def dim_customers_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers whose active version has a stale name, email, phone, state or registration date."""
    inputs = Inputs(spark, sf_dir)
    return history.detect_drift(
        CUSTOMER_HISTORY,
        inputs.all_versions(CUSTOMER_HISTORY),
        inputs.changes(CUSTOMERS),
    )


_STALE_COLUMNS_SQL = names_where_sql(
    {
        column: f"concat(versions.{column}) <> concat(newest.{column})"
        for column in ("customer_name", "email", "phone", "state", "registration_date")
    }
)

DIM_CUSTOMERS_DRIFT_SQL = f"""
SELECT customer_id, effective_date, loaded_at AS last_loaded_at, {_STALE_COLUMNS_SQL} AS stale_columns
FROM ({CUSTOMER_VERSIONS_SQL}) versions
JOIN (
    SELECT * FROM customers_inc
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, change_id DESC) = 1
) newest USING (customer_id)
WHERE is_active AND len(stale_columns) > 0
"""
