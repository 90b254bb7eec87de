"""Queries that merge the change feeds into silver."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    EVENTS,
    INVENTORY,
    ORDERS,
    Entity,
)
from packhouse.operators import merge
from packhouse.plans import gold
from packhouse.plans.merges import (
    MergeOptions,
    read_orphan_events,
    merge_report,
    rejection_report,
)
from packhouse.plans.silver import read_silver
from packhouse.queries.inputs import Inputs
from packhouse.queries.silver import (
    SILVER_CUSTOMERS_SQL,
    SILVER_EMPLOYEES_SQL,
    SILVER_EVENTS_SQL,
    SILVER_INVENTORY_SQL,
    SILVER_ORDERS_SQL,
    STAGES_SQL,
)

# Consumer offset for ``pending_changes``: all loads up to this time have been consumed.
CONSUMER_POSITION = datetime(2024, 7, 15)


def _upsert_rows_sql(entity: Entity, target_sql: str, changes_sql: str) -> str:
    """Build SQL that upserts the latest change per key into ``target_sql``, replacing all rows for that key."""
    return f"""
    WITH newest AS (
        SELECT * EXCLUDE (change_id, loaded_at) FROM ({changes_sql})
        QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY loaded_at DESC, change_id DESC) = 1
    )
    SELECT * FROM ({target_sql}) ANTI JOIN newest USING ({entity.key})
    UNION ALL SELECT * FROM newest
    """


def _upsert_columns_sql(
    entity: Entity, target_sql: str, changes_sql: str, columns: tuple[str, ...]
) -> str:
    """Build SQL that inserts each new key's first change, then updates ``columns`` from each key's latest change."""
    key = entity.key
    updates_sql = ", ".join(
        f"if(newest.{key} IS NULL, grown.{name}, newest.{name}) AS {name}"
        for name in columns
    )
    return f"""
    WITH stored AS ({target_sql}),
    turns AS (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY loaded_at, change_id) AS turn,
               count(*) OVER (PARTITION BY {key}) AS last_turn
        FROM ({changes_sql})
    ),
    grown AS (
        SELECT * FROM stored
        UNION ALL
        SELECT {", ".join(entity.columns)} FROM turns ANTI JOIN stored USING ({key}) WHERE turn = 1 OR {key} IS NULL
    )
    SELECT grown.* REPLACE ({updates_sql})
    FROM grown LEFT JOIN (SELECT * FROM turns WHERE turn = last_turn) newest ON grown.{key} = newest.{key}
    """


def _first_seen_sql(key: str, target_sql: str, changes_sql: str) -> str:
    """Build SQL for each key's first-seen timestamp."""
    return f"""
    SELECT {key}, min(loaded_at) AS since
    FROM (SELECT {key}, TIMESTAMP '0001-01-01' AS loaded_at FROM ({target_sql})
          UNION ALL SELECT {key}, loaded_at FROM ({changes_sql}))
    GROUP BY {key}
    """


def _valid_orders_sql(customer_first_seen_sql: str) -> str:
    return f"""
    SELECT orders_inc.* FROM orders_inc JOIN ({customer_first_seen_sql}) USING (customer_id)
    WHERE since <= loaded_at AND order_value >= 0 AND item_count >= 1
    """


def _valid_events_sql(order_changes_sql: str, employee_first_seen_sql: str) -> str:
    return f"""
    SELECT events_inc.* FROM events_inc
    JOIN ({_first_seen_sql("order_id", SILVER_ORDERS_SQL, order_changes_sql)}) known_order USING (order_id)
    JOIN ({employee_first_seen_sql}) known_employee USING (employee_id)
    WHERE greatest(known_order.since, known_employee.since) <= loaded_at AND event_type IN {STAGES_SQL}
    """


def _merged_orders_sql(changes_sql: str) -> str:
    return _upsert_columns_sql(
        ORDERS, SILVER_ORDERS_SQL, changes_sql, ("customer_id", "order_value", "status")
    )


def _merged_events_sql(changes_sql: str) -> str:
    return _upsert_columns_sql(
        EVENTS, SILVER_EVENTS_SQL, changes_sql, ("event_type", "event_time")
    )


VALID_CUSTOMER_CHANGES_SQL = "SELECT * FROM customers_inc WHERE customer_id IS NOT NULL"
VALID_EMPLOYEE_CHANGES_SQL = "SELECT * FROM employees_inc WHERE employee_id IS NOT NULL AND shift_start <= shift_end"
_VALID_STOCK_CHANGES_SQL = "SELECT * FROM inventory_inc WHERE inventory_id IS NOT NULL AND reserved_qty <= on_hand_qty"

_INITIAL_CUSTOMERS_SQL = (
    "SELECT DISTINCT customer_id, TIMESTAMP '0001-01-01' AS since FROM customers_raw"
)
_INITIAL_EMPLOYEES_SQL = f"SELECT DISTINCT employee_id, TIMESTAMP '0001-01-01' AS since FROM ({SILVER_EMPLOYEES_SQL})"
_ALL_CUSTOMERS_SQL = _first_seen_sql(
    "customer_id", SILVER_CUSTOMERS_SQL, VALID_CUSTOMER_CHANGES_SQL
)
_ALL_EMPLOYEES_SQL = _first_seen_sql(
    "employee_id", SILVER_EMPLOYEES_SQL, VALID_EMPLOYEE_CHANGES_SQL
)

_VALID_ORDERS_SQL = _valid_orders_sql(_INITIAL_CUSTOMERS_SQL)
_VALID_EVENTS_SQL = _valid_events_sql(_VALID_ORDERS_SQL, _INITIAL_EMPLOYEES_SQL)

# Orders and events when the customer and employee change feeds are also merged.
_CURRENT_VALID_ORDERS_SQL = _valid_orders_sql(_ALL_CUSTOMERS_SQL)
CURRENT_ORDERS_SQL = _merged_orders_sql(_CURRENT_VALID_ORDERS_SQL)
CURRENT_EVENTS_SQL = _merged_events_sql(
    _valid_events_sql(_CURRENT_VALID_ORDERS_SQL, _ALL_EMPLOYEES_SQL)
)


def customers_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest change for each customer into silver."""
    return read_silver(Inputs(spark, sf_dir).merged(CUSTOMERS), CUSTOMERS)


CUSTOMERS_MERGE_SQL = _upsert_rows_sql(
    CUSTOMERS, SILVER_CUSTOMERS_SQL, VALID_CUSTOMER_CHANGES_SQL
)


def employees_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each employee's latest change with a valid shift into silver."""
    return read_silver(Inputs(spark, sf_dir).merged(EMPLOYEES), EMPLOYEES)


EMPLOYEES_MERGE_SQL = _upsert_rows_sql(
    EMPLOYEES, SILVER_EMPLOYEES_SQL, VALID_EMPLOYEE_CHANGES_SQL
)


def inventory_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest valid change for each inventory record and republish the gold snapshot."""
    warehouse = Inputs(spark, sf_dir).merged(INVENTORY)
    gold.publish_snapshots(warehouse, [INVENTORY])
    return gold.snapshot_table(warehouse, INVENTORY).read()


INVENTORY_MERGE_SQL = _upsert_rows_sql(
    INVENTORY, SILVER_INVENTORY_SQL, _VALID_STOCK_CHANGES_SQL
)


def orders_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new orders into silver and update the customer, value and status of existing ones."""
    return read_silver(Inputs(spark, sf_dir).merged(ORDERS), ORDERS)


ORDERS_MERGE_SQL = _merged_orders_sql(_VALID_ORDERS_SQL)


def orders_merge_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge as in ``orders_merge``, but apply all full-load validation rules and recognise newly inserted customers."""
    warehouse = Inputs(spark, sf_dir).merged(
        CUSTOMERS, ORDERS, options=MergeOptions(strict=True)
    )
    return read_silver(warehouse, ORDERS)


ORDERS_MERGE_STRICT_SQL = _merged_orders_sql(
    f"{_CURRENT_VALID_ORDERS_SQL} AND order_id IS NOT NULL AND order_date <= promised_ship_date"
)


def events_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each load's events into silver after its orders, updating the type and time of existing events."""
    return read_silver(Inputs(spark, sf_dir).merged(ORDERS, EVENTS), EVENTS)


EVENTS_MERGE_SQL = _merged_events_sql(_VALID_EVENTS_SQL)


def bronze_to_silver_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the order and event feeds and report received, rejected, inserted and updated counts per load."""
    return merge_report(Inputs(spark, sf_dir).merged(ORDERS, EVENTS), [ORDERS, EVENTS])


def _merge_report_sql(entity: Entity, target_sql: str, changes_sql: str) -> str:
    key = entity.key
    return f"""
    SELECT '{entity.name}' AS entity, loaded_at, count(*) AS received, count(*) - count(inserts) AS rejected,
           count(*) FILTER (inserts) AS inserted, count(*) FILTER (NOT inserts) AS updated
    FROM {entity.name}_inc LEFT JOIN (
        SELECT change_id, {key} IS NULL OR (
                   row_number() OVER (PARTITION BY {key} ORDER BY loaded_at, change_id) = 1
                   AND ({key} IN (SELECT {key} FROM ({target_sql}))) IS NOT TRUE
               ) AS inserts
        FROM ({changes_sql})
    ) USING (change_id)
    GROUP BY loaded_at
    """


BRONZE_TO_SILVER_RUN_SQL = f"""
{_merge_report_sql(ORDERS, SILVER_ORDERS_SQL, _VALID_ORDERS_SQL)}
UNION ALL {_merge_report_sql(EVENTS, SILVER_EVENTS_SQL, _VALID_EVENTS_SQL)}
"""


def refused_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all five feeds and report rejected changes per load and validation rule, to help detect bad loads."""
    return rejection_report(Inputs(spark, sf_dir).merged(*ENTITIES))


def _parent_exists_sql(key: str, parents_sql: str) -> str:
    return f"EXISTS (FROM ({parents_sql}) parent WHERE parent.{key} = offered.{key} AND since <= offered.loaded_at)"


_ALL_ORDERS_SQL = _first_seen_sql(
    "order_id", SILVER_ORDERS_SQL, _CURRENT_VALID_ORDERS_SQL
)

REFUSED_CHANGES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity.name}' AS entity, loaded_at, '{rule_name}' AS rule_name, count(*) AS changes,
           count(DISTINCT {entity.key}) AS ids
    FROM {entity.name}_inc offered WHERE ({predicate}) IS NOT TRUE GROUP BY loaded_at
    """
    for entity, rule_name, predicate in (
        (CUSTOMERS, "customer_id", "customer_id IS NOT NULL"),
        (EMPLOYEES, "employee_id", "employee_id IS NOT NULL"),
        (EMPLOYEES, "shift", "shift_start <= shift_end"),
        (INVENTORY, "inventory_id", "inventory_id IS NOT NULL"),
        (INVENTORY, "reserved", "reserved_qty <= on_hand_qty"),
        (ORDERS, "customer", _parent_exists_sql("customer_id", _ALL_CUSTOMERS_SQL)),
        (ORDERS, "order_value", "order_value >= 0"),
        (ORDERS, "item_count", "item_count >= 1"),
        (EVENTS, "order", _parent_exists_sql("order_id", _ALL_ORDERS_SQL)),
        (EVENTS, "employee", _parent_exists_sql("employee_id", _ALL_EMPLOYEES_SQL)),
        (EVENTS, "event_type", f"event_type IN {STAGES_SQL}"),
    )
)


def orphan_events_retry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event changes that arrived before their order or employee, with the time of any successful retry."""
    warehouse = Inputs(spark, sf_dir).merged(
        EMPLOYEES, ORDERS, EVENTS, options=MergeOptions(hold_orphans=True)
    )
    return read_orphan_events(warehouse).select(
        "change_id", "event_id", "loaded_at", "missing", "released_at"
    )


ORPHAN_EVENTS_RETRY_SQL = f"""
WITH timed AS (
    SELECT change_id, event_id, loaded_at,
           coalesce(known_order.since, 'infinity') AS order_since,
           coalesce(known_employee.since, 'infinity') AS employee_since
    FROM events_inc
    LEFT JOIN ({_first_seen_sql("order_id", SILVER_ORDERS_SQL, _VALID_ORDERS_SQL)}) known_order USING (order_id)
    LEFT JOIN ({_ALL_EMPLOYEES_SQL}) known_employee USING (employee_id)
    WHERE order_id IS NOT NULL AND employee_id IS NOT NULL AND event_type IN {STAGES_SQL}
)
SELECT change_id, event_id, loaded_at,
       CASE WHEN employee_since <= loaded_at THEN 'order' WHEN order_since <= loaded_at THEN 'employee'
            ELSE 'both' END AS missing,
       nullif(greatest(order_since, employee_since), 'infinity') AS released_at
FROM timed WHERE greatest(order_since, employee_since) > loaded_at
"""


def pending_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the backlog after ``CONSUMER_POSITION`` in all five feeds, without advancing the offset."""
    inputs = Inputs(spark, sf_dir)
    return merge.pending_changes(
        inputs.raw, inputs.changes, dict.fromkeys(ENTITIES, CONSUMER_POSITION)
    )


PENDING_CHANGES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS entity, loaded_at, count(*) AS changes, count(*) - count({key}) AS null_ids,
           count(DISTINCT {key}) AS distinct_ids, count(DISTINCT {key}) FILTER (since = loaded_at) AS new_ids
    FROM {name}_inc LEFT JOIN ({_first_seen_sql(key, f"FROM {name}_raw", f"FROM {name}_inc")}) USING ({key})
    WHERE loaded_at > TIMESTAMP '{CONSUMER_POSITION}'
    GROUP BY loaded_at
    """ for name, key in ((entity.name, entity.key) for entity in ENTITIES))
