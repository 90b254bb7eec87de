"""Silver layer queries: validate and deduplicate the full load, and report on the dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import CUSTOMERS, EMPLOYEES, ENTITIES, EVENTS, INVENTORY, ORDERS
from packhouse.plans import profiles
from packhouse.plans.silver import read_silver, rejects_table, silver_report
from packhouse.queries.inputs import Inputs

STAGES_SQL = "('pick', 'pack', 'qc', 'ship')"

# Data quality rules per entity, mapping each rule name to its SQL predicate.
_RULES_SQL = {
    "customers": {"customer_id": "customer_id IS NOT NULL"},
    "employees": {
        "employee_id": "employee_id IS NOT NULL",
        "shift": "shift_start <= shift_end",
    },
    "inventory": {"reserved": "reserved_qty <= on_hand_qty"},
    "orders": {
        "order_id": "order_id IS NOT NULL",
        "customer": "customer_id IN (SELECT customer_id FROM customers_raw)",
        "order_value": "order_value >= 0",
        "item_count": "item_count >= 1",
        "dates": "order_date <= promised_ship_date",
    },
    "events": {
        "order": "order_id IN (SELECT order_id FROM orders_raw)",
        "employee": "employee_id IN (SELECT employee_id FROM employees_raw)",
        "event_type": f"event_type IN {STAGES_SQL}",
        "event_time": "event_time IS NOT NULL",
    },
}


def _clean_sql(entity: str) -> str:
    return f"SELECT DISTINCT * FROM {entity}_raw WHERE {' AND '.join(_RULES_SQL[entity].values())}"


def names_where_sql(predicates: dict[str, str]) -> str:
    cases = (
        f"CASE WHEN {predicate} THEN ['{name}'] ELSE []::VARCHAR[] END"
        for name, predicate in predicates.items()
    )
    return f"({' || '.join(cases)})"


def _checked_sql(entity: str) -> str:
    failure_predicates = {
        name: f"({predicate}) IS NOT TRUE"
        for name, predicate in _RULES_SQL[entity].items()
    }
    return f"SELECT *, {names_where_sql(failure_predicates)} AS failed_rules FROM (SELECT DISTINCT * FROM {entity}_raw)"


def _rejects_sql(entity: str) -> str:
    return f"SELECT * FROM ({_checked_sql(entity)}) WHERE len(failed_rules) > 0"


def silver_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distinct customer records with a non-null ID."""
    return read_silver(Inputs(spark, sf_dir).built(CUSTOMERS), CUSTOMERS)


SILVER_CUSTOMERS_SQL = _clean_sql("customers")


def silver_employees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distinct employee records with a non-null ID and ``shift_start <= shift_end``."""
    return read_silver(Inputs(spark, sf_dir).built(EMPLOYEES), EMPLOYEES)


SILVER_EMPLOYEES_SQL = _clean_sql("employees")


def silver_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distinct inventory records with ``reserved_qty <= on_hand_qty``."""
    return read_silver(Inputs(spark, sf_dir).built(INVENTORY), INVENTORY)


SILVER_INVENTORY_SQL = _clean_sql("inventory")


def silver_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distinct orders with a non-null ID, a known customer and a valid value, item count and dates."""
    return read_silver(Inputs(spark, sf_dir).built(ORDERS), ORDERS)


SILVER_ORDERS_SQL = _clean_sql("orders")


def silver_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distinct events with a non-null timestamp, a valid stage and a known employee and order."""
    return read_silver(Inputs(spark, sf_dir).built(EVENTS), EVENTS)


SILVER_EVENTS_SQL = _clean_sql("events")


def silver_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all five silver tables and reconcile raw row counts with duplicate, rejected and clean counts."""
    inputs = Inputs(spark, sf_dir)
    return silver_report(inputs.built(*ENTITIES), inputs.raw)


SILVER_BUILD_SQL = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity,
           (SELECT count(*) FROM {entity}_raw) AS raw_rows,
           (SELECT count(*) FROM {entity}_raw) - count(*) AS duplicate_rows,
           count(*) FILTER (len(failed_rules) > 0) AS rejected_rows,
           count(*) FILTER (len(failed_rules) = 0) AS clean_rows
    FROM ({_checked_sql(entity)})
    """ for entity in _RULES_SQL)


def rejects_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected orders, each with all of its failed rules."""
    return rejects_table(Inputs(spark, sf_dir).built(ORDERS), ORDERS).read()


REJECTS_ORDERS_SQL = _rejects_sql("orders")


def rejects_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected events, including orphans, each with all of its failed rules."""
    return rejects_table(Inputs(spark, sf_dir).built(EVENTS), EVENTS).read()


REJECTS_EVENTS_SQL = _rejects_sql("events")


def quality_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct rows that fail each data quality rule, and those that fail only that rule."""
    return profiles.broken_rules(Inputs(spark, sf_dir).raw)


QUALITY_RULE_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, '{rule}' AS rule_name, count(*) AS checked_rows,
           count(*) FILTER (list_contains(failed_rules, '{rule}')) AS failed_rows,
           count(*) FILTER (failed_rules = ['{rule}']) AS sole_failures
    FROM ({_checked_sql(entity)})
    """ for entity, rules in _RULES_SQL.items() for rule in rules)
