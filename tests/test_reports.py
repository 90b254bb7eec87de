"""Test reports on fact tables that may have null IDs, dates and timestamps, as can happen after a merge."""

import pytest
from pyspark.sql import functions as F

from packhouse.entities import CUSTOMERS, EMPLOYEES, EVENTS, INVENTORY, ORDERS
from packhouse.operators import history, integrity, merge, quality
from packhouse.operators.history import CUSTOMER_HISTORY, DIMENSIONS, EMPLOYEE_HISTORY
from packhouse.plans import gold
from packhouse.plans.reports import reports, run_report
from packhouse.plans.silver import build_silver
from packhouse.queries.inputs import RUN_TIME, Inputs
from packhouse.session import map_concurrently
from tests.support import customer, day, employee, event, create_df, order, values


@pytest.mark.thorough
def test_every_report_runs_on_edge_case_gold_tables(spark, warehouse, odd_dir):
    inputs = Inputs(spark, odd_dir)
    build_silver(warehouse, inputs.raw, [INVENTORY])
    for entity in gold.SNAPSHOTS:
        valid_df = quality.filter_valid_rows(
            inputs.records(entity), merge.change_rules(entity), inputs.records
        )
        gold.snapshot_table(warehouse, entity).replace(valid_df)
    for dimension in DIMENSIONS:
        inputs.store_all_versions(warehouse, dimension)

    map_concurrently(
        spark, lambda name: run_report(warehouse, name, RUN_TIME), reports(RUN_TIME)
    )

    assert {table.name for table in warehouse.tables("reports")} == {
        f"reports/{name}" for name in reports(RUN_TIME)
    }


def test_audit_detects_corrupt_scd2_history_and_orphaned_facts(spark):
    def build_initial_dimension(dimension, *rows):
        versions_df = history.first_versions(
            dimension, create_df(spark, dimension.entity, rows), day("07-01")
        )
        return history.with_surrogate_keys(dimension, versions_df)

    customers_df = build_initial_dimension(CUSTOMER_HISTORY, customer(1), customer(2))
    duplicate_active_df = customers_df.filter("customer_id = 1").withColumn(
        "version_no", F.lit(2)
    )
    employees_df = build_initial_dimension(EMPLOYEE_HISTORY, employee(1)).withColumn(
        "end_date", F.lit(day("06-30"))
    )
    orders_df = create_df(spark, ORDERS, [order(1), order(2, customer_id=3)])
    events_df = create_df(
        spark, EVENTS, [event(1), event(2, order_id=9), event(2, order_id=9)]
    )

    audit_df = integrity.audit(
        orders_df, events_df, customers_df.union(duplicate_active_df), employees_df
    )

    assert values(
        audit_df.filter("failed_rows > 0"), "entity", "rule_name", "failed_rows"
    ) == [
        (CUSTOMERS.name, "no_gap", 1),
        (CUSTOMERS.name, "only_last_active", 1),
        (CUSTOMERS.name, "surrogate_key", 2),
        (EMPLOYEES.name, "dates", 1),
        (EMPLOYEES.name, "no_gap", 1),
        (EVENTS.name, "order", 2),
        (ORDERS.name, "customer", 1),
    ]
