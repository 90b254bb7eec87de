"""Test report queries against hand-calculated results on a small dataset."""

from decimal import Decimal

import pytest

from packhouse.entities import CUSTOMERS, EMPLOYEES, EVENTS, INVENTORY, ORDERS
from packhouse.queries import customers, dashboards, dimensions, fulfilment, operations
from packhouse.session import map_concurrently
from tests.support import (
    Source,
    at,
    customer,
    day,
    employee,
    event,
    load,
    order,
    stock,
    values,
)

# (order_id, employee_id, stage, time, remarks). Order 1 is on time, order 2 is late, and order 3 never ships.
SCANS = [
    (1, 1, "pick", "03-01 08:00", None),
    (1, 3, "pack", "03-01 09:00", None),
    (1, 3, "qc", "03-01 09:30", "ok"),
    (1, 3, "ship", "03-01 12:00", None),
    (2, 1, "pick", "03-01 09:00", None),
    (2, 3, "pack", "03-05 09:00", None),
    (2, 3, "qc", "03-05 10:00", "FAIL"),
    (2, 2, "pick", "03-05 11:00", None),
    (2, 3, "qc", "03-05 11:30", None),
    (2, 3, "ship", "03-05 12:00", None),
]

# Maps each query to (row filter, columns to compare, expected rows).
EXPECTED = {
    dashboards.event_distribution: (
        "true",
        "event_type events orders employees share_pct",
        [
            ("pack", 2, 2, 1, 20.0),
            ("pick", 3, 2, 2, 30.0),
            ("qc", 3, 2, 1, 30.0),
            ("ship", 2, 2, 1, 20.0),
        ],
    ),
    dashboards.customer_segments: (
        "true",
        "segment customers buyers orders revenue",
        [("consumer", 2, 1, 1, 40), ("premium", 1, 1, 2, 30)],
    ),
    dashboards.throughput_trend: (
        "true",
        "event_date events peak_hour peak_events avg_7d",
        [(day("03-01"), 5, 9, 3, 5 / 7), (day("03-05"), 5, 11, 2, 10 / 7)],
    ),
    operations.picker_error_rates: (
        "true",
        "employee_id checks orders failed_checks fail_pct",
        [(1, 2, 2, 1, 50.0), (2, 1, 1, 0, 0.0)],
    ),
    operations.productivity_leaders: (
        "true",
        "role place employee_id productivity_index role_employees role_mean_index",
        [
            ("packer", 1, 3, 0.88, 1, 0.88),
            ("picker", 1, 1, 0.25, 2, 0.19),
            ("picker", 2, 2, 0.13, 2, 0.19),
        ],
    ),
    operations.reorder_list: (
        "true",
        "warehouse_id shortfall spare_elsewhere best_source",
        [("WH-1", 4, 15, "WH-2")],
    ),
    fulfilment.overdue_orders: (
        "true",
        "order_id days_overdue last_stage",
        [(3, 119, None)],
    ),
    fulfilment.daily_backlog: (
        "backlog_date BETWEEN '2024-02-29' AND '2024-03-05'",
        "backlog_date opened closed open_orders overdue_orders",
        [
            (day("02-29"), 0, 0, 0, 0),
            (day("03-01"), 3, 1, 2, 0),
            (day("03-02"), 0, 0, 2, 0),
            (day("03-03"), 0, 0, 2, 0),
            (day("03-04"), 0, 0, 2, 2),
            (day("03-05"), 0, 1, 1, 1),
        ],
    ),
    fulfilment.sla_breakdown: (
        "rolled_up IN (3, 7)",
        "order_month order_channel on_time late unshipped sla_pct",
        [(None, None, 1, 1, 1, 100 / 3), (day("03-01"), None, 1, 1, 1, 100 / 3)],
    ),
    fulfilment.late_shipment_bottlenecks: (
        "true",
        "leg late_orders hours_lost",
        [("pick_to_pack", 1, 95.0)],
    ),
    dimensions.segment_migration: (
        "true",
        "from_segment to_segment moves first_move",
        [("consumer", "premium", 1, day("07-06"))],
    ),
    dimensions.dim_customers_drift: (
        "true",
        "customer_id effective_date stale_columns",
        [(3, day("07-01"), ["phone"])],
    ),
    customers.governed_revenue: (
        "true",
        "city customers orders revenue distinct_emails",
        [("Northtown", 2, 2, 30, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    source = Source(tmp_path_factory.mktemp("by_hand"))
    source.add_raw(CUSTOMERS, [customer(1), customer(2, state="ZN"), customer(3)])
    source.add_changes(
        CUSTOMERS,
        load("07-06 02:00", customer(1, segment="premium"), customer(3, phone="555-0")),
    )
    source.add_raw(EMPLOYEES, [employee(1), employee(2), employee(3, role="packer")])
    stock_levels = {"WH-1": (6, 0), "WH-2": (20, 5), "WH-3": (20, 15)}
    for warehouse_id, (on_hand, reserved) in stock_levels.items():
        source.add_raw(
            INVENTORY,
            [
                stock(
                    1,
                    warehouse_id=warehouse_id,
                    on_hand_qty=on_hand,
                    reserved_qty=reserved,
                )
            ],
        )
    orders = [
        order(1),
        order(2, order_value=Decimal(20)),
        order(3, customer_id=2, order_value=Decimal(40)),
    ]
    source.add_raw(ORDERS, orders)
    source.add_raw(
        EVENTS,
        [
            event(
                event_id,
                stage,
                at(time),
                order_id=order_id,
                employee_id=employee_id,
                remarks=remarks,
            )
            for event_id, (order_id, employee_id, stage, time, remarks) in enumerate(
                SCANS
            )
        ],
    )

    def run_query(query) -> list:
        predicate, columns, _ = EXPECTED[query]
        return values(
            query(spark.newSession(), source.folder).filter(predicate), *columns.split()
        )

    return map_concurrently(spark, run_query, EXPECTED)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_results(results, query):
    assert results[query] == EXPECTED[query][2]
