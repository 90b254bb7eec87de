"""Test validation and deduplication of a full load into the silver layer."""

from decimal import Decimal

from packhouse.entities import CUSTOMERS, EMPLOYEES, ENTITIES, EVENTS, ORDERS
from packhouse.operators import quality
from packhouse.plans.silver import build_silver, read_silver, rejects_table
from packhouse.sources.extract import Extract
from tests.support import (
    assert_same_rows,
    customer,
    day,
    employee,
    event,
    order,
    values,
)


def test_rejected_order_lists_all_failed_rules(spark, source):
    source.add_raw(
        CUSTOMERS, [customer(1), customer(1, city="Southtown"), customer(None)]
    )
    source.add_raw(
        ORDERS,
        [
            dict.fromkeys(ORDERS.columns),
            order(1, order_value=Decimal(0), promised_ship_date=day("03-01")),
            order(2, customer_id=2),
            order(3, order_value=Decimal("-0.01"), item_count=0),
            order(4, promised_ship_date=day("02-29")),
        ],
    )
    checked_df = quality.check(ORDERS, Extract(spark, source.folder).raw)
    assert values(checked_df, "order_id", "failed_rules") == [
        (None, ["order_id", "customer", "order_value", "item_count", "dates"]),
        (1, []),
        (2, ["customer"]),
        (3, ["order_value", "item_count"]),
        (4, ["dates"]),
    ]


def test_foreign_key_check_passes_when_parent_row_is_rejected(spark, source):
    source.add_raw(
        ORDERS, [order(1, item_count=0), order(1, item_count=-1), order(None)]
    )
    source.add_raw(EMPLOYEES, [employee(1, shift_end=None)])
    source.add_raw(
        EVENTS,
        [
            event(None),
            event(1),
            event(2, order_id=None),
            event(3, "PICK"),
            event(4, employee_id=2),
        ],
    )
    assert values(
        quality.clean(EVENTS, Extract(spark, source.folder).raw), "event_id"
    ) == [None, 1]


def test_silver_rebuild_is_idempotent_with_duplicated_input(
    spark, warehouse, source, odd_dir
):
    read_original = Extract(spark, odd_dir).raw
    for _ in range(2):
        source.copy_full_load(odd_dir)
        build_silver(warehouse, Extract(spark, source.folder).raw)
    for entity in ENTITIES:
        valid_df = read_silver(warehouse, entity)
        rejected_df = rejects_table(warehouse, entity).read()
        assert_same_rows(valid_df, quality.clean(entity, read_original))
        assert_same_rows(
            valid_df.union(rejected_df.drop("failed_rules")),
            read_original(entity).distinct(),
        )
