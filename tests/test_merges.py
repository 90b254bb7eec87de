"""Tests for merging changes into silver, including incremental runs and crash recovery."""

from decimal import Decimal

import pytest

from packhouse.entities import CUSTOMERS, EMPLOYEES, ENTITIES, EVENTS, ORDERS
from packhouse.plans.feeds import ExtractFeed
from packhouse.plans.merges import (
    MergeOptions,
    get_last_consumed_load_time,
    read_orphan_events,
    merge_report,
    run_merges,
)
from packhouse.plans.silver import build_silver, change_log, read_silver
from packhouse.sources.extract import Extract
from tests.odd_data import LOAD_TIMES
from tests.one_by_one import merge_all_changes
from tests.support import (
    assert_same_rows,
    at,
    crash_after_writing,
    customer,
    day,
    employee,
    event,
    load,
    order,
    records,
    values,
)


@pytest.fixture
def feed(spark, source) -> ExtractFeed:
    return ExtractFeed(Extract(spark, source.folder, finished=True))


@pytest.mark.parametrize(
    ("hold_orphans", "for_small_loads"), [(False, False), (True, True)]
)
def test_merges_match_row_by_row_reference_after_crash(
    warehouse, source, feed, odd_dir, hold_orphans, for_small_loads
):
    source.copy_full_load(odd_dir)
    build_silver(warehouse, feed.raw, for_small_loads=for_small_loads)
    expected = {entity: records(read_silver(warehouse, entity)) for entity in ENTITIES}
    merge_all_changes(expected, odd_dir, hold_orphans)
    options = MergeOptions(hold_orphans=hold_orphans)

    source.copy_loads(odd_dir, LOAD_TIMES[:2])
    with crash_after_writing(warehouse, "silver/orders"):
        run_merges(warehouse, feed, options=options)
    source.copy_loads(odd_dir, LOAD_TIMES[2:])
    run_merges(warehouse, feed, options=options)

    for entity in ENTITIES:
        assert_same_rows(read_silver(warehouse, entity), expected[entity])


def test_order_merge_updates_only_mutable_columns_of_all_matching_rows(
    warehouse, source, feed
):
    source.add_raw(CUSTOMERS, [customer(1), customer(2)])
    source.add_raw(ORDERS, [order(1, item_count=1), order(1, item_count=2)])
    build_silver(warehouse, feed.raw, [CUSTOMERS, ORDERS])
    update = {"customer_id": 2, "order_value": Decimal("5.00"), "status": None}
    invalid_orders = [
        order(None),
        order(1, promised_ship_date=day("01-01"), customer_id=3),
    ]
    source.add_changes(
        ORDERS, load("07-06 02:00", order(1, item_count=9, **update), *invalid_orders)
    )

    run_merges(warehouse, feed, [ORDERS], MergeOptions(strict=True))

    assert_same_rows(
        read_silver(warehouse, ORDERS),
        [order(1, item_count=count, **update) for count in (1, 2)],
    )
    assert values(change_log(warehouse, ORDERS).read(), "failed_rules") == [
        [],
        ["customer", "dates"],
        ["order_id"],
    ]
    assert get_last_consumed_load_time(warehouse, ORDERS) == at("07-06 02:00")
    with pytest.raises(RuntimeError, match="already merged"):
        build_silver(warehouse, feed.raw)


def test_orphan_event_is_held_across_runs_until_both_parents_arrive(
    warehouse, source, feed
):
    entities = [EMPLOYEES, ORDERS, EVENTS]
    source.add_raw(CUSTOMERS, [customer(1)])
    build_silver(warehouse, feed.raw)

    source.add_changes(EVENTS, load("07-06 02:00", event(None), event(2, order_id=2)))
    source.add_changes(EMPLOYEES, load("07-07 02:00", employee(1)))
    run_merges(warehouse, feed, entities, MergeOptions(hold_orphans=True))
    assert read_silver(warehouse, EVENTS).isEmpty()

    source.add_changes(ORDERS, load("07-08 02:00", order(1)))
    run_merges(warehouse, feed, entities, MergeOptions(hold_orphans=True))
    assert_same_rows(read_silver(warehouse, EVENTS), [event(None)])
    assert values(
        read_orphan_events(warehouse), "event_id", "missing", "released_at"
    ) == [
        (None, "both", at("07-08 02:00")),
        (2, "both", None),
    ]
    assert values(
        merge_report(warehouse, [EVENTS]), "received", "rejected", "inserted", "updated"
    ) == [(2, 1, 1, 0)]
