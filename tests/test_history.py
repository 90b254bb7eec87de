"""Tests for customer and employee SCD Type 2 history."""

import pytest

from packhouse.entities import CUSTOMERS, ORDERS
from packhouse.operators import history
from packhouse.operators.history import CUSTOMER_HISTORY
from tests.support import (
    create_changes_df,
    customer,
    day,
    create_df,
    load,
    order,
    records,
    values,
)


@pytest.fixture
def versions(spark):
    """Build a customer history with two city changes on 6 July, one on 10 July, and changes that add no version."""
    initial_df = history.first_versions(
        CUSTOMER_HISTORY,
        create_df(spark, CUSTOMERS, [customer(1, city=None)]),
        day("07-01"),
    )
    changes = [
        *load("07-02 02:00", customer(1, city="", state="ZN")),
        *load(
            "07-06 02:00", customer(1, city="Overruled"), customer(1, city="Easttown")
        ),
        *load("07-06 14:00", customer(1, city="Southtown")),
        *load("07-10 02:00", customer(1, city="southtown"), customer(None)),
    ]
    return history.extend(
        CUSTOMER_HISTORY, initial_df, create_changes_df(spark, CUSTOMERS, changes)
    )


def test_only_latest_tracked_column_change_per_load_creates_version(versions):
    assert values(
        versions,
        "version_no",
        "city",
        "state",
        "effective_date",
        "end_date",
        "is_active",
    ) == [
        (1, None, "AP", day("07-01"), day("07-06"), False),
        (2, "Easttown", "AP", day("07-06"), day("07-06"), False),
        (3, "Southtown", "AP", day("07-06"), day("07-10"), False),
        (4, "southtown", "AP", day("07-10"), None, True),
    ]


def test_point_in_time_join_matches_single_version_effective_on_order_date(
    spark, versions
):
    dates = [None, day("01-01"), day("07-05"), day("07-06"), day("07-09"), day("07-10")]
    orders = [
        *(order(order_id, order_date=date) for order_id, date in enumerate(dates)),
        order(9, customer_id=2),
    ]
    joined_df = history.orders_with_customer_of_the_day(
        create_df(spark, ORDERS, orders), versions
    )
    assert [version for _, version in values(joined_df, "order_id", "version_no")] == [
        1,
        1,
        1,
        3,
        3,
        4,
        None,
    ]
