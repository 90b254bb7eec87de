"""Compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from packhouse.entities import ENTITIES
from packhouse.operators.lifecycle import LEGS
from packhouse.queries import customers, fulfilment, profiles
from packhouse.queries.silver import SILVER_ORDERS_SQL
from tests.support import read_records, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_customer_estimates_are_within_five_percent(spark, folder):
    orders = run_sql(folder, SILVER_ORDERS_SQL)

    def count_active_customers(end_date, days: int) -> int:
        return len(
            {
                order["customer_id"]
                for order in orders
                if 0 <= (end_date - order["order_date"]).days < days
            }
        )

    assert {
        day: metrics
        for day, *metrics in customers.approx_active_customers(spark, folder).collect()
    } == {
        day: [
            count,
            *(approx_count(count_active_customers(day, days)) for days in (1, 7, 30)),
        ]
        for day, count in Counter(order["order_date"] for order in orders).items()
    }


def test_profile_has_exact_counts_and_distinct_estimates_within_five_percent(
    spark, folder
):
    expected = {}
    for entity in ENTITIES:
        table = f"{entity.name}_raw"
        rows = read_records(folder, table)
        for column in entity.columns:
            values = [row[column] for row in rows]
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            expected[table, column] = [
                len(values),
                values.count(None),
                blank_count,
                approx_count(len(set(values) - {None})),
            ]
    profile = profiles.approx_bronze_profile(spark, folder).collect()
    assert {(table, column): metrics for table, column, *metrics in profile} == expected


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, folder):
    durations = defaultdict(list)
    for row in run_sql(folder, fulfilment.STAGE_DURATIONS_SQL):
        for leg in LEGS:
            if row[leg] is not None and row[leg] >= 0:
                durations[row["order_date"].replace(day=1), leg].append(row[leg])

    actual = fulfilment.approx_stage_percentiles(spark, folder).collect()
    assert sorted((row.order_month, row.leg) for row in actual) == sorted(durations)
    for row in actual:
        sorted_durations = sorted(durations[row.order_month, row.leg])
        rank_tolerance = 0.002 * len(sorted_durations) + 1
        assert row.durations == len(sorted_durations)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in sorted_durations
            min_rank = bisect_left(sorted_durations, estimate) + 1
            max_rank = bisect_right(sorted_durations, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(sorted_durations)
                <= max_rank + rank_tolerance
            )
