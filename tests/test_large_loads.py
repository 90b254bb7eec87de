"""Test shuffles and results for loads whose keys are spread across a table, with auto-broadcast disabled."""

from random import Random

import pytest

from packhouse.entities import CUSTOMERS, EMPLOYEES, EVENTS, ORDERS
from packhouse.operators.history import with_surrogate_keys, work_by_role_of_the_day
from packhouse.queries import runs
from packhouse.queries.inputs import Inputs
from packhouse.sources import tables
from packhouse.sources.tables import Layout, Step, Table
from tests.support import (
    Source,
    assert_same_rows,
    at,
    customer,
    employee,
    event,
    order,
    run_sql,
    values,
)

NUM_ROWS = 200_000
NUM_SCANS = 20_000


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(tables, "MIN_SIFTED_BYTES", 0)


@pytest.fixture
def patched(spark, warehouse) -> Table:
    """Create a table of zeros, then apply an upsert that sets 100 rows to one and inserts 10% more rows."""
    table = warehouse.table("gold/numbers", layout=Layout(["key"], ["key"]))
    table.replace(spark.range(NUM_ROWS).selectExpr("id AS key", "0 AS value"))
    updates_df = spark.range(0, NUM_ROWS, NUM_ROWS // 100).selectExpr(
        "id AS key", "1 AS value"
    )
    inserts_df = spark.range(NUM_ROWS, NUM_ROWS + NUM_ROWS // 10).selectExpr(
        "id AS key", "0 AS value"
    )
    table.draft_upsert(
        updates_df.union(inserts_df), updates="value = 1", inserts_apart=True
    ).commit()
    return table


def count_and_sum(df) -> tuple[int, int]:
    return tuple(df.selectExpr("count(*)", "sum(value)").first())


@pytest.mark.parametrize("sorted_by", [["key"], []], ids=["sorted", "unsorted"])
def test_separately_stored_inserts_support_upsert_compaction_and_replay(
    spark, warehouse, monkeypatch, sorted_by
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    monkeypatch.setattr(tables, "MAX_PATCH_SHARE", 1000)
    table = warehouse.table("gold/numbers", layout=Layout(["key"], sorted_by))
    rng, expected = Random(1), []
    for batch_id in range(5):
        keys = [None, batch_id, batch_id, rng.randrange(3)]
        existing_keys_sql = ", ".join(
            str(row["key"])
            for row in [{"key": -1}, *expected]
            if row["key"] is not None
        )
        keys_sql = ", ".join("NULL" if key is None else str(key) for key in keys)
        batch_df = spark.sql(
            f"SELECT explode(array({keys_sql})) AS key, {batch_id} AS value"
        )
        step = Step("loader", (batch_id,))
        table.draft_upsert(
            batch_df, step, updates=f"key IN ({existing_keys_sql})", inserts_apart=True
        ).commit()
        expected = [
            row for row in expected if row["key"] is None or row["key"] not in keys
        ]
        expected += [{"key": key, "value": batch_id} for key in keys]
    assert_same_rows(table.written_by(step), batch_df)
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.sql(table.live_sql()), expected)
    assert values(table.read_matching(spark.sql("SELECT 4L AS key"), "key"), "key") == [
        4,
        4,
    ]


@pytest.fixture(scope="module")
def busy_site(spark, tmp_path_factory) -> Inputs:
    """Build many events across 100 order IDs (one unmatched), plus a duplicated event with a null order ID."""
    source = Source(tmp_path_factory.mktemp("busy"))
    source.add_raw(CUSTOMERS, [customer(1)])
    source.add_raw(EMPLOYEES, [employee(1)])
    for start_id in range(1, 100, 11):
        source.add_raw(ORDERS, map(order, range(start_id, start_id + 11)))
    source.add_raw(
        EVENTS,
        [
            *(event(n, order_id=n % 100) for n in range(NUM_SCANS)),
            *[event(-1, order_id=None)] * 2,
        ],
    )
    return Inputs(spark, source.folder)


def test_scheduled_cycle_on_prefiltered_tables_matches_reference_sql(spark, odd_dir):
    assert_same_rows(
        runs.scheduled_cycle(spark, odd_dir), run_sql(odd_dir, runs.SCHEDULED_CYCLE_SQL)
    )
