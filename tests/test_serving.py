"""Test the serving layer that readers query by name: views, governed customer data and dashboard tables."""

import pytest

from packhouse.entities import EVENTS, ORDERS
from packhouse.plans import gold, views
from packhouse.sources.extract import Extract
from packhouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, event, create_df, order, values


def test_registered_views_reflect_data_published_by_another_session(spark, warehouse):
    def publish() -> None:
        gold.publish_snapshots(warehouse, [ORDERS, EVENTS])

    warehouse.silver(ORDERS).replace(create_df(spark, ORDERS, [order(1), order(2)]))
    warehouse.silver(EVENTS).replace(create_df(spark, EVENTS, []))
    publish()
    reader = spark.newSession()
    views.register_views(Warehouse(reader, warehouse.root.path))
    assert values(reader.table("kpi_sla"), "sla_score") == [0.0]

    scans = [event(2, "ship", at("03-02 10:30")), event(1, "pick", at("03-01 10:59"))]
    warehouse.silver(EVENTS).replace(create_df(spark, EVENTS, scans))
    assert values(reader.table("kpi_sla"), "sla_score") == [0.0]
    publish()
    assert values(reader.table("kpi_sla"), "sla_score") == [50.0]
    assert [row.hour for row in reader.table("kpi_throughput").collect()] == [
        at("03-01 10:00"),
        at("03-02 10:00"),
    ]

    warehouse.silver(EVENTS).upsert(
        create_df(spark, EVENTS, [event(2, "qc"), event(None)])
    )
    for _ in range(2):
        publish()
        assert_same_rows(
            reader.sql("SELECT * FROM fact_events"),
            [scans[1], event(2, "qc"), event(None)],
        )
        warehouse.silver(EVENTS).compact()


def test_register_views_raises_when_source_tables_are_missing(warehouse):
    with pytest.raises(LookupError, match="kpi_sla"):
        views.register_views(warehouse, ["kpi_sla"])
