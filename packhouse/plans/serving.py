"""Materialized aggregates that back the dashboards."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.arithmetic import total
from packhouse.functions.clock import moment
from packhouse.operators import anomalies, dashboards, kpis, lifecycle, stock, workforce
from packhouse.plans.gold import read_anomalies
from packhouse.plans.views import register_views
from packhouse.session import map_concurrently
from packhouse.sources.scratch import Workspace
from packhouse.sources.tables import Step, Table
from packhouse.sources.warehouse import Warehouse

FACT_ORDERS = "gold/fact_orders"
FACT_EVENTS = "gold/fact_events"
DIM_INVENTORY = "gold/dim_inventory"
DIM_CUSTOMERS = "gold/dim_customers"
DIM_EMPLOYEES = "gold/dim_employees"

_LOG_SCHEMA = (
    "loaded_at timestamp_ntz, total_orders bigint, revenue decimal(20,2), sla_score double, "
    "inventory_utilisation double, anomaly_rate double, trend_periods bigint, events bigint, buyers bigint, "
    "below_reorder bigint, peak_events bigint, top_index double, shipped bigint, flagged bigint"
)


class DerivedTable:
    """A table defined by an operator and its inputs: fully qualified table names or functions that read a warehouse."""

    def __init__(
        self,
        operator: Callable[..., DataFrame],
        *inputs: str | Callable[[Warehouse], DataFrame],
        **parameters: object,
    ):
        self._operator = partial(operator, **parameters)
        self._inputs = inputs

    def __call__(
        self, warehouse: Warehouse, overrides: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Apply the operator to its inputs. ``overrides`` maps table names to DataFrames to read instead."""

        def read_input(source: str | Callable[[Warehouse], DataFrame]) -> DataFrame:
            if isinstance(source, str):
                return (
                    overrides[source]
                    if overrides and source in overrides
                    else warehouse.read(source)
                )
            return (
                source(warehouse, overrides)
                if isinstance(source, DerivedTable)
                else source(warehouse)
            )

        return self._operator(*map(read_input, self._inputs))


LIFECYCLE = DerivedTable(lifecycle.order_lifecycle, FACT_ORDERS, FACT_EVENTS)
_PRODUCTIVITY = DerivedTable(kpis.productivity, FACT_EVENTS, DIM_EMPLOYEES)

# Computed at publish time and materialized as gold tables.
DASHBOARDS = {
    "executive_kpi_cards": DerivedTable(
        kpis.headline_figures, FACT_ORDERS, FACT_EVENTS, DIM_INVENTORY, read_anomalies
    ),
    "order_trend": DerivedTable(dashboards.order_trend, FACT_ORDERS),
    "event_distribution": DerivedTable(dashboards.event_distribution, FACT_EVENTS),
    "customer_segments": DerivedTable(
        dashboards.customer_segments, DIM_CUSTOMERS, FACT_ORDERS
    ),
    "inventory_insights": DerivedTable(stock.inventory_insights, DIM_INVENTORY),
    "throughput_trend": DerivedTable(dashboards.throughput_trend, FACT_EVENTS),
    "hourly_throughput": DerivedTable(kpis.hourly_throughput, FACT_EVENTS),
    "employee_productivity": _PRODUCTIVITY,
    "productivity_leaders": DerivedTable(workforce.productivity_leaders, _PRODUCTIVITY),
    "order_funnel": DerivedTable(dashboards.order_funnel, LIFECYCLE),
    "anomaly_detail": DerivedTable(
        anomalies.anomaly_detail, read_anomalies, FACT_ORDERS, DIM_EMPLOYEES
    ),
}

# Fact columns the dashboards read. Materializing them once avoids filtering out superseded rows for each dashboard.
_SHARED_FACTS = {
    FACT_ORDERS: (*lifecycle.LIFECYCLE_KEY, "order_value"),
    FACT_EVENTS: ("order_id", "employee_id", "event_type", "event_time"),
}


def publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the gold table ``name`` with ``df``, register its view and return the written rows."""
    written_df = warehouse.gold(name).replace(df)
    register_views(warehouse, [name])
    return written_df


def publish_dashboard(warehouse: Warehouse, name: str) -> DataFrame:
    """Recompute one of the ``DASHBOARDS`` from the current gold tables and return the written rows."""
    return publish_table(warehouse, name, DASHBOARDS[name](warehouse))


def publish_dashboards(
    warehouse: Warehouse, catalog_schema: str | None = None, step: Step | None = None
) -> None:
    """Recompute all ``DASHBOARDS``, skipping any already written by ``step``.

    If ``catalog_schema`` names an existing schema in the session catalog, they are also registered there as
    external tables, so any tool that shares the catalog can read them without this library.
    """

    def materialize_fact(name: str) -> DataFrame:
        return scratch.keep(warehouse.read(name).select(*_SHARED_FACTS[name]))

    def refresh_dashboard(name: str) -> None:
        table = warehouse.gold(name)
        is_new = not table.exists()
        written_df = table.replace(DASHBOARDS[name](warehouse, facts), step)
        if is_new:
            register_views(warehouse, [name])
        if catalog_schema:
            (folder,) = table.folders()
            _set_catalog_table_location(
                written_df,
                f"{catalog_schema}.{name}",
                f"{warehouse.root.path}/{folder}",
            )

    with Workspace(warehouse.spark) as scratch:
        facts = map_concurrently(warehouse.spark, materialize_fact, _SHARED_FACTS)
        map_concurrently(warehouse.spark, refresh_dashboard, DASHBOARDS)


def refresh_dashboards(
    warehouse: Warehouse, loaded_at: datetime, step: Step, catalog_schema: str | None
) -> None:
    """Publish the dashboards after a load and append a row of summary metrics to ``dashboard_log``."""
    publish_dashboards(warehouse, catalog_schema, step)
    metrics = {
        "trend_periods": ("order_trend", F.count("*")),
        "events": ("event_distribution", total("events")),
        "buyers": ("customer_segments", total("buyers")),
        "below_reorder": ("inventory_insights", total("below_reorder")),
        "peak_events": ("throughput_trend", F.max("peak_events")),
        "top_index": ("productivity_leaders", F.max("productivity_index")),
        "shipped": (
            "order_funnel",
            total(F.when(F.col("stage") == "ship", F.col("reached"))),
        ),
        "flagged": ("anomaly_detail", F.count("*")),
    }
    summary_df = (
        warehouse.gold("executive_kpi_cards")
        .read()
        .select(
            moment(loaded_at).alias("loaded_at"),
            "*",
            *(
                warehouse.gold(table).read().agg(metric).scalar().alias(name)
                for name, (table, metric) in metrics.items()
            ),
        )
    )
    _dashboard_log_table(warehouse).append(summary_df, step)


def dashboard_log(warehouse: Warehouse) -> DataFrame:
    """Return the dashboard metrics logged after each load group of the cycle."""
    return _dashboard_log_table(warehouse).read()


def _dashboard_log_table(warehouse: Warehouse) -> Table:
    return warehouse.audit("dashboard_log", _LOG_SCHEMA)


def _set_catalog_table_location(df: DataFrame, name: str, path: str) -> None:
    """Point an external table at a fully written directory, swapping its contents atomically without deleting data."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": name, "path": path},
        )
    else:
        spark.catalog.createTable(name, path, "parquet", df.schema)
