"""Temporary SQL views over gold. Each view resolves the latest table versions and the reader's role at query time.

The views query the warehouse directories by path, so readers need no catalog and no coordination with the writer.
"""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import anomalies, kpis, lifecycle
from packhouse.operators.governance import CUSTOMER_POLICY
from packhouse.plans.gold import read_anomalies
from packhouse.session import map_concurrently
from packhouse.sources.warehouse import Warehouse

# SQL session variable holding the reader's role. Sessions that haven't set it get restricted access.
ROLE_VARIABLE = "session.packhouse_role"

_FACTS = {"orders": "fact_orders", "events": "fact_events"}

# Each view's SQL template and the gold tables bound to its placeholders.
VIEWS = {
    "order_lifecycle": (lifecycle.ORDER_LIFECYCLE_SQL, _FACTS),
    "kpi_sla": (kpis.SLA_SCORE_SQL, _FACTS),
    "kpi_throughput": (
        f"{kpis.HOURLY_THROUGHPUT_SQL} ORDER BY hour",
        {"events": "fact_events"},
    ),
    "kpi_productivity": (
        kpis.PRODUCTIVITY,
        {"events": "fact_events", "employees": "dim_employees"},
    ),
    "kpi_inventory": (
        kpis.INVENTORY_SCORES_SQL,
        {"inventory": "dim_inventory", "raw_scores": "raw_stock_scores"},
    ),
    "kpi_anomaly_rate": (
        kpis.ANOMALY_RATES_SQL,
        {"findings": "anomalies", "orders": "fact_orders"},
    ),
}


def set_role(spark: SparkSession, role: str | None) -> None:
    """Set the session's role for access to customer data. In SQL: ``SET VAR packhouse_role = 'SYSADMIN'``."""
    _declare_role(spark)
    spark.sql(f"SET VAR {ROLE_VARIABLE} = {{role}}", role=role or "")


def register_views(
    warehouse: Warehouse, view_names: Iterable[str] | None = None
) -> list[str]:
    """Register the existing gold tables, and the ``VIEWS`` over them, as temporary views and return their names.

    ``dim_customers`` is exposed only with its column masks and row filter applied.
    """
    tables = {table.name.removeprefix("gold/") for table in warehouse.tables("gold")}
    available = tables | {
        name
        for name, (_, inputs) in VIEWS.items()
        if tables.issuperset(inputs.values())
    }
    names = sorted(available if view_names is None else view_names)
    if missing := set(names) - available:
        raise LookupError(
            f"the warehouse offers {sorted(available)}, not {sorted(missing)}"
        )

    def create_view(name: str) -> None:
        template, inputs = VIEWS.get(name, ("SELECT * FROM {rows}", {"rows": name}))
        query = template.format(
            **{
                alias: f"({_table_sql(warehouse, table)})"
                for alias, table in inputs.items()
            }
        )
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")

    if "dim_customers" in names:
        _declare_role(warehouse.spark)
    map_concurrently(warehouse.spark, create_view, names)
    return names


def register_and_compute_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Register one of the ``VIEWS`` for later queries and return its current rows."""
    register_views(warehouse, [name])
    return compute_view(warehouse, name)


def compute_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the current rows of one of the ``VIEWS``."""
    template, inputs = VIEWS[name]

    def read_input(table: str) -> DataFrame:
        return (
            read_anomalies(warehouse)
            if table == "anomalies"
            else warehouse.gold(table).read()
        )

    return warehouse.spark.sql(
        template, **{alias: read_input(table) for alias, table in inputs.items()}
    )


def _table_sql(warehouse: Warehouse, name: str) -> str:
    table = warehouse.gold(name)
    if name == "anomalies":
        return anomalies.CURRENT_FINDINGS_SQL.format(
            stored=f"({table.live_sql('renewed_at')})"
        )
    if name == "dim_customers":
        return CUSTOMER_POLICY.sql(
            f"({table.live_sql()})", table.read().columns, ROLE_VARIABLE
        )
    return table.live_sql()


def _declare_role(spark: SparkSession) -> None:
    try:
        spark.sql(f"DECLARE VARIABLE {ROLE_VARIABLE} STRING")
    except AnalysisException as exc:
        if exc.getCondition() != "VARIABLE_ALREADY_EXISTS":
            raise
