"""Publish the star schema and the anomaly table."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.entities import EVENTS, INVENTORY, ORDERS, Entity
from packhouse.functions.arithmetic import sum_money, total
from packhouse.operators import anomalies
from packhouse.operators.joins import union_all
from packhouse.operators.lifecycle import order_lifecycle
from packhouse.plans.dimensions import load_dimensions
from packhouse.plans.silver import read_silver
from packhouse.session import run_concurrently
from packhouse.sources.scratch import Workspace
from packhouse.sources.tables import Step, Table
from packhouse.sources.warehouse import Warehouse

# Gold tables that are snapshots of a silver table as of the last publish.
SNAPSHOTS = {ORDERS: "fact_orders", EVENTS: "fact_events", INVENTORY: "dim_inventory"}

# Key and date columns that gold_report uses for each dataset in the star schema.
_REPORT_COLUMNS = {
    "fact_orders": ("order_id", "order_date"),
    "fact_events": ("event_id", "event_time"),
    "dim_inventory": ("inventory_id", "last_restock_date"),
    "dim_customers": ("customer_id", "registration_date"),
    "dim_employees": ("employee_id", "join_date"),
    "order_lifecycle": ("order_id", "order_date"),
}

# Row-level measures of each table that are summed into the gold summary.
_SUMMARY_MEASURES = {
    "gold/fact_orders": ("1 AS orders", "order_value AS revenue"),
    "gold/workloads": ("events",),
    "gold/dim_inventory": ("1 AS inventory_rows",),
    "gold/dim_customers": ("1 AS customer_versions",),
    "gold/dim_employees": ("1 AS employee_versions",),
    "gold/anomalies": ("int(issue_type IS NOT NULL) AS anomalies",),
}


def snapshot_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the gold fact table or inventory snapshot for ``entity``."""
    return warehouse.gold(SNAPSHOTS[entity])


def publish_snapshots(
    warehouse: Warehouse, entities: Sequence[Entity] = tuple(SNAPSHOTS)
) -> None:
    """Replace the fact tables and the inventory snapshot with the current silver tables.

    Data files are immutable, so gold references silver's files instead of copying them. Later merges
    are not visible until the next publish.
    """
    for entity in entities:
        snapshot_table(warehouse, entity).mirror(
            warehouse.silver(entity), entity.schema
        )


def build_gold(warehouse: Warehouse, load_date: date) -> None:
    """Publish the star schema from silver, with initial dimension versions effective from ``load_date``."""
    load_dimensions(warehouse, partial(read_silver, warehouse), load_date)
    publish_snapshots(warehouse)


def read_anomalies(warehouse: Warehouse) -> DataFrame:
    """Return the current anomalies with columns ``id``, ``issue_type``, ``description`` and ``detected_at``."""
    table = warehouse.gold("anomalies")
    stored_df = table.read().withColumn(
        "renewed_at", F.lit(table.notes().get("renewed_at"))
    )
    return warehouse.spark.sql(anomalies.CURRENT_FINDINGS_SQL, stored=stored_df)


def append_anomalies(warehouse: Warehouse, findings: DataFrame) -> DataFrame:
    """Append one detector's findings to the anomaly table and return the written rows."""
    return (
        warehouse.gold("anomalies")
        .append(anomalies.with_subject(findings))
        .select(*findings.columns)
    )


def recount_workloads(
    warehouse: Warehouse, events: DataFrame, step: Step | None = None
) -> DataFrame:
    """Overwrite the table of event counts per employee and return the written rows."""
    return warehouse.gold("workloads").replace(anomalies.count_workloads(events), step)


def rebuild_anomalies(
    warehouse: Warehouse, detected_at: datetime, step: Step | None = None
) -> DataFrame:
    """Run all five detectors on gold, overwrite the anomaly table in a single write and return its rows."""
    orders, events, inventory = (
        snapshot_table(warehouse, entity).read()
        for entity in (ORDERS, EVENTS, INVENTORY)
    )
    with Workspace(warehouse.spark) as scratch:
        order_findings, workloads = run_concurrently(
            warehouse.spark,
            partial(
                anomalies.order_findings, orders, events, detected_at, scratch.keep
            ),
            partial(recount_workloads, warehouse, events, step),
        )
        findings = order_findings.unionByName(
            anomalies.detect_site_anomalies(workloads, inventory, detected_at)
        )
        warehouse.gold("anomalies").replace(
            anomalies.with_subject(findings), step, renewed_at=detected_at.isoformat()
        )
    return read_anomalies(warehouse)


def refresh_anomalies(warehouse: Warehouse, detected_at: datetime, step: Step) -> None:
    """Update the anomalies incrementally, assuming gold differs from the last step only by the rows ``step`` merged.

    Only the affected orders and inventory, plus the workloads, are re-evaluated and rewritten. Merges never delete
    an event or reassign it to another employee, so workloads only need to add the inserted events. A stream's first
    step can't tell which data produced the stored findings, so it falls back to ``rebuild_anomalies``.
    """
    anomaly_table = warehouse.gold("anomalies")
    workloads = warehouse.gold("workloads")
    if anomaly_table.has_taken(step):
        return
    if step.writer not in anomaly_table.writers():
        rebuild_anomalies(warehouse, detected_at, step)
        return
    merged = {entity: warehouse.silver(entity).written_by(step) for entity in SNAPSHOTS}
    changed_ids = union_all(
        merged[entity].select("order_id") for entity in (ORDERS, EVENTS)
    )
    inserted = merged[EVENTS].filter("NOT is_update")

    def update_workloads() -> DataFrame:
        workloads.upsert(
            anomalies.count_workloads(
                inserted, workloads.read_matching(inserted, "employee_id")
            ),
            step,
        )
        return workloads.read()

    def check_orders() -> DataFrame:
        orders, events = (
            snapshot_table(warehouse, e).read_matching(changed_ids, "order_id")
            for e in (ORDERS, EVENTS)
        )
        return anomalies.order_findings(
            orders, scratch.keep(events.drop("employee_id")), detected_at, scratch.keep
        )

    def find_stale_keys() -> DataFrame:
        subjects = [
            changed_ids.selectExpr("order_id AS subject_id", "'order' AS subject"),
            merged[INVENTORY].selectExpr(
                "inventory_id AS subject_id", "'stock' AS subject"
            ),
            warehouse.spark.sql("SELECT 'workforce' AS subject"),
        ]
        stale_df = anomaly_table.read_matching(
            union_all(subjects), "subject_id", "subject"
        ).dropna(subset="issue_type")
        return stale_df.select("subject_id", "subject").distinct()

    with Workspace(warehouse.spark) as scratch:
        counts, order_findings, tombstones = run_concurrently(
            warehouse.spark, update_workloads, check_orders, find_stale_keys
        )
        findings = order_findings.unionByName(
            anomalies.detect_site_anomalies(counts, merged[INVENTORY], detected_at)
        )
        upsert_df = union_all([anomalies.with_subject(findings), tombstones])
        anomaly_table.upsert(
            upsert_df,
            step,
            updates="issue_type IS NULL",
            renewed_at=detected_at.isoformat(),
        )


def gold_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct key count and date range of each dataset in the star schema."""
    datasets = {
        name: warehouse.gold(name).read()
        for name in _REPORT_COLUMNS
        if name != "order_lifecycle"
    }
    datasets["order_lifecycle"] = order_lifecycle(
        datasets["fact_orders"], datasets["fact_events"]
    )
    return union_all(
        datasets[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_column).alias("key_count"),
            F.min(date_column).cast("date").alias("first_date"),
            F.max(date_column).cast("date").alias("last_date"),
        )
        for name, (key_column, date_column) in _REPORT_COLUMNS.items()
    )


def gold_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row with each gold table's row count and total order revenue. Anomalies must be up to date.

    The event count comes from the workloads maintained with the anomalies, which avoids rescanning the largest table.
    """
    measure_dfs = (
        warehouse.read(table).selectExpr(*measures)
        for table, measures in _SUMMARY_MEASURES.items()
    )
    return _aggregate_summary(union_all(measure_dfs))


def update_gold_summary(
    warehouse: Warehouse, previous_summary: DataFrame, step: Step
) -> DataFrame:
    """Compute ``gold_summary`` incrementally from ``previous_summary`` and the rows ``step`` wrote and superseded."""
    dfs = [previous_summary]
    sources = {
        f"gold/{name}": warehouse.silver(entity) for entity, name in SNAPSHOTS.items()
    }
    for name, measures in _SUMMARY_MEASURES.items():
        table = sources.get(name) or warehouse.table(name)
        old = table.superseded_by(step).selectExpr(*measures)
        dfs += [
            table.written_by(step).selectExpr(*measures),
            old.select(*((-old[c]).alias(c) for c in old.columns)),
        ]
    return _aggregate_summary(union_all(dfs))


def _aggregate_summary(measures_df: DataFrame) -> DataFrame:
    count_columns = (
        "orders",
        "events",
        "inventory_rows",
        "customer_versions",
        "employee_versions",
    )
    revenue = sum_money("revenue").alias("revenue")
    anomaly_count = total("anomalies").alias("anomalies")
    return measures_df.agg(
        *(total(name).alias(name) for name in count_columns), revenue, anomaly_count
    )
