"""End-to-end pipeline runs: the initial warehouse build and the scheduled incremental cycle."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import ENTITIES
from packhouse.operators.csv_records import INCREMENT
from packhouse.plans import bronze, first_build, gold
from packhouse.plans.cycle import Cycle, CycleStopped, cycle_log
from packhouse.plans.feeds import BronzeFeed, ExtractFeed, get_load_times
from packhouse.plans.reports import run_report
from packhouse.plans.views import register_views
from packhouse.queries.anomalies import ANOMALIES_REBUILD_SQL, anomalies_sql
from packhouse.queries.bronze import valid_file_records_sql, landing_path
from packhouse.queries.changes import (
    CURRENT_EVENTS_SQL,
    CURRENT_ORDERS_SQL,
    INVENTORY_MERGE_SQL,
)
from packhouse.queries.dashboards import REVENUE_SQL
from packhouse.queries.dimensions import (
    CUSTOMER_VERSIONS_SQL,
    EMPLOYEE_VERSIONS_SQL,
    INITIAL_CUSTOMER_VERSIONS_SQL,
    INITIAL_EMPLOYEE_VERSIONS_SQL,
)
from packhouse.queries.fulfilment import ORDER_LIFECYCLE_SQL
from packhouse.queries.inputs import RUN_TIME, Inputs
from packhouse.queries.kpis import KPI_ANOMALY_RATE_SQL, KPI_INVENTORY_SQL, KPI_SLA_SQL
from packhouse.queries.silver import (
    SILVER_EVENTS_SQL,
    SILVER_INVENTORY_SQL,
    SILVER_ORDERS_SQL,
    STAGES_SQL,
)
from packhouse.sources.landing import LineArchive
from packhouse.sources.scratch import scratch_folder
from packhouse.sources.warehouse import Warehouse

# Load timestamp for the incremental files in ``cycle_from_files``.
INCREMENT_TIME = datetime(2024, 8, 1)


def _build_star_schema(inputs: Inputs, for_small_loads: bool = True) -> Warehouse:
    warehouse = inputs.built(*ENTITIES, for_small_loads=for_small_loads)
    gold.build_gold(warehouse, RUN_TIME.date())
    return warehouse


def gold_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the star schema, register its views and return summary statistics per table."""
    warehouse = _build_star_schema(Inputs(spark, sf_dir), for_small_loads=False)
    register_views(warehouse)
    return gold.gold_report(warehouse)


GOLD_BUILD_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, count(DISTINCT {key_column}) AS key_count,
           min({date_column}::DATE) AS first_date, max({date_column}::DATE) AS last_date
    FROM ({source_sql})
    """
    for table_name, source_sql, key_column, date_column in (
        ("fact_orders", SILVER_ORDERS_SQL, "order_id", "order_date"),
        ("fact_events", SILVER_EVENTS_SQL, "event_id", "event_time"),
        ("dim_inventory", SILVER_INVENTORY_SQL, "inventory_id", "last_restock_date"),
        (
            "dim_customers",
            INITIAL_CUSTOMER_VERSIONS_SQL,
            "customer_id",
            "registration_date",
        ),
        ("dim_employees", INITIAL_EMPLOYEE_VERSIONS_SQL, "employee_id", "join_date"),
        ("order_lifecycle", ORDER_LIFECYCLE_SQL, "order_id", "order_date"),
    )
)


def full_build_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the master CSV files through bronze, silver and gold, and return a single-row summary."""
    warehouse = first_build.build_from_files(
        spark, landing_path(sf_dir), scratch_folder(spark).path, RUN_TIME
    )
    return first_build.build_summary(warehouse)


# CTEs that shadow the full-load tables with the valid records from the master files.
MASTER_TABLES_SQL = ", ".join(f"""
    {entity.name}_raw AS (
        SELECT * EXCLUDE (file_name, line_no) FROM ({valid_file_records_sql(entity)})
        WHERE starts_with(file_name, '{entity.name}_master')
    )
    """ for entity in ENTITIES)

FULL_BUILD_FROM_FILES_SQL = f"""
WITH {MASTER_TABLES_SQL}
SELECT count(*) AS orders,
       (SELECT count(*) FROM ({SILVER_EVENTS_SQL})) AS events,
       (SELECT count(*) FROM ({SILVER_INVENTORY_SQL})) AS inventory_rows,
       (SELECT count(*) FROM ({INITIAL_CUSTOMER_VERSIONS_SQL})) AS customers,
       (SELECT count(*) FROM ({INITIAL_EMPLOYEE_VERSIONS_SQL})) AS employees,
       (SELECT count(*) FROM ({ANOMALIES_REBUILD_SQL})) AS anomalies,
       {REVENUE_SQL} AS revenue,
       ({KPI_SLA_SQL}) AS sla_score,
       (SELECT inventory_score FROM ({KPI_INVENTORY_SQL})) AS inventory_score,
       (SELECT anomaly_rate FROM ({KPI_ANOMALY_RATE_SQL})) AS anomaly_rate
FROM ({SILVER_ORDERS_SQL})
"""


def scheduled_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one cycle over all pending changes and return the resulting anomalies table."""
    inputs = Inputs(spark, sf_dir)
    warehouse = _build_star_schema(inputs)
    Cycle(warehouse, ExtractFeed(inputs), follow_ups=()).run()
    had_loads = warehouse.gold("anomalies").exists()
    return (
        gold.read_anomalies(warehouse)
        if had_loads
        else gold.rebuild_anomalies(warehouse, RUN_TIME)
    )


LOADS_SQL = " UNION ".join(
    f"SELECT loaded_at FROM {entity.name}_inc" for entity in ENTITIES
)

SCHEDULED_CYCLE_SQL = f"""
SELECT * REPLACE (coalesce((SELECT max(loaded_at) FROM ({LOADS_SQL})), detected_at) AS detected_at)
FROM ({anomalies_sql(CURRENT_ORDERS_SQL, CURRENT_EVENTS_SQL)})
"""


def gold_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a cycle, then audit gold for orphaned facts, data quality violations and inconsistent SCD history."""
    inputs = Inputs(spark, sf_dir)
    warehouse = _build_star_schema(inputs)
    Cycle(warehouse, ExtractFeed(inputs), follow_ups=()).run()
    return run_report(warehouse, "integrity_audit", RUN_TIME)


def _audit_sql(entity: str, table_name: str, rules: dict[str, str]) -> str:
    failure_flags = ", ".join(
        f"(({predicate}) IS NOT TRUE)::INTEGER" for predicate in rules.values()
    )
    return f"""
    SELECT '{entity}' AS entity, rule_name, count(broken) AS checked_rows,
           count(*) FILTER (broken[rule_no] = 1) AS failed_rows,
           count(*) FILTER (broken[rule_no] = 1 AND list_sum(broken) = 1) AS sole_failures
    FROM (SELECT unnest({list(rules)}) AS rule_name, unnest(generate_series(1, {len(rules)})) AS rule_no)
    LEFT JOIN (SELECT [{failure_flags}] AS broken FROM {table_name}) ON true
    GROUP BY rule_name
    """


def _history_audit_sql(entity: str, key: str) -> str:
    rules = {
        "surrogate_key": "true",
        "only_last_active": f"is_active = (version_no = max(version_no) OVER (PARTITION BY {key}))",
        "no_gap": f"end_date IS NOT DISTINCT FROM lead(effective_date) OVER (PARTITION BY {key} ORDER BY version_no)",
        "dates": "effective_date <= coalesce(end_date, effective_date)",
    }
    return _audit_sql(entity, f"dim_{entity}", rules)


_ORDER_AUDIT_RULES_SQL = {
    "order_id": "order_id IS NOT NULL",
    "customer": "customer_id IN (SELECT customer_id FROM dim_customers)",
    "order_value": "order_value >= 0",
    "item_count": "item_count >= 1",
    "dates": "order_date <= promised_ship_date",
}
_EVENT_AUDIT_RULES_SQL = {
    "order": "order_id IN (SELECT order_id FROM fact_orders)",
    "employee": "employee_id IN (SELECT employee_id FROM dim_employees)",
    "event_type": f"event_type IN {STAGES_SQL}",
    "event_time": "event_time IS NOT NULL",
}

GOLD_INTEGRITY_AUDIT_SQL = f"""
WITH fact_orders AS ({CURRENT_ORDERS_SQL}), fact_events AS ({CURRENT_EVENTS_SQL}),
     dim_customers AS ({CUSTOMER_VERSIONS_SQL}), dim_employees AS ({EMPLOYEE_VERSIONS_SQL})
{_audit_sql("orders", "fact_orders", _ORDER_AUDIT_RULES_SQL)}
UNION ALL {_audit_sql("events", "fact_events", _EVENT_AUDIT_RULES_SQL)}
UNION ALL {_history_audit_sql("customers", "customer_id")}
UNION ALL {_history_audit_sql("employees", "employee_id")}
"""


def cycle_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a failure between the middle load's order and event merges, resume, and return the per-load log."""
    inputs = Inputs(spark, sf_dir)
    load_times = sorted(
        row.loaded_at
        for row in get_load_times({e: inputs.changes(e) for e in ENTITIES}).collect()
    )

    def is_failure_point(phase: str, loaded_at: datetime) -> bool:
        return phase == "merge_events" and loaded_at == load_times[len(load_times) // 2]

    cycle = Cycle(
        _build_star_schema(inputs),
        ExtractFeed(inputs),
        load_by_load=True,
        follow_ups=(),
    )
    with suppress(CycleStopped):
        replace(cycle, should_stop=is_failure_point).run()
    cycle.run()
    return cycle_log(cycle.warehouse)


# Summary of gold with all changes applied. Limited to the changes up to a load, it matches that load's cycle log row.
GOLD_SUMMARY_SQL = f"""
SELECT count(*) AS orders,
       (SELECT count(*) FROM ({CURRENT_EVENTS_SQL})) AS events,
       (SELECT count(*) FROM ({INVENTORY_MERGE_SQL})) AS inventory_rows,
       (SELECT count(*) FROM ({CUSTOMER_VERSIONS_SQL})) AS customer_versions,
       (SELECT count(*) FROM ({EMPLOYEE_VERSIONS_SQL})) AS employee_versions,
       {REVENUE_SQL} AS revenue,
       (SELECT count(*) FROM ({SCHEDULED_CYCLE_SQL})) AS anomalies
FROM ({CURRENT_ORDERS_SQL})
"""


def cycle_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build from the master files, ingest the incremental files into bronze, run one cycle and summarise gold."""
    warehouse = first_build.build_from_files(
        spark, landing_path(sf_dir), scratch_folder(spark).path, RUN_TIME
    )
    bronze.load_files(
        warehouse,
        LineArchive(spark, landing_path(sf_dir)),
        [INCREMENT],
        clock=lambda: INCREMENT_TIME,
    )
    Cycle(warehouse, BronzeFeed(warehouse), follow_ups=()).run()
    return gold.gold_summary(warehouse)


# CTEs that shadow the change feeds with the valid records from the incremental files, sequenced by file name and line.
INCREMENT_TABLES_SQL = ", ".join(f"""
    {entity.name}_inc AS (
        SELECT row_number() OVER (ORDER BY file_name, line_no) AS change_id,
               TIMESTAMP '{INCREMENT_TIME}' AS loaded_at, * EXCLUDE (file_name, line_no)
        FROM ({valid_file_records_sql(entity)}) WHERE starts_with(file_name, '{entity.name}_inc')
    )
    """ for entity in ENTITIES)

CYCLE_FROM_FILES_SQL = (
    f"WITH {MASTER_TABLES_SQL}, {INCREMENT_TABLES_SQL} {GOLD_SUMMARY_SQL}"
)
