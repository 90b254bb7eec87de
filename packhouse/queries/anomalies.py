"""Individual and combined anomaly detection queries, plus drill-down reports."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import EVENTS, INVENTORY, ORDERS
from packhouse.operators import anomalies, conformance
from packhouse.plans.gold import rebuild_anomalies, append_anomalies, recount_workloads
from packhouse.queries.fulfilment import SCAN_ORDER_SQL, lifecycle_sql
from packhouse.queries.inputs import RUN_TIME, Inputs
from packhouse.queries.silver import SILVER_EVENTS_SQL, SILVER_ORDERS_SQL
from packhouse.sources.warehouse import Warehouse

FAILED_CHECK_SQL = "event_type = 'qc' AND contains(lower(remarks), 'fail')"


def _anomaly_rows_sql(flagged_ids_sql: str, issue_type: str, description: str) -> str:
    return f"""
    SELECT flagged.id::VARCHAR AS id, '{issue_type}' AS issue_type, '{description}' AS description,
           TIMESTAMP '{RUN_TIME}' AS detected_at
    FROM ({flagged_ids_sql}) flagged(id)
    """


def _sla_breaches_sql(orders_sql: str, events_sql: str) -> str:
    late_ids_sql = f"SELECT order_id FROM ({lifecycle_sql(orders_sql, events_sql)}) WHERE ship_time > promised_ship_date"
    return _anomaly_rows_sql(late_ids_sql, "SLA_BREACH", "Order shipped late")


def _mispicks_sql(events_sql: str) -> str:
    return _anomaly_rows_sql(
        f"SELECT order_id FROM ({events_sql}) WHERE {FAILED_CHECK_SQL}",
        "MIS_PICK",
        "QC Failed",
    )


def _productivity_issues_sql(events_sql: str) -> str:
    outlier_ids_sql = f"""
    SELECT employee_id FROM ({events_sql}) GROUP BY employee_id
    QUALIFY count(*) * count(*) OVER () / sum(count(*)) OVER () NOT BETWEEN 0.5 AND 2
    """
    return _anomaly_rows_sql(outlier_ids_sql, "PRODUCTIVITY", "Abnormal event count")


def _sequence_errors_sql(events_sql: str) -> str:
    out_of_sequence_ids_sql = f"""
    SELECT order_id FROM ({events_sql}) GROUP BY order_id
    HAVING NOT regexp_matches(string_agg(event_type ORDER BY {SCAN_ORDER_SQL}), '^pick.*pack.*qc.*ship')
    """
    return _anomaly_rows_sql(
        out_of_sequence_ids_sql, "SEQUENCE_ERROR", "Incorrect event order"
    )


def anomalies_sql(orders_sql: str, events_sql: str) -> str:
    """Build SQL for all order and event anomalies. Inventory is omitted because it has none after cleaning."""
    return f"""
    WITH examined AS ({events_sql})
    {_sla_breaches_sql(orders_sql, "FROM examined")} UNION ALL {_mispicks_sql("FROM examined")}
    UNION ALL {_productivity_issues_sql("FROM examined")} UNION ALL {_sequence_errors_sql("FROM examined")}
    """


def detect_sla_breach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record an anomaly for each order shipped after the start of its promised ship date."""
    inputs = Inputs(spark, sf_dir)
    anomalies_df = anomalies.detect_late_shipments(
        inputs.valid(ORDERS), inputs.scans(), RUN_TIME
    )
    return append_anomalies(Warehouse.temporary(spark), anomalies_df)


DETECT_SLA_BREACH_SQL = _sla_breaches_sql(SILVER_ORDERS_SQL, SILVER_EVENTS_SQL)


def detect_mispick(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record an anomaly for each quality check whose remarks report a failure."""
    anomalies_df = anomalies.detect_mispicks(
        Inputs(spark, sf_dir).clean(EVENTS), RUN_TIME
    )
    return append_anomalies(Warehouse.temporary(spark), anomalies_df)


DETECT_MISPICK_SQL = _mispicks_sql(SILVER_EVENTS_SQL)


def detect_productivity_issue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record an anomaly for each employee with less than half or more than twice the mean event count."""
    warehouse = Warehouse.temporary(spark)
    workloads_df = recount_workloads(warehouse, Inputs(spark, sf_dir).clean(EVENTS))
    return append_anomalies(
        warehouse, anomalies.detect_unusual_workloads(workloads_df, RUN_TIME)
    )


DETECT_PRODUCTIVITY_ISSUE_SQL = _productivity_issues_sql(SILVER_EVENTS_SQL)


def detect_sequence_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record an anomaly for each order whose events don't follow the pick, pack, QC, ship sequence."""
    anomalies_df = anomalies.detect_sequence_errors(
        Inputs(spark, sf_dir).valid(EVENTS), RUN_TIME
    )
    return append_anomalies(Warehouse.temporary(spark), anomalies_df)


DETECT_SEQUENCE_ERROR_SQL = _sequence_errors_sql(SILVER_EVENTS_SQL)


def detect_inventory_issue_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record anomalies where reserved stock exceeds stock on hand, using raw data because cleaning drops such rows."""
    anomalies_df = anomalies.overreserved_stock(
        Inputs(spark, sf_dir).raw(INVENTORY).distinct(), RUN_TIME
    )
    return Warehouse.temporary(spark).gold("raw_stock_anomalies").replace(anomalies_df)


DETECT_INVENTORY_ISSUE_RAW_SQL = _anomaly_rows_sql(
    "SELECT DISTINCT * FROM inventory_raw WHERE reserved_qty > on_hand_qty",
    "INVENTORY",
    "Reserved exceeds stock",
)


def anomalies_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all five detectors on gold and overwrite the anomaly table with the results."""
    return rebuild_anomalies(
        Inputs(spark, sf_dir).built(ORDERS, EVENTS, INVENTORY), RUN_TIME
    )


ANOMALIES_REBUILD_SQL = anomalies_sql(SILVER_ORDERS_SQL, SILVER_EVENTS_SQL)


def sequence_error_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify sequence errors to distinguish in-progress orders from handling errors."""
    return conformance.broken_sequences(Inputs(spark, sf_dir).valid(EVENTS))


SEQUENCE_ERROR_REASONS_SQL = f"""
SELECT order_id,
       CASE array_to_string(missing_stages, ' ')
            WHEN '' THEN 'out_of_order'
            WHEN 'ship' THEN 'unfinished' WHEN 'qc ship' THEN 'unfinished' WHEN 'pack qc ship' THEN 'unfinished'
            ELSE 'skipped_stage' END AS reason,
       missing_stages
FROM (
    SELECT order_id, [stage FOR stage IN ['pick', 'pack', 'qc', 'ship'] IF stage NOT IN seen] AS missing_stages
    FROM (SELECT order_id, list(event_type) AS seen FROM ({SILVER_EVENTS_SQL}) GROUP BY order_id)
)
WHERE order_id::VARCHAR IN (SELECT id FROM ({DETECT_SEQUENCE_ERROR_SQL}))
"""


def unchecked_shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders shipped to customers with a missing or failed quality check."""
    return conformance.unchecked_shipments(Inputs(spark, sf_dir).valid(EVENTS))


UNCHECKED_SHIPMENTS_SQL = f"""
WITH scans AS ({SILVER_EVENTS_SQL}),
shipments AS (SELECT order_id, min(event_time) AS ship_time FROM scans WHERE event_type = 'ship' GROUP BY ALL),
checks AS (
    SELECT order_id, event_time AS last_check_time, count(*) FILTER ({FAILED_CHECK_SQL}) AS failures
    FROM scans WHERE event_type = 'qc' GROUP BY ALL
)
SELECT shipments.*, last_check_time, if(failures IS NULL, 'no_check', 'failed_check') AS reason
FROM shipments ASOF LEFT JOIN checks ON shipments.order_id = checks.order_id AND ship_time >= last_check_time
WHERE failures IS DISTINCT FROM 0
"""
