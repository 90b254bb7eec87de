"""Five anomaly detectors, each returning findings with ``id``, ``issue_type``, ``description`` and ``detected_at``."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.clock import moment
from packhouse.functions.scans import is_failed_check, is_stage
from packhouse.operators.conformance import (
    broken_sequences,
    out_of_sequence,
    sequence_summary,
)
from packhouse.operators.joins import lookup_join, union_all
from packhouse.operators.lifecycle import LIFECYCLE_KEY, is_shipped_late, with_ship_time
from packhouse.sources.scratch import Materializer

# Maps each issue type to its dashboard description.
ISSUES = {
    "SLA_BREACH": "Order shipped late",
    "MIS_PICK": "QC Failed",
    "PRODUCTIVITY": "Abnormal event count",
    "INVENTORY": "Reserved exceeds stock",
    "SEQUENCE_ERROR": "Incorrect event order",
}

# Issue types that are keyed by order id and depend only on that order and its events.
ORDER_ISSUES = ("SLA_BREACH", "MIS_PICK", "SEQUENCE_ERROR")

# Reader-facing view of the anomaly table. Rows with a null issue type are tombstones for their subject.
# Unaffected findings are not rewritten, so they are reported as of the table's last refresh.
CURRENT_FINDINGS_SQL = """
SELECT id, issue_type, description, greatest(detected_at, CAST(renewed_at AS timestamp_ntz)) AS detected_at
FROM {stored} WHERE issue_type IS NOT NULL
"""

# An order's failed checks are exploded in chunks of this size to distribute them across tasks.
_FINDINGS_PER_LOT = 2**16


def _build_findings(
    flagged: DataFrame, id_column: str, issue_type: str, detected_at: datetime
) -> DataFrame:
    return flagged.select(
        F.col(id_column).cast("string").alias("id"),
        F.lit(issue_type).alias("issue_type"),
        F.lit(ISSUES[issue_type]).alias("description"),
        moment(detected_at).alias("detected_at"),
    )


def detect_late_shipments(
    orders: DataFrame, events: DataFrame, detected_at: datetime
) -> DataFrame:
    """Return one finding per lifecycle row whose first shipment missed the SLA deadline."""
    shipped = with_ship_time(orders.select(*LIFECYCLE_KEY).distinct(), events)
    return _build_findings(
        shipped.filter(is_shipped_late()), "order_id", "SLA_BREACH", detected_at
    )


def detect_mispicks(events: DataFrame, detected_at: datetime) -> DataFrame:
    """Return one finding per failed quality check, even if a later check passed."""
    return _build_findings(
        events.filter(is_failed_check()), "order_id", "MIS_PICK", detected_at
    )


def count_workloads(
    events: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count ``events`` per employee, adding any ``previous_counts``. Employees with no events are omitted."""
    counts = events.select("employee_id", F.lit(1).alias("events"))
    if previous_counts is not None:
        counts = counts.unionByName(previous_counts)
    return counts.groupBy("employee_id").agg(F.sum("events").alias("events"))


def detect_unusual_workloads(
    workloads: DataFrame,
    detected_at: datetime,
    low: Decimal = Decimal("0.5"),
    high: Decimal = Decimal(2),
) -> DataFrame:
    """Flag employees whose event count is below ``low`` or above ``high`` times the mean.

    The comparison avoids division, so the thresholds are exact. ``workloads`` should be materialized:
    it is read twice, and Spark doesn't split skewed keys when it recomputes a join for a subquery.
    """
    event_count = F.col("events").cast("decimal(18,0)")
    totals = workloads.agg(
        F.struct(F.sum(event_count).alias("events"), F.count("*").alias("employees"))
    )
    scaled_count = event_count * F.col("overall.employees")
    is_in_range = scaled_count.between(
        F.col("overall.events") * low, F.col("overall.events") * high
    )
    outliers = workloads.withColumn("overall", totals.scalar()).filter(~is_in_range)
    return _build_findings(outliers, "employee_id", "PRODUCTIVITY", detected_at)


def overreserved_stock(inventory: DataFrame, detected_at: datetime) -> DataFrame:
    """Flag records with more stock reserved than on hand. Use raw inventory, since cleaning drops these rows."""
    overreserved = inventory.filter(F.col("reserved_qty") > F.col("on_hand_qty"))
    return _build_findings(overreserved, "inventory_id", "INVENTORY", detected_at)


def detect_sequence_errors(events: DataFrame, detected_at: datetime) -> DataFrame:
    """Flag orders that don't start with pick followed by pack, qc and ship. Other events may occur in between."""
    return _build_findings(
        broken_sequences(events), "order_id", "SEQUENCE_ERROR", detected_at
    )


def order_findings(
    orders: DataFrame, events: DataFrame, detected_at: datetime, keep: Materializer
) -> DataFrame:
    """Detect all three ``ORDER_ISSUES`` from a materialized summary with one row per order."""
    ship_time = F.min(F.when(is_stage("ship"), F.col("event_time"))).alias("ship_time")
    summary = keep(
        sequence_summary(
            events, ship_time, F.count_if(is_failed_check()).alias("failed_checks")
        )
    )
    shipped = lookup_join(
        orders, summary.select("order_id", "ship_time"), "order_id", "inner"
    )
    chunks = F.explode(
        F.sequence("failed_checks", F.lit(1), F.lit(-_FINDINGS_PER_LOT))
    ).alias("remaining")
    failures = (
        summary.filter("failed_checks > 0")
        .select("order_id", chunks)
        .repartition("order_id", "remaining")
    )
    repeated_ids = F.array_repeat(
        "order_id", F.least("remaining", F.lit(_FINDINGS_PER_LOT)).cast("int")
    )
    flagged = {
        "SLA_BREACH": shipped.filter(is_shipped_late())
        .select(*LIFECYCLE_KEY)
        .distinct(),
        "MIS_PICK": failures.select(F.explode(repeated_ids).alias("order_id")),
        "SEQUENCE_ERROR": out_of_sequence(summary, events, keep),
    }
    return union_all(
        _build_findings(df, "order_id", issue_type, detected_at)
        for issue_type, df in flagged.items()
    )


def detect_site_anomalies(
    workloads: DataFrame, inventory: DataFrame, detected_at: datetime
) -> DataFrame:
    """Return the combined findings of the workload and inventory detectors."""
    return union_all(
        [
            detect_unusual_workloads(workloads, detected_at),
            overreserved_stock(inventory, detected_at),
        ]
    )


def with_subject(findings: DataFrame) -> DataFrame:
    """Add the subject by which findings are evaluated and refreshed: an order, an inventory id or the workforce."""
    is_workforce = F.col("issue_type") == "PRODUCTIVITY"
    is_order = F.col("issue_type").isin(*ORDER_ISSUES)
    subject = (
        F.when(is_order, "order").when(is_workforce, "workforce").otherwise("stock")
    )
    return findings.withColumns(
        {
            "subject": subject,
            "subject_id": F.when(~is_workforce, F.col("id").cast("bigint")),
        }
    )


def anomaly_detail(
    findings: DataFrame, orders: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per issue type and id, enriched with order or active employee attributes.

    Orders are deduplicated by highest value, then earliest date, then lowest customer id.
    """
    subject = (
        F.when(F.col("issue_type").isin(*ORDER_ISSUES), "order")
        .when(F.col("issue_type") == "PRODUCTIVITY", "employee")
        .otherwise("stock")
    )
    flagged = (
        findings.groupBy("issue_type", "id", "description")
        .agg(F.count("*").alias("findings"))
        .withColumns(
            {
                "subject": subject,
                "order_id": F.when(subject == "order", F.col("id").cast("bigint")),
                "employee_id": F.when(
                    subject == "employee", F.col("id").cast("bigint")
                ),
            }
        )
    )
    sort_key = F.struct(
        -F.col("order_value"), "order_date", "customer_id", "order_value"
    )
    order_details = (
        orders.groupBy("order_id")
        .agg(F.min(sort_key).alias("shown"))
        .select(
            "order_id", "shown.customer_id", "shown.order_date", "shown.order_value"
        )
    )
    employee_details = employees.filter("is_active").select(
        "employee_id", "role", "hub_id"
    )
    enriched = lookup_join(
        lookup_join(flagged, order_details, "order_id"), employee_details, "employee_id"
    )
    return enriched.drop("order_id", "employee_id")
