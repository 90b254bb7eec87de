"""On-demand analyses and models built on a warehouse's gold tables.

Some list individual customers without column masking or row-level security, so results are stored separately
from gold and aren't exposed as SQL views.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from packhouse.models import customer_value, forecast, outliers, shipping, themes
from packhouse.operators import (
    conformance,
    history,
    identity,
    integrity,
    lifecycle,
    process,
    sketches,
    stock,
    workforce,
)
from packhouse.plans.raw_stock import stock_mismatches
from packhouse.plans.serving import (
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    DIM_INVENTORY,
    FACT_EVENTS,
    FACT_ORDERS,
    LIFECYCLE,
    DerivedTable,
)
from packhouse.sources.warehouse import Warehouse

# Lookback window for the backlog report and the forecast's training data.
LOOKBACK_PERIOD = timedelta(weeks=26)

# Orders up to this age are scored. The shipping models train on older orders, whose outcome is known.
NEW_ORDER_AGE = timedelta(days=14)


def reports(run_time: datetime) -> dict[str, Callable[[Warehouse], DataFrame]]:
    """Return all report definitions as of ``run_time``, keyed by name."""
    today = run_time.date()
    this_hour = run_time.replace(minute=0, second=0, microsecond=0)
    cutoff_date = today - NEW_ORDER_AGE
    durations = DerivedTable(lifecycle.stage_durations, LIFECYCLE)
    return {
        "integrity_audit": DerivedTable(
            integrity.audit, FACT_ORDERS, FACT_EVENTS, DIM_CUSTOMERS, DIM_EMPLOYEES
        ),
        "overdue_orders": DerivedTable(
            lifecycle.overdue_orders, FACT_ORDERS, FACT_EVENTS, report_time=run_time
        ),
        "daily_backlog": DerivedTable(
            lifecycle.daily_backlog,
            LIFECYCLE,
            first_day=today - LOOKBACK_PERIOD,
            last_day=today,
        ),
        "sla_breakdown": DerivedTable(
            lifecycle.sla_breakdown, FACT_ORDERS, FACT_EVENTS
        ),
        "bottlenecks": DerivedTable(process.bottlenecks, LIFECYCLE),
        "stage_durations": durations,
        "stage_percentiles": DerivedTable(sketches.stage_percentiles, durations),
        "stage_transitions": DerivedTable(process.stage_transitions, FACT_EVENTS),
        "stage_outlook": DerivedTable(process.stage_outlook, FACT_EVENTS),
        "broken_sequences": DerivedTable(conformance.broken_sequences, FACT_EVENTS),
        "unchecked_shipments": DerivedTable(
            conformance.unchecked_shipments, FACT_EVENTS
        ),
        "hub_scorecard": DerivedTable(
            workforce.hub_scorecard, FACT_EVENTS, DIM_EMPLOYEES
        ),
        "picker_error_rates": DerivedTable(workforce.picker_error_rates, FACT_EVENTS),
        "work_by_role": DerivedTable(
            history.work_by_role_of_the_day, FACT_EVENTS, DIM_EMPLOYEES
        ),
        "reorder_list": DerivedTable(stock.reorder_list, DIM_INVENTORY),
        "overreserved_stock": stock_mismatches,
        "orders_with_customer": DerivedTable(
            history.orders_with_customer_of_the_day, FACT_ORDERS, DIM_CUSTOMERS
        ),
        "segment_moves": DerivedTable(history.segment_moves, DIM_CUSTOMERS),
        "identity_groups": DerivedTable(identity.identity_groups, DIM_CUSTOMERS),
        "active_customers": DerivedTable(sketches.active_customers, FACT_ORDERS),
        "value_clusters": DerivedTable(
            customer_value.value_clusters, FACT_ORDERS, as_of=today
        ),
        "late_shipment_risk": DerivedTable(
            shipping.late_shipment_risk,
            FACT_ORDERS,
            FACT_EVENTS,
            first_new_day=cutoff_date,
        ),
        "hours_to_ship": DerivedTable(
            shipping.hours_to_ship, FACT_ORDERS, FACT_EVENTS, first_new_day=cutoff_date
        ),
        "throughput_forecast": DerivedTable(
            forecast.forecast_throughput,
            FACT_EVENTS,
            learn_from=this_hour - LOOKBACK_PERIOD,
            start=this_hour,
        ),
        "employee_outliers": DerivedTable(
            outliers.employee_outliers, FACT_EVENTS, DIM_EMPLOYEES
        ),
        "failure_causes": DerivedTable(
            themes.failure_causes, FACT_EVENTS, DIM_EMPLOYEES
        ),
    }


def run_report(warehouse: Warehouse, name: str, run_time: datetime) -> DataFrame:
    """Run a report on the current gold tables, overwrite ``reports/<name>`` and return the written rows."""
    return warehouse.report(name).replace(reports(run_time)[name](warehouse))
