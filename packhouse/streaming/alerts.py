"""Exactly-once alerts, raised as soon as their condition is detected in the change streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.entities import EVENTS, INVENTORY, ORDERS, Entity
from packhouse.functions.clock import hour_boundaries, start_of_day
from packhouse.functions.scans import is_stage
from packhouse.operators.joins import lookup_join, union_all
from packhouse.operators.lifecycle import is_shipped_late
from packhouse.operators.merge import ARRIVAL_ORDER
from packhouse.operators.sequences import with_previous
from packhouse.plans.feeds import Batch, Consumer, Feed, consume
from packhouse.sources.scratch import Workspace
from packhouse.sources.tables import Layout
from packhouse.sources.warehouse import Warehouse

# A shipment more than this many days past its promised ship date is treated as a clock error.
MAX_DAYS_LATE = 30

_SLA_ALERT_SCHEMA = "order_id bigint, promised_ship_date date, ship_time timestamp_ntz, hours_late bigint"
_STOCK_STATE_SCHEMA = "inventory_id bigint, seen struct<loaded_at: timestamp_ntz, change_id: bigint>, was_low boolean"
_STOCK_ALERT_SCHEMA = (
    "change_id bigint, loaded_at timestamp_ntz, inventory_id bigint, sku_id string, warehouse_id string, "
    "on_hand_qty int, reorder_level int"
)
_SLA_INPUT_SCHEMA = "order_id bigint, promised_ship_date date, ship_time timestamp_ntz"


def raise_sla_alerts(
    warehouse: Warehouse, feed: Feed, every: str | None = None
) -> DataFrame:
    """Append SLA breaches detected in order and event changes to ``live/sla_alerts`` and return that table.

    Either side of the join may arrive first, with unbounded delay. Distinct promised dates and shipments are
    stored as state. Each batch joins only its new rows against that state, which prevents duplicate alerts.
    """
    state_table = warehouse.live(
        "promises_and_shipments", _SLA_INPUT_SCHEMA, Layout(sorted_by=["order_id"])
    )
    alerts = warehouse.live("sla_alerts", _SLA_ALERT_SCHEMA)

    def extract_sla_inputs(entity: Entity, changes: DataFrame) -> DataFrame:
        if entity == ORDERS:
            return changes.select("order_id", "promised_ship_date").dropna()
        return (
            changes.filter(is_stage("ship"))
            .select("order_id", F.col("event_time").alias("ship_time"))
            .dropna()
        )

    def process_batch(batch: Batch) -> None:
        inputs = union_all(
            extract_sla_inputs(*item) for item in batch.changes.items()
        ).to(state_table.read().schema)
        new_rows = state_table.append(
            inputs.subtract(state_table.read_matching(inputs, *inputs.columns)),
            batch.step,
        )
        state = state_table.read_matching(new_rows, "order_id")
        alerts.append(
            _find_sla_breaches(new_rows, state)
            .union(_find_sla_breaches(state, new_rows))
            .distinct(),
            batch.step,
        )

    consume(
        Consumer(warehouse, "sla_alerts", [ORDERS, EVENTS]), feed, process_batch, every
    )
    return alerts.read()


def _find_sla_breaches(promises: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return late shipments. A date bucket in the join key limits each shipment to its order's nearby promised dates."""

    def date_bucket(day: Column) -> Column:
        return F.floor(F.unix_date(day) / MAX_DAYS_LATE)

    due_date = F.col("promised_ship_date")
    ship_time = F.col("ship_time")
    due = promises.filter(due_date.isNotNull()).select(
        "order_id",
        due_date,
        F.explode(F.array(date_bucket(due_date), date_bucket(due_date) + 1)).alias(
            "period"
        ),
    )
    shipped = shipments.filter(ship_time.isNotNull()).select(
        "order_id", ship_time, date_bucket(ship_time.cast("date")).alias("period")
    )
    is_plausible = ship_time <= start_of_day(due_date) + F.lit(
        timedelta(days=MAX_DAYS_LATE)
    )
    breaches = lookup_join(
        shipped,
        due,
        ["order_id", "period"],
        "inner",
        condition=is_shipped_late() & is_plausible,
    )
    hours_late = hour_boundaries(
        "CAST(promised_ship_date AS timestamp_ntz)", "ship_time"
    )
    return breaches.select(
        "order_id", due_date, ship_time, hours_late.alias("hours_late")
    )


def raise_low_stock_alerts(
    warehouse: Warehouse, feed: Feed, every: str | None = None
) -> DataFrame:
    """Append to ``live/low_stock_alerts`` each stock change that takes its record below the reorder level.

    A record alerts again only after it has recovered. Its last state is stored, after the alerts so that a replay
    still sees the state before. Changes of a belated load that are no newer than that state raise nothing, and are
    kept in ``audit/outdated_stock_readings``. Returns the alerts.
    """
    state_table = warehouse.live(
        "stock_states", _STOCK_STATE_SCHEMA, Layout(["inventory_id"], ["inventory_id"])
    )
    alerts = warehouse.live("low_stock_alerts", _STOCK_ALERT_SCHEMA)
    columns = alerts.read().columns
    arrival_order = F.struct(*ARRIVAL_ORDER)

    def process_batch(batch: Batch) -> None:
        readings = batch.changes[INVENTORY].dropna(
            subset=["inventory_id", "on_hand_qty", "reorder_level"]
        )
        joined = lookup_join(
            readings,
            state_table.read_matching(readings, "inventory_id"),
            "inventory_id",
        )
        is_newer = F.col("seen").isNull() | (arrival_order > F.col("seen"))
        latest_load = state_table.notes().get("newest_load", "")
        if batch.first_load.isoformat() <= latest_load:
            warehouse.audit("outdated_stock_readings").append(
                joined.filter(~is_newer).select(*columns), batch.step
            )

        levels = joined.filter(is_newer).withColumn(
            "is_low", F.col("on_hand_qty") < F.col("reorder_level")
        )
        became_low = F.col("is_low") & ~F.coalesce("previous", "was_low", F.lit(False))
        with Workspace(warehouse.spark) as workspace:
            new_alerts = with_previous(
                levels, "inventory_id", ARRIVAL_ORDER, "is_low", keep=workspace.keep
            ).filter(became_low)
            alerts.append(new_alerts.select(*columns), batch.step)
        new_states = levels.groupBy("inventory_id").agg(
            F.max(arrival_order).alias("seen"),
            F.max_by("is_low", arrival_order).alias("was_low"),
        )
        state_table.upsert(
            new_states,
            batch.step,
            newest_load=max(latest_load, batch.last_load.isoformat()),
        )

    consume(
        Consumer(warehouse, "low_stock_alerts", [INVENTORY]), feed, process_batch, every
    )
    return alerts.read()
