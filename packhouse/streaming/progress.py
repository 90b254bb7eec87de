"""Stage timestamps per order, updated incrementally from events that may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.entities import EVENTS, Entity
from packhouse.functions.scans import STAGES, is_timestamped_scan
from packhouse.operators.csv_records import LOAD_KINDS
from packhouse.operators.joins import semi_join
from packhouse.operators.lifecycle import STAGE_TIMES, first_stage_times
from packhouse.operators.quality import RULES, EntityReader, filter_valid_rows
from packhouse.plans.feeds import Batch, Consumer, Feed, consume
from packhouse.sources.tables import Layout
from packhouse.sources.warehouse import Warehouse

_SCHEMA = (
    "order_id bigint, "
    + "".join(f"{name} timestamp_ntz, " for name in STAGE_TIMES)
    + "last_event_time timestamp_ntz, furthest_stage string"
)


def track_order_progress(
    warehouse: Warehouse,
    feed: Feed,
    parents: EntityReader,
    kinds: Sequence[str] = LOAD_KINDS,
    every: str | None = None,
) -> DataFrame:
    """Update ``live/order_progress`` from events that pass the silver quality rules and return that table.

    An order can receive another event at any time, so the table itself holds the state: each batch merges its
    events with the existing rows of the affected orders and upserts only those rows.
    """
    table = warehouse.live(
        "order_progress", _SCHEMA, Layout(["order_id"], ["order_id"])
    )

    def process_batch(batch: Batch) -> None:
        scans = batch.changes[EVENTS].filter(is_timestamped_scan())

        def read_parents(parent: Entity) -> DataFrame:
            return semi_join(parents(parent), scans, parent.key)

        existing = table.read_matching(scans, "order_id")
        table.upsert(
            _update_order_progress(
                existing, filter_valid_rows(scans, RULES[EVENTS], read_parents)
            ),
            batch.step,
        )

    consume(
        Consumer(warehouse, "order_progress", [EVENTS], kinds),
        feed,
        process_batch,
        every,
    )
    return table.read()


def _update_order_progress(existing: DataFrame, scans: DataFrame) -> DataFrame:
    updates = scans.groupBy("order_id").agg(
        *first_stage_times(), F.max("event_time").alias("last_event_time")
    )
    reached_stages = [
        F.when(F.col(column).isNotNull(), stage)
        for stage, column in zip(STAGES, STAGE_TIMES)
    ]
    return (
        updates.unionByName(existing.drop("furthest_stage"))
        .groupBy("order_id")
        .agg(
            *[F.min(column).alias(column) for column in STAGE_TIMES],
            F.max("last_event_time").alias("last_event_time"),
        )
        .withColumn("furthest_stage", F.coalesce(*reversed(reached_stages)))
    )
