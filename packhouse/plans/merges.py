"""Incremental merges into silver: validate changes, log the results and upsert the valid rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    EVENTS,
    INVENTORY,
    ORDERS,
    Entity,
)
from packhouse.functions.arithmetic import total
from packhouse.functions.clock import moment
from packhouse.operators import merge, quality
from packhouse.operators.joins import union_all
from packhouse.plans.feeds import Batch, Changes, Consumer, Feed, consume
from packhouse.plans.silver import change_log, event_orders
from packhouse.session import map_concurrently
from packhouse.sources.scratch import Workspace
from packhouse.sources.tables import StagedWrite, Step, Table
from packhouse.sources.warehouse import Warehouse

# Entities in the same level are independent of each other and depend only on earlier levels.
_DEPENDENCY_LEVELS = ((CUSTOMERS, EMPLOYEES, INVENTORY), (ORDERS,), (EVENTS,))


@dataclass(frozen=True)
class MergeOptions:
    # Validate changes against all full-load rules, so silver keeps the data quality of its initial build.
    strict: bool = False
    # Buffer events that arrive before their order or employee and merge them later, instead of dropping them.
    hold_orphans: bool = False


def run_merges(
    warehouse: Warehouse,
    feed: Feed,
    entities: Sequence[Entity] = ENTITIES,
    options: MergeOptions = MergeOptions(),
    every: str | None = None,
) -> None:
    """Merge new changes for ``entities`` into silver, parents first.

    A backlog of loads is merged in one pass per table, with the same result as merging each load in turn.
    """
    ordered_entities = sorted(entities, key=ENTITIES.index)

    def merge_batch(batch: Batch) -> None:
        valid_changes = validate_batch(warehouse, batch, options)
        writes = map_concurrently(
            warehouse.spark,
            lambda e: stage_merge(warehouse, e, valid_changes, batch.step),
            valid_changes,
        )
        for staged_write in writes.values():
            staged_write.commit()

    consume(Consumer(warehouse, "merges", ordered_entities), feed, merge_batch, every)


def validate_batch(
    warehouse: Warehouse, batch: Batch, options: MergeOptions
) -> Changes:
    """Log each change with its failed rules and return those to merge, with their effective load time in ``due_at``.

    A parent must exist in silver or arrive in time as a valid change in this batch. A change is ``outdated`` if a later
    one was already applied to its key. A replay reuses the logged results, even if silver has changed since.
    """
    changes, step = dict(batch.changes), batch.step
    hold_orphans = options.hold_orphans or _orphans_table(warehouse).has_taken(step)
    if hold_orphans and EVENTS not in changes and _orphans_table(warehouse).exists():
        changes[EVENTS] = (
            change_log(warehouse, EVENTS).read().drop("failed_rules").limit(0)
        )
    validated: dict[Entity, DataFrame] = {}

    def validate_entity(entity: Entity) -> DataFrame:
        log = change_log(warehouse, entity)
        if other_writers := log.writers() - {step.writer}:
            raise RuntimeError(
                f"{entity.name} are merged by {other_writers}; a second stream would repeat its changes"
            )
        rules = merge.change_rules(entity, options.strict)
        parents = _build_parent_lookup(changes[entity], warehouse, validated)
        return log_checked_changes(
            log,
            entity,
            quality.validate_changes(changes[entity], rules, parents),
            batch,
        )

    for level in _DEPENDENCY_LEVELS:
        validated |= map_concurrently(
            warehouse.spark, validate_entity, [e for e in level if e in changes]
        )

    valid_changes = {
        entity: df.filter(quality.is_valid()).withColumn("due_at", F.col("loaded_at"))
        for entity, df in validated.items()
    }
    if EVENTS in validated and hold_orphans:
        released_df = _retry_orphans(warehouse, validated, step)
        valid_changes[EVENTS] = union_all(
            [
                valid_changes[EVENTS],
                released_df.withColumnRenamed("released_at", "due_at"),
            ]
        )
    return valid_changes


def log_checked_changes(
    log: Table, entity: Entity, validated_df: DataFrame, batch: Batch
) -> DataFrame:
    """Append validated changes to ``log`` and return them, flagged ``outdated`` if it has a later valid change."""
    latest_load = datetime.fromisoformat(
        log.notes().get("newest_load", datetime.min.isoformat())
    )
    if batch.first_load <= latest_load:
        later_changes_df = log.read().filter(
            quality.is_valid() & (F.col("loaded_at") >= moment(batch.first_load))
        )
        validated_df = merge.flag_outdated_changes(
            entity, validated_df, later_changes_df
        )
    return log.append(
        validated_df,
        batch.step,
        newest_load=max(latest_load, batch.last_load).isoformat(),
    )


def _build_parent_lookup(
    child_df: DataFrame, warehouse: Warehouse, validated: Changes
) -> quality.EntityReader:
    """Return a reader of parent keys and ``known_since``: silver rows ``child_df`` references, plus valid changes."""

    def read_parent_keys(entity: Entity) -> DataFrame:
        existing_df = (
            warehouse.silver(entity)
            .read_matching(child_df, entity.key)
            .select(entity.key, "known_since")
        )
        if entity not in validated:
            return existing_df
        return existing_df.union(
            validated[entity].filter(quality.is_valid()).select(entity.key, "loaded_at")
        )

    return read_parent_keys


def stage_merge(
    warehouse: Warehouse, entity: Entity, valid_changes: Changes, step: Step
) -> StagedWrite:
    """Stage the silver upsert for the changes returned by ``validate_batch``."""
    table = warehouse.silver(entity)
    changes_df = valid_changes[entity]
    index = event_orders(warehouse)

    def stage_upsert(existing_df: DataFrame) -> StagedWrite:
        upsert_df = merge.build_upsert_rows(
            entity, existing_df, changes_df, scratch.keep
        )
        return table.draft_upsert(
            upsert_df, step, updates="is_update", inserts_apart=True
        )

    with Workspace(warehouse.spark) as scratch:
        if entity != EVENTS or not index.exists():
            return stage_upsert(table.read_matching(changes_df, entity.key))
        key_pairs_df = scratch.keep(index.read_matching(changes_df, "event_id"))
        staged_write = stage_upsert(
            table.read_matching(key_pairs_df, "order_id", "event_id")
        )
    # It is safe to update the index before silver commits: an extra key pair matches no rows.
    index.append(
        staged_write.rows.filter("NOT is_update")
        .select("event_id", "order_id")
        .dropna(),
        step,
    )
    return staged_write


def _orphans_table(warehouse: Warehouse) -> Table:
    schema = (
        f"{EVENTS.change_schema.toDDL()}, missing string, released_at timestamp_ntz"
    )
    return warehouse.audit("orphan_events", schema)


def read_orphan_events(warehouse: Warehouse) -> DataFrame:
    """Return event changes buffered because of a missing parent. ``released_at`` is null for those still pending."""
    return _orphans_table(warehouse).read()


def _retry_orphans(warehouse: Warehouse, validated: Changes, step: Step) -> DataFrame:
    """Buffer the orphan events in ``validated`` and return all buffered events whose parents have now arrived."""
    is_released = F.col("released_at").isNotNull()
    pending_df = union_all(
        [
            read_orphan_events(warehouse)
            .filter(~is_released)
            .drop("released_at")
            .withColumn("is_new", F.lit(False)),
            merge.find_orphan_events(validated[EVENTS]).withColumn(
                "is_new", F.lit(True)
            ),
        ]
    )
    retried_df = merge.with_release_time(
        pending_df, _build_parent_lookup(pending_df, warehouse, validated)
    )
    upsert_df = retried_df.filter(is_released | F.col("is_new")).drop("is_new")
    return _orphans_table(warehouse).upsert(upsert_df, step).filter(is_released)


def get_last_consumed_load_time(warehouse: Warehouse, entity: Entity) -> datetime:
    """Return the time of the latest load consumed for ``entity``, or ``datetime.min`` if there is none."""
    return (
        change_log(warehouse, entity).read().agg(F.max("loaded_at")).first()[0]
        or datetime.min
    )


def merge_report(
    warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count the received, rejected, inserted and updated changes per entity and load.

    Each insert corresponds to one silver row tagged with its load time. A buffered orphan event counts as
    rejected until it is released.
    """

    def build_measures(entity: Entity) -> DataFrame:
        one = F.lit(1)
        received_df = change_log(warehouse, entity).read()
        inserted_df = (
            warehouse.silver(entity).read().filter(F.col("known_since").isNotNull())
        )
        measure_dfs = [
            received_df.select(
                "loaded_at",
                one.alias("received"),
                quality.is_valid().cast("int").alias("accepted"),
            ),
            inserted_df.select(
                F.col("known_since").alias("loaded_at"), one.alias("inserted")
            ),
        ]
        if entity == EVENTS:
            released_df = read_orphan_events(warehouse).filter(
                F.col("released_at").isNotNull()
            )
            measure_dfs.append(released_df.select("loaded_at", one.alias("accepted")))
        return union_all(measure_dfs).withColumn("entity", F.lit(entity.name))

    received = total("received")
    accepted = total("accepted")
    inserted = total("inserted")
    return (
        union_all(map(build_measures, entities))
        .groupBy("entity", "loaded_at")
        .agg(
            received.alias("received"),
            (received - accepted).alias("rejected"),
            inserted.alias("inserted"),
            (accepted - inserted).alias("updated"),
        )
    )


def rejection_report(
    warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count the changes that failed validation on arrival, and their distinct keys, per entity, load and rule."""

    def read_rule_failures(entity: Entity) -> DataFrame:
        received_df = change_log(warehouse, entity).read()
        return received_df.select(
            F.lit(entity.name).alias("entity"),
            "loaded_at",
            F.explode("failed_rules").alias("rule_name"),
            F.col(entity.key).alias("id"),
        )

    return (
        union_all(map(read_rule_failures, entities))
        .groupBy("entity", "loaded_at", "rule_name")
        .agg(F.count("*").alias("changes"), F.count_distinct("id").alias("ids"))
    )
