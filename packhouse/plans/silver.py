"""Initial silver build: deduplicate the full load and split it into valid and rejected records."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.entities import ENTITIES, EVENTS, Entity
from packhouse.operators import quality
from packhouse.operators.joins import union_all
from packhouse.operators.quality import EntityReader
from packhouse.session import run_concurrently
from packhouse.sources.scratch import Workspace
from packhouse.sources.tables import Table
from packhouse.sources.warehouse import Warehouse


def rejects_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the table of full-load records that failed validation, with their ``failed_rules``."""
    return warehouse.audit(f"{entity.name}_rejects")


def change_log(
    warehouse: Warehouse, entity: Entity, target: str | None = None
) -> Table:
    """Return the log of all changes received for silver, or another ``target`` table, with their ``failed_rules``."""
    schema = f"{entity.change_schema.toDDL()}, failed_rules array<string>"
    return warehouse.audit(f"{target or entity.name}_changes", schema)


def event_orders(warehouse: Warehouse) -> Table:
    """Return the index of all (``event_id``, ``order_id``) pairs silver may contain, used to locate events by order."""
    return warehouse.table("silver/event_orders")


def read_silver(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the business columns of a silver table."""
    return warehouse.silver(entity).read().select(*entity.columns)


def build_silver(
    warehouse: Warehouse,
    raw: EntityReader,
    entities: Sequence[Entity] = ENTITIES,
    for_small_loads: bool = True,
) -> None:
    """Overwrite the silver and reject tables of ``entities``, writing each pair in a single pass.

    ``for_small_loads`` sorts the tables by key and indexes the events, so a merge reads only the data its load affects.
    Raises ``RuntimeError`` if changes were already merged: they wouldn't be redelivered, so a rebuild would lose them.
    """
    already_merged = [
        entity.name for entity in entities if change_log(warehouse, entity).exists()
    ]
    if already_merged:
        raise RuntimeError(
            f"changes were already merged into {already_merged}; build into a new warehouse instead"
        )

    def index_events() -> None:
        event_orders(warehouse).replace(
            raw(EVENTS).select("event_id", "order_id").dropna()
        )

    def build_entity(entity: Entity) -> None:
        with Workspace(warehouse.spark) as scratch:
            validated_df = quality.validate_stored_rows(
                raw(entity), quality.RULES[entity], raw, scratch.keep
            )
            targets = [
                (warehouse.silver(entity), entity.silver_schema),
                (rejects_table(warehouse, entity), validated_df.schema),
            ]
            flagged_df = validated_df.withColumn(
                "rejected", (~quality.is_valid()).cast("int")
            )
            Table.replace_each(flagged_df, "rejected", targets, sort=for_small_loads)

    jobs = [partial(build_entity, entity) for entity in entities]
    if EVENTS in entities and (for_small_loads or event_orders(warehouse).exists()):
        jobs.append(index_events)
    run_concurrently(warehouse.spark, *jobs)


def silver_report(
    warehouse: Warehouse, raw: EntityReader, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Reconcile the raw row counts of a fresh build with its duplicate, rejected and clean row counts."""

    def count_rows(entity: Entity) -> DataFrame:
        tables = {
            "raw_rows": raw(entity),
            "rejected_rows": rejects_table(warehouse, entity).read(),
            "clean_rows": warehouse.silver(entity).read(),
        }
        origins_df = union_all(
            df.select(F.lit(name).alias("origin")) for name, df in tables.items()
        )
        counts = [F.count_if(F.col("origin") == name).alias(name) for name in tables]
        return origins_df.agg(F.lit(entity.name).alias("entity"), *counts)

    return union_all(map(count_rows, entities)).select(
        "entity",
        "raw_rows",
        (F.col("raw_rows") - F.col("rejected_rows") - F.col("clean_rows")).alias(
            "duplicate_rows"
        ),
        "rejected_rows",
        "clean_rows",
    )
