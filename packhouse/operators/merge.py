"""Keyed upsert logic for applying a batch of changes to a silver table."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.entities import CUSTOMERS, EMPLOYEES, EVENTS, INVENTORY, ORDERS, Entity
from packhouse.functions.arithmetic import total
from packhouse.functions.clock import moment
from packhouse.operators.joins import lookup_join, union_all
from packhouse.operators.quality import (
    RULES,
    EntityReader,
    Rule,
    ValueRule,
    first_seen_ids,
)
from packhouse.operators.sieve import apply_bloom_filter
from packhouse.sources.scratch import Materializer, materialize

ARRIVAL_ORDER = ("loaded_at", "change_id")


@dataclass(frozen=True)
class MergePolicy:
    """Per-entity settings for how incremental changes are handled differently from the full load."""

    # Columns to update when the id already exists. None replaces the entire row.
    updated_columns: tuple[str, ...] | None = None
    # Full-load validation rules that are skipped for changes, unless the merge is strict.
    waived_rules: tuple[str, ...] = ()
    extra_rules: tuple[Rule, ...] = ()


POLICIES = {
    CUSTOMERS: MergePolicy(),
    EMPLOYEES: MergePolicy(),
    INVENTORY: MergePolicy(
        extra_rules=(ValueRule("inventory_id", "inventory_id IS NOT NULL"),)
    ),
    ORDERS: MergePolicy(
        ("customer_id", "order_value", "status"), waived_rules=("order_id", "dates")
    ),
    EVENTS: MergePolicy(("event_type", "event_time"), waived_rules=("event_time",)),
}


def change_rules(entity: Entity, strict: bool = False) -> tuple[Rule, ...]:
    """Return the validation rules for an entity's changes. With ``strict``, no full-load rule is waived."""
    policy = POLICIES[entity]
    enforced_rules = (
        rule for rule in RULES[entity] if strict or rule.name not in policy.waived_rules
    )
    return (*policy.extra_rules, *enforced_rules)


def build_upsert_rows(
    entity: Entity,
    existing: DataFrame,
    changes: DataFrame,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Build the upsert rows for each id in the valid ``changes``, as if applied sequentially in due order.

    ``existing`` holds the current silver rows for those ids only. A deferred change is applied at the start
    of the load given by ``due_at``. Changes with a null id never match and are all inserted.

    Only two changes per id matter: the first supplies the inserted record and the last supplies the updated
    values. Both come from an aggregation, so hot keys are partially aggregated before the shuffle.
    """
    key = entity.key
    updated_columns = POLICIES[entity].updated_columns
    if updated_columns is not None:
        # Partial updates reuse these rows several times, and computing them may require a table scan.
        existing = materializer(existing)
    overwritten_columns = updated_columns or entity.attributes
    preserved_columns = [
        column for column in entity.attributes if column not in overwritten_columns
    ]
    null_key_changes = changes.filter(F.isnull(key)).withColumns(
        {"known_since": F.col("loaded_at"), "is_update": F.lit(False)}
    )
    keyed_changes = changes.filter(F.isnotnull(key)).withColumn(
        "turn", F.struct("due_at", *ARRIVAL_ORDER)
    )

    latest_values = F.max_by(F.struct(*overwritten_columns), "turn").alias("last")
    # Existing rows have a null sort key ("turn"). They only indicate that the id exists and when it was first seen.
    key_exists = F.bool_or(F.isnull("turn"))
    records = (
        union_all([keyed_changes, existing.select(key, "known_since")])
        .groupBy(key)
        .agg(
            F.min_by(F.struct(key, *preserved_columns), "turn").alias("first"),
            latest_values,
            F.when(key_exists, F.min("known_since"))
            .otherwise(F.min_by("loaded_at", "turn"))
            .alias("known_since"),
            key_exists.alias("is_update"),
        )
        .select("first.*", "last.*", "known_since", "is_update")
    )
    if updated_columns is None:
        upsert_dfs = [records, null_key_changes]
    else:
        updates = (
            apply_bloom_filter(keyed_changes, existing, [key])
            .groupBy(key)
            .agg(latest_values)
            .select(key, "last.*")
        )
        updated = lookup_join(
            existing.drop(*overwritten_columns), updates, key, "inner"
        ).withColumn("is_update", F.lit(True))
        upsert_dfs = [records.filter("NOT is_update"), updated, null_key_changes]
    return union_all(df.to(entity.silver_schema) for df in upsert_dfs)


def flag_outdated_changes(
    entity: Entity, validated: DataFrame, applied: DataFrame
) -> DataFrame:
    """Add ``outdated`` to ``failed_rules`` for changes that arrived before an ``applied`` change with the same id."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    latest_applied = applied.groupBy(entity.key).agg(
        F.max(arrival_order).alias("latest")
    )
    failed_rules = F.when(
        arrival_order < F.col("latest"), F.array_append("failed_rules", "outdated")
    )
    joined = lookup_join(validated, latest_applied, entity.key)
    return joined.withColumn(
        "failed_rules", failed_rules.otherwise(F.col("failed_rules"))
    ).drop("latest")


def find_orphan_events(validated_events: DataFrame) -> DataFrame:
    """Return event changes that fail validation only on parents that may arrive late; ``missing`` says which."""
    failed_rules = F.col("failed_rules")
    fails_only_foreign_keys = (F.size(failed_rules) > 0) & (
        F.size(F.array_except(failed_rules, F.lit(["order", "employee"]))) == 0
    )
    return (
        validated_events.filter(
            fails_only_foreign_keys
            & F.col("order_id").isNotNull()
            & F.col("employee_id").isNotNull()
        )
        .withColumn(
            "missing",
            F.when(F.size(failed_rules) > 1, "both").otherwise(failed_rules[0]),
        )
        .drop("failed_rules")
    )


def with_release_time(orphan_events: DataFrame, read_parent: EntityReader) -> DataFrame:
    """Add ``released_at``: the time the event and both its parents had arrived, or null if a parent is missing."""
    joined = orphan_events
    for parent in (ORDERS, EMPLOYEES):
        joined = lookup_join(
            joined,
            first_seen_ids(read_parent(parent), parent.key, f"{parent.name}_since"),
            parent.key,
        )
    order_first_seen = F.col("orders_since")
    employee_first_seen = F.col("employees_since")
    has_both_parents = order_first_seen.isNotNull() & employee_first_seen.isNotNull()
    released_at = F.when(
        has_both_parents,
        F.greatest(order_first_seen, employee_first_seen, F.col("loaded_at")),
    )
    return joined.select(*orphan_events.columns, released_at.alias("released_at"))


def pending_changes(
    read_raw: EntityReader,
    read_changes: EntityReader,
    watermarks: Mapping[Entity, datetime],
) -> DataFrame:
    """Count pending changes and new ids per entity and load, for loads after that entity's watermark."""

    def get_key_occurrences(entity: Entity) -> DataFrame:
        occurrences = union_all(
            [
                read_raw(entity).select(entity.key),
                read_changes(entity).select(entity.key, "loaded_at"),
            ]
        )
        return occurrences.select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("id"),
            # The full load and all consumed loads get a null timestamp, so they group together and sort first.
            F.when(
                F.col("loaded_at") > moment(watermarks[entity]), F.col("loaded_at")
            ).alias("loaded_at"),
        )

    has_id = F.col("id").isNotNull()
    is_first_occurrence = (
        F.row_number().over(Window.partitionBy("entity", "id").orderBy("loaded_at"))
        == 1
    )
    return (
        union_all(map(get_key_occurrences, watermarks))
        .groupBy("entity", "id", "loaded_at")
        .agg(F.count("*").alias("rows"))
        .withColumn("is_new", has_id & is_first_occurrence)
        .filter(F.col("loaded_at").isNotNull())
        .groupBy("entity", "loaded_at")
        .agg(
            F.sum("rows").alias("changes"),
            total(F.when(~has_id, F.col("rows"))).alias("null_ids"),
            F.count("id").alias("distinct_ids"),
            F.count_if("is_new").alias("new_ids"),
        )
    )
