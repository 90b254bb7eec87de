"""Data quality rules for the silver layer, and the operators that apply them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.entities import CUSTOMERS, EMPLOYEES, EVENTS, INVENTORY, ORDERS, Entity
from packhouse.functions.clock import moment
from packhouse.functions.labels import matching_names
from packhouse.functions.scans import STAGES
from packhouse.operators.joins import semi_join, lookup_join, deduplicate
from packhouse.sources.scratch import Materializer

# Returns the DataFrame for a given entity, for example ``Extract.raw``.
EntityReader = Callable[[Entity], DataFrame]


@dataclass(frozen=True)
class ValueRule:
    """A row-level SQL predicate. A null result counts as a failure."""

    name: str
    condition: str


@dataclass(frozen=True)
class ForeignKeyRule:
    """A referential integrity check: the record must reference an existing ``parent`` record."""

    name: str
    parent: Entity


Rule = ValueRule | ForeignKeyRule

RULES: dict[Entity, tuple[Rule, ...]] = {
    CUSTOMERS: (ValueRule("customer_id", "customer_id IS NOT NULL"),),
    EMPLOYEES: (
        ValueRule("employee_id", "employee_id IS NOT NULL"),
        ValueRule("shift", "shift_start <= shift_end"),
    ),
    INVENTORY: (ValueRule("reserved", "reserved_qty <= on_hand_qty"),),
    ORDERS: (
        ValueRule("order_id", "order_id IS NOT NULL"),
        ForeignKeyRule("customer", CUSTOMERS),
        ValueRule("order_value", "order_value >= 0"),
        ValueRule("item_count", "item_count >= 1"),
        ValueRule("dates", "order_date <= promised_ship_date"),
    ),
    EVENTS: (
        ForeignKeyRule("order", ORDERS),
        ForeignKeyRule("employee", EMPLOYEES),
        ValueRule("event_type", f"event_type IN {STAGES}"),
        ValueRule("event_time", "event_time IS NOT NULL"),
    ),
}


def meets_value_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for records that pass every ``ValueRule`` in ``rules``."""
    return F.expr(
        " AND ".join(
            f"({rule.condition})" for rule in rules if isinstance(rule, ValueRule)
        )
    )


def is_valid() -> Column:
    """Return a predicate that is true for validated rows with no failed rules."""
    return F.size("failed_rules") == 0


def filter_valid_rows(
    df: DataFrame, rules: Sequence[Rule], read_parent: EntityReader
) -> DataFrame:
    """Return the rows that pass all rules. Unlike ``check``, this allows predicate pushdown of the value rules."""
    df = df.filter(meets_value_rules(rules))
    for rule in rules:
        if isinstance(rule, ForeignKeyRule):
            df = semi_join(df, read_parent(rule.parent), rule.parent.key)
    return df


def clean(entity: Entity, read_raw: EntityReader) -> DataFrame:
    """Return the deduplicated valid records of a full load. An invalid parent still satisfies a foreign key."""
    return deduplicate(filter_valid_rows(read_raw(entity), RULES[entity], read_raw))


def check(entity: Entity, read_raw: EntityReader) -> DataFrame:
    """Deduplicate and validate a full load, listing the rules each record fails in ``failed_rules``."""
    return validate_rows(read_raw(entity).distinct(), RULES[entity], read_raw)


def validate_rows(
    df: DataFrame, rules: Sequence[Rule], read_parent: EntityReader
) -> DataFrame:
    """Add ``failed_rules``: the names of the ``rules`` each row fails, in the given order."""

    def get_parent_ids(parent: Entity, column: str) -> DataFrame:
        return (
            read_parent(parent)
            .select(parent.key)
            .distinct()
            .withColumn(column, F.lit(True))
        )

    return _with_failed_rules(
        df, rules, get_parent_ids, lambda parent_exists: parent_exists
    )


def validate_stored_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    read_parent: EntityReader,
    materializer: Materializer,
) -> DataFrame:
    """Validate materialized rows like ``validate_rows``, but shuffle only their distinct foreign keys.

    Orphan ids are materialized so that Spark knows their size and broadcasts them unless there are too many.
    """

    def find_orphan_ids(parent: Entity, column: str) -> DataFrame:
        referenced_ids = df.select(parent.key, F.lit(True).alias(column))
        ids = referenced_ids.union(read_parent(parent).select(parent.key, F.lit(False)))
        return materializer(
            ids.groupBy(parent.key).agg(F.bool_and(column).alias(column)).filter(column)
        )

    return _with_failed_rules(
        df, rules, find_orphan_ids, lambda is_orphan: f"{is_orphan} IS NULL"
    )


def validate_changes(
    changes: DataFrame, rules: Sequence[Rule], read_parent: EntityReader
) -> DataFrame:
    """Add ``failed_rules`` to ``changes``, checking foreign keys as of each change's load time.

    ``read_parent`` returns ids with ``known_since``, so any number of loads can be validated in one pass.
    """

    def get_parent_ids(parent: Entity, column: str) -> DataFrame:
        return first_seen_ids(read_parent(parent), parent.key, column)

    return _with_failed_rules(
        changes, rules, get_parent_ids, lambda first_seen: f"{first_seen} <= loaded_at"
    )


def first_seen_ids(records: DataFrame, key: str, output_column: str) -> DataFrame:
    """Return each distinct ``key`` in ``records`` with its earliest load time in ``output_column``.

    Full-load records have a null ``known_since`` and are treated as having always existed.
    """
    return records.groupBy(key).agg(
        F.min(F.coalesce("known_since", moment(datetime.min))).alias(output_column)
    )


def _with_failed_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    build_lookup: Callable[[Entity, str], DataFrame],
    build_parent_condition: Callable[[str], str],
) -> DataFrame:
    joined, failure_conditions = df, {}
    for rule in rules:
        if isinstance(rule, ForeignKeyRule):
            lookup_column = f"_{rule.name}"
            joined = lookup_join(
                joined, build_lookup(rule.parent, lookup_column), rule.parent.key
            )
            condition = f"{rule.parent.key} IS NOT NULL AND {build_parent_condition(lookup_column)}"
        else:
            condition = rule.condition
        failure_conditions[rule.name] = f"({condition}) IS NOT TRUE"
    failed_names = matching_names(
        {name: F.expr(condition) for name, condition in failure_conditions.items()}
    )
    # Most rows pass every rule, so use a constant empty array instead of building one per row.
    failed_rules = F.when(
        F.expr(" OR ".join(failure_conditions.values())), failed_names
    ).otherwise(F.array())
    return joined.select(df["*"], failed_rules.alias("failed_rules"))


def rule_report(validated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count the ``validated`` rows that fail it and those that fail only that rule."""
    rule_stats = []
    for rule in rules:
        fails_rule = F.array_contains("failed_rules", rule.name)
        rule_stats.append(
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                F.count("*").alias("checked_rows"),
                F.count_if(fails_rule).alias("failed_rows"),
                F.count_if(fails_rule & (F.size("failed_rules") == 1)).alias(
                    "sole_failures"
                ),
            )
        )
    return validated.agg(F.array(*rule_stats).alias("rules")).select(F.inline("rules"))
