"""Integrity checks for the published star schema. Parquet enforces no constraints, so violations are counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.entities import CUSTOMERS, EMPLOYEES, EVENTS, ORDERS
from packhouse.operators.history import DIMENSIONS, Dimension
from packhouse.operators.joins import lookup_join, union_all
from packhouse.operators.quality import (
    RULES,
    ValueRule,
    validate_stored_rows,
    rule_report,
)
from packhouse.sources.scratch import materialize

HISTORY_RULES = (
    ValueRule("surrogate_key", "key_holders = 1"),
    ValueRule("only_last_active", "is_active = (next_start IS NULL)"),
    ValueRule("no_gap", "end_date <=> next_start"),
    ValueRule("dates", "end_date IS NULL OR effective_date <= end_date"),
)


def audit(
    orders: DataFrame, events: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """For each entity and rule, count the gold rows that violate it and those that violate only that rule.

    Facts are validated against all full-load rules, with foreign keys resolved in gold. Some violations are expected:
    merges skip some rules, and the initial build retains events of rejected orders. The counts show how many
    rows dashboard joins will drop. Dimensions are validated against ``HISTORY_RULES``.
    """
    gold = {ORDERS: orders, EVENTS: events, CUSTOMERS: customers, EMPLOYEES: employees}
    checks = {fact: (gold[fact], RULES[fact]) for fact in (ORDERS, EVENTS)}
    checks |= {
        dim.entity: (_with_validation_columns(dim, gold[dim.entity]), HISTORY_RULES)
        for dim in DIMENSIONS
    }
    reports = {
        entity: rule_report(
            validate_stored_rows(df, rules, gold.get, materialize), rules
        )
        for entity, (df, rules) in checks.items()
    }
    return union_all(
        report.select(F.lit(entity.name).alias("entity"), "*")
        for entity, report in reports.items()
    )


def _with_validation_columns(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Add the next version's effective date and the number of versions sharing each surrogate key."""
    next_start = F.lead("effective_date").over(
        Window.partitionBy(dimension.entity.key).orderBy("version_no")
    )
    key_counts = versions.groupBy(dimension.surrogate_key).agg(
        F.count("*").alias("key_holders")
    )
    return lookup_join(
        versions.withColumn("next_start", next_start),
        key_counts,
        dimension.surrogate_key,
    )
