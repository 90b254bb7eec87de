"""Data profiles of a raw full load before cleaning, covering all five entities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.entities import ENTITIES, EVENTS, ORDERS
from packhouse.operators import profiling, quality
from packhouse.operators.joins import union_all
from packhouse.operators.quality import EntityReader

# Join keys skewed by shared logins, test orders and bulk buyers, and the minimum fraction of rows for a hot key.
HOT_KEY_COLUMNS = (
    (EVENTS, "employee_id"),
    (EVENTS, "order_id"),
    (ORDERS, "customer_id"),
)
HOT_KEY_MIN_SHARE = 0.003


def columns(raw: EntityReader) -> DataFrame:
    """Profile each column's nulls, blank strings and approximate distinct count."""
    return union_all(
        profiling.column_profile(raw(entity)).select(
            F.lit(f"{entity.name}_raw").alias("table_name"), "*"
        )
        for entity in ENTITIES
    )


def hot_keys(raw: EntityReader) -> DataFrame:
    """Find the employee, order and customer keys that account for enough rows to skew the KPIs."""
    key_dfs = {
        f"{entity.name}_raw.{column}": raw(entity).select(column)
        for entity, column in HOT_KEY_COLUMNS
    }
    return profiling.find_hot_keys(key_dfs, HOT_KEY_MIN_SHARE)


def key_conflicts(raw: EntityReader) -> DataFrame:
    """Find keys with conflicting rows, and the columns in which those rows differ."""
    return union_all(
        profiling.key_conflicts(entity, raw(entity)) for entity in ENTITIES
    )


def broken_rules(raw: EntityReader) -> DataFrame:
    """Count the distinct rows that fail each data quality rule, and those that fail only that rule."""
    return union_all(
        quality.rule_report(quality.check(entity, raw), rules).select(
            F.lit(entity.name).alias("entity"), "*"
        )
        for entity, rules in quality.RULES.items()
    )


PROFILES = {
    profile.__name__: profile
    for profile in (columns, hot_keys, key_conflicts, broken_rules)
}
