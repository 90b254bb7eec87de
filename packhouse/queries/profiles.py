"""Data profiling queries for the raw tables, before any data quality rules are applied."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import ENTITIES, Entity
from packhouse.plans import profiles
from packhouse.plans.profiles import HOT_KEY_MIN_SHARE, HOT_KEY_COLUMNS
from packhouse.queries.inputs import Inputs
from packhouse.queries.silver import names_where_sql


def approx_bronze_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return null, blank string and approximate distinct counts for each raw column."""
    return profiles.columns(Inputs(spark, sf_dir).raw)


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys, such as shared logins, test orders and bulk buyers, by their share of total rows."""
    return profiles.hot_keys(Inputs(spark, sf_dir).raw)


APPROX_HOT_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{entity.name}_raw.{column}' AS key_name, {column} AS key_value, count(*) AS estimated_rows,
           (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM {entity.name}_raw WHERE {column} IS NOT NULL
    GROUP BY {column} QUALIFY estimated_rows >= total_rows * {HOT_KEY_MIN_SHARE}::DOUBLE
    """ for entity, column in HOT_KEY_COLUMNS)


def key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys with conflicting rows in all five entities and list the columns that differ."""
    return profiles.key_conflicts(Inputs(spark, sf_dir).raw)


def _conflicts_sql(entity: Entity) -> str:
    diff_columns_sql = names_where_sql(
        {column: f"count(DISTINCT [{column}]) > 1" for column in entity.attributes}
    )
    return f"""
    SELECT '{entity.name}' AS entity, {entity.key} AS id, count(*) AS raw_rows,
           count(DISTINCT record) AS distinct_rows, {diff_columns_sql} AS differing_columns
    FROM {entity.name}_raw record WHERE {entity.key} IS NOT NULL
    GROUP BY {entity.key} HAVING distinct_rows > 1
    """


KEY_CONFLICTS_SQL = " UNION ALL ".join(map(_conflicts_sql, ENTITIES))
