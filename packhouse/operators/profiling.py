"""Raw data profiling: column statistics, key conflicts and hot keys."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.entities import Entity
from packhouse.functions.labels import matching_names
from packhouse.operators.joins import lookup_join, union_all
from packhouse.operators.sketches import distinct_sketch
from packhouse.session import map_concurrently


def column_profile(df: DataFrame) -> DataFrame:
    """Profile all columns in one pass: exact row, null and blank counts, and an approximate distinct count."""

    def profile_column(name: str, data_type: str) -> Column:
        is_blank = F.trim(name) == "" if data_type == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(is_blank).alias("blank_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("distinct_values"),
        )

    profiles = F.array(
        *[profile_column(name, data_type) for name, data_type in df.dtypes]
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def key_conflicts(entity: Entity, df: DataFrame) -> DataFrame:
    """Return ids that have conflicting rows, along with the columns that differ.

    These rows survive exact deduplication and then cause join fan-out. Most ids are unique, so
    duplicate keys are found from the key column alone and only their rows are compared.
    """

    def has_conflict(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    duplicate_keys = df.groupBy(entity.key).count().filter(F.col("count") > 1)
    return (
        lookup_join(df, duplicate_keys, entity.key, "left_semi")
        .groupBy(*entity.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.lit(entity.name).alias("entity"), F.col(entity.key).alias("id"))
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("distinct_rows"),
            matching_names(
                {column: has_conflict(column) for column in entity.attributes}
            ).alias("differing_columns"),
        )
        .filter(F.col("distinct_rows") > 1)
    )


def find_hot_keys(key_dfs: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Find the values that make up at least ``min_share`` of the non-null rows in each named single-column DataFrame.

    A frequent-items pass yields at most ``2 / min_share`` candidates, with no false negatives. A second pass
    counts those exactly and groups all other values together, so the full key set is never shuffled.
    """

    def count_candidates(name: str) -> DataFrame:
        values = key_dfs[name].toDF("value").dropna()
        candidates = values.freqItems(
            ["value"], support=1 / math.ceil(2 / min_share)
        ).first()[0]
        counts = values.groupBy(
            F.when(F.col("value").isin(candidates), F.col("value")).alias("key_value")
        ).agg(F.count("*").alias("estimated_rows"))
        return counts.select(
            F.lit(name).alias("key_name"),
            "*",
            counts.agg(F.sum("estimated_rows")).scalar().alias("total_rows"),
        )

    spark = next(iter(key_dfs.values())).sparkSession
    is_hot = F.col("estimated_rows") >= F.col("total_rows") * min_share
    return union_all(
        map_concurrently(spark, count_candidates, key_dfs).values()
    ).filter(F.col("key_value").isNotNull() & is_hot)
