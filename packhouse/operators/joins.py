"""Joins, sorts and unions that keep partitions balanced when keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one or a few rows per key.

    Spark broadcasts ``lookup_df`` if it is below the broadcast threshold. Otherwise, adaptive query
    execution splits the skewed partitions of ``df``, but only if the join reads both sides directly from
    a shuffle and no downstream operator relies on its partitioning. Neither holds next to an aggregation
    on the same key. Joining on an expression equivalent to the join key, instead of the key itself,
    forces dedicated shuffles for the join.
    """
    key_aliases = {
        key: f"_entry_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    eq_op = "<=>" if nulls_match else "="
    key_conditions = (
        f"greatest(`{key}`, `{key}`) {eq_op} greatest(`{alias}`, `{alias}`)"
        for key, alias in key_aliases.items()
    )
    conditions = [
        F.expr(" AND ".join(key_conditions)),
        *([] if condition is None else [condition]),
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def shuffle_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
) -> DataFrame:
    """Run ``lookup_join`` as a sort-merge join, so neither side is collected on the driver for broadcast.

    Spark estimates size from compressed bytes and assumes 20 bytes per string and one element per array.
    It could otherwise broadcast strings and exploded arrays whose in-memory size far exceeds the threshold.
    """
    return lookup_join(df, lookup_df.hint("merge"), on, how, condition=condition)


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` exists in ``other_df``, which may contain duplicate keys."""
    return lookup_join(df, other_df.select(key).distinct(), key, "left_semi")


def sort_by_range(df: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Sort ``df`` globally, breaking ties by source partition id to avoid oversized partitions."""
    partition_id_column = "_origin" + "_" * max(map(len, df.columns))
    partitioned = df.withColumn(
        partition_id_column, F.spark_partition_id()
    ).repartitionByRange(*sort_columns, partition_id_column)
    return partitioned.drop(partition_id_column).sortWithinPartitions(*sort_columns)


def deduplicate(df: DataFrame, sort_columns: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate rows and optionally sort globally by ``sort_columns``, using a single shuffle.

    Unlike ``distinct``, this skips in-memory partial aggregation, which gains little when most rows are unique.
    Partitioning on all columns distributes skewed keys; only exact duplicates need to share a partition.
    """
    columns = [
        *sort_columns,
        *(name for name in df.columns if name not in sort_columns),
    ]
    partitioned = (
        df.repartitionByRange(*columns) if sort_columns else df.repartition(*columns)
    )
    rank_column = "_copy_no" + "_" * max(map(len, columns))
    ranked = partitioned.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(*columns).orderBy(columns[0])),
    )
    deduplicated = ranked.filter(F.col(rank_column) == 1).drop(rank_column)
    return (
        deduplicated.sortWithinPartitions(*sort_columns)
        if sort_columns
        else deduplicated
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
