"""Skew-resistant order statistics that never process all rows of a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.functions.arithmetic import integer_divide
from packhouse.operators.joins import lookup_join
from packhouse.sources.scratch import Materializer, materialize

# Keys with more rows than this are sorted across multiple tasks.
MAX_GROUP_ROWS = 100_000

# The median is first narrowed down to a bucket of 2 ** _BUCKET_BITS consecutive values.
_BUCKET_BITS = 12


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    max_group_rows: int = MAX_GROUP_ROWS,
    keep: Materializer = materialize,
) -> DataFrame:
    """Add ``previous``: the last non-null ``value_column`` among the preceding rows with the same ``key``.

    Regular keys use a plain window. Keys with more than ``max_group_rows`` rows are split into range partitions
    of similar size, and each partition's last value is carried over to the next. ``key`` must not be null,
    and ``df`` should be materialized because it is read several times.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    previous = _previous_non_null(value_column, [key], order_by)
    if (key_counts.agg(F.max("rows")).first()[0] or 0) <= max_group_rows:
        return df.withColumn("previous", previous)
    hot_keys = keep(key_counts.filter(F.col("rows") > max_group_rows).select(key))
    regular_rows = lookup_join(df, hot_keys, key, "left_anti").withColumn(
        "previous", previous
    )
    hot_key_rows = lookup_join(df, hot_keys, key, "left_semi")
    return regular_rows.unionByName(
        _with_previous_by_slices(hot_key_rows, key, order_by, value_column, keep)
    )


def _with_previous_by_slices(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    keep: Materializer,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give both uses below the same partitions.
    partitioned = keep(
        df.repartitionByRange(key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    last_value = F.max_by(
        value_column, F.when(F.col(value_column).isNotNull(), F.struct(*order_by))
    )
    carryover = (
        partitioned.groupBy(key, "_slice")
        .agg(last_value.alias(value_column))
        .select(
            key,
            "_slice",
            _previous_non_null(value_column, [key], ["_slice"]).alias("_handed_on"),
        )
    )
    within_partition = partitioned.withColumn(
        "previous", _previous_non_null(value_column, [key, "_slice"], order_by)
    )
    return within_partition.join(carryover, [key, "_slice"]).select(
        *df.columns, F.coalesce("previous", "_handed_on").alias("previous")
    )


def _previous_non_null(
    value_column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value_column, ignorenulls=True).over(preceding_window)


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the exact ``median`` of the non-null integers in ``value_column`` for each group.

    Spark's built-in ``median`` collects all of a group's values in one task. This counts them by bucket, finds
    the one or two buckets containing the middle values, and ranks only the distinct values in those.
    For an even count, the result is the mean of the two middle values.
    """
    bucketed = df.filter(F.col(value_column).isNotNull()).withColumn(
        "_bucket", F.shiftright(value_column, _BUCKET_BITS)
    )
    group_window = Window.partitionBy(*group_by)
    group_size = F.sum("_rows").over(group_window)
    contains_median = (F.col("_before") < F.col("_upper")) & (
        F.col("_before") + F.col("_rows") >= F.col("_lower")
    )
    median_buckets = (
        bucketed.groupBy(*group_by, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_lower": integer_divide(group_size + 1, F.lit(2)),
                "_upper": integer_divide(group_size + 2, F.lit(2)),
                "_before": F.sum("_rows").over(group_window.orderBy("_bucket"))
                - F.col("_rows"),
            }
        )
        .filter(contains_median)
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(*group_by, "_bucket").orderBy(value_column)
    return (
        lookup_join(
            bucketed,
            materialize(median_buckets),
            [*group_by, "_bucket"],
            "inner",
            nulls_match=True,
        )
        .groupBy(*median_buckets.columns, value_column)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_rows").over(bucket_window) - F.col("_rows"),
        )
        .filter(contains_median)
        .groupBy(*group_by)
        .agg(F.avg(value_column).alias("median"))
    )
