"""Approximate aggregates using fixed-size sketches that can be merged across tasks and days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.operators.lifecycle import LEGS

# 2 ** 14 registers estimate distinct counts with a standard error of 0.8%.
_REGISTER_BITS = 14

# A percentile's relative rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first to support any type and empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )


def active_customers(orders: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimate distinct customers over rolling windows of ``spans`` days ending on each order date.

    Orders are scanned once to build daily sketches; only the sketches are replicated across the windows.
    """
    daily_sketches = (
        orders.dropna(subset="order_date")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("orders"), distinct_sketch("customer_id").alias("buyers")
        )
    )
    age_days = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < days, F.col("buyers")))
        ).alias(f"customers_{days}d")
        for days in spans
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
        )
        .groupBy(F.date_add("order_date", age_days).alias("order_date"))
        .agg(F.max(F.when(age_days == 0, F.col("orders"))).alias("orders"), *estimates)
        .filter(F.col("orders").isNotNull())
    )


def stage_percentiles(
    durations: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the non-negative stage ``durations`` per order month and leg."""
    estimates = F.percentile_approx(
        "seconds", [rank / 100 for rank in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        durations.withColumn("order_month", F.trunc("order_date", "month"))
        .unpivot("order_month", list(LEGS), "leg", "seconds")
        .filter(F.col("seconds") >= 0)
        .groupBy("order_month", "leg")
        .agg(
            F.count("*").alias("durations"),
            *[
                estimates[index].alias(f"p{rank}")
                for index, rank in enumerate(percentiles)
            ],
        )
    )
