"""Test rounding and timestamp arithmetic against exact Python reference implementations."""

from datetime import datetime, timedelta
from fractions import Fraction
from itertools import product
from math import copysign, floor

from pyspark.sql import functions as F

from packhouse.functions.arithmetic import rounded_percent_sql, rounded_ratio_sql
from packhouse.functions.clock import (
    truncate_to_hour,
    hour_boundaries,
    moment,
    seconds_between,
)
from tests.support import at

# Edge cases: an hour boundary, the daylight saving gap and overlap, and the Unix epoch.
TIMESTAMPS = [
    at("03-10 01:59:59.5"),
    at("03-10 02:00"),
    at("03-10 02:30"),
    at("11-03 01:30"),
    at("11-03 10:01"),
]
TIMESTAMPS += [datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(1970, 1, 1)]


def divide_and_round(numerator: int, denominator: int) -> float | None:
    if denominator == 0:
        return None
    exact_ratio = Fraction(numerator, denominator)
    return copysign(floor(abs(exact_ratio) * 100 + Fraction(1, 2)), exact_ratio) / 100


def test_ratios_round_half_away_from_zero(spark):
    pairs = product(
        [0, 1, -1, 201, -201, 1005, 2675, 10**12 + 1],
        [0, 1, 3, 8, -8, 200, 1000, 20_000],
    )
    ratios_df = spark.createDataFrame(
        list(pairs), "top bigint, bottom bigint"
    ).selectExpr(
        "top",
        "bottom",
        rounded_ratio_sql("top", "bottom"),
        rounded_percent_sql("top", "bottom"),
    )
    for numerator, denominator, ratio, percent in ratios_df.collect():
        assert ratio == divide_and_round(numerator, denominator)
        assert percent == divide_and_round(100 * numerator, denominator)


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    start, end = F.col("start"), F.col("end")
    timestamp_col = F.explode(F.array(*map(moment, TIMESTAMPS)))
    intervals_df = (
        spark.range(1)
        .withColumn("start", timestamp_col)
        .withColumn("end", timestamp_col)
    )
    result_df = intervals_df.select(
        "*",
        truncate_to_hour("start"),
        hour_boundaries("start", "end"),
        seconds_between(start, end),
    )
    result_df = result_df.drop("id")

    def floor_to_hour(ts: datetime) -> datetime:
        return ts.replace(minute=0, second=0, microsecond=0)

    assert set(map(tuple, result_df.collect())) == {
        (
            start_ts,
            end_ts,
            floor_to_hour(start_ts),
            (floor_to_hour(end_ts) - floor_to_hour(start_ts)) // timedelta(hours=1),
            (end_ts.replace(microsecond=0) - start_ts.replace(microsecond=0))
            // timedelta(seconds=1),
        )
        for start_ts, end_ts in product(TIMESTAMPS, TIMESTAMPS)
    }
