"""Forecast hourly handling events over the coming weeks for shift planning."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.functions.arithmetic import integer_divide
from packhouse.functions.clock import hour_boundaries, moment
from packhouse.operators.kpis import hourly_throughput
from packhouse.sources.scratch import materialize

HOURS_PER_WEEK = 7 * 24

# Lookback window for estimating the current weekly volume.
_RECENT_WEEKS = 4


def forecast_throughput(
    events: DataFrame,
    learn_from: datetime,
    start: datetime,
    hours: int = 2 * HOURS_PER_WEEK,
) -> DataFrame:
    """Return actual and forecast event counts for each of the ``hours`` from ``start``, which must be on the hour.

    The forecast is the weekly volume times each hour's share of the week. Shares are estimated from all hours between
    ``learn_from`` and ``start``. The volume is the median of recent weeks, so a one-off sale doesn't inflate it.
    """
    offset = F.col("offset")
    hour_of_week = F.pmod(offset, F.lit(HOURS_PER_WEEK)).alias("hour_of_week")
    training_hours = int((start - learn_from).total_seconds() // 3600)
    calendar = events.sparkSession.range(-training_hours, hours, numPartitions=1).toDF(
        "offset"
    )
    counts = hourly_throughput(events).select(
        hour_boundaries(f"TIMESTAMP_NTZ '{start}'", "hour").alias("offset"),
        "events_per_hour",
    )
    # From here on there is one row per calendar hour, regardless of event volume.
    series = materialize(
        calendar.join(counts, "offset", "left").select(
            offset, hour_of_week, F.zeroifnull("events_per_hour").alias("events")
        )
    )

    history = series.filter(offset < 0)
    avg_events = F.avg("events")
    hourly_shares = history.groupBy("hour_of_week").agg(
        F.try_divide(
            avg_events,
            F.sum(avg_events.cast("decimal(28,9)")).over(Window.partitionBy()),
        ).alias("share")
    )
    weekly_volume = (
        history.filter(offset >= -_RECENT_WEEKS * HOURS_PER_WEEK)
        .join(hourly_shares, "hour_of_week")
        .groupBy(integer_divide(-offset - 1, F.lit(HOURS_PER_WEEK)))
        .agg(F.try_divide(F.sum("events"), F.sum("share")).alias("volume"))
        .agg(F.median("volume"))
    )
    return (
        series.filter(offset >= 0)
        .join(hourly_shares, "hour_of_week", "left")
        .select(
            F.timestamp_add("HOUR", offset, moment(start)).alias("hour"),
            F.col("events").alias("actual_events"),
            F.round(
                F.coalesce(F.col("share") * weekly_volume.scalar(), F.lit(0.0)), 3
            ).alias("forecast_events"),
        )
    )
