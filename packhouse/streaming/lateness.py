"""Event lateness metrics, used to choose a consumer's watermark delay."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.entities import EVENTS
from packhouse.plans.feeds import Batch, Consumer, Feed, consume
from packhouse.sources.warehouse import Warehouse

_COUNTS = ("received", "untimed", "clock_errors", "late")
_SCHEMA = (
    "loaded_at timestamp_ntz, watermark timestamp_ntz, newest_event timestamp_ntz, "
    + ", ".join(f"{name} bigint" for name in _COUNTS)
)


def track_late_events(
    warehouse: Warehouse,
    feed: Feed,
    wait: timedelta = timedelta(hours=2),
    every: str | None = None,
) -> DataFrame:
    """Count the event changes in each load that a watermark delay of ``wait`` would have dropped.

    A load's watermark is the maximum event time of all earlier loads minus ``wait``. Events timestamped after
    their arrival are clock errors and don't advance it. Unlike Spark's watermark, it advances per load rather
    than per micro-batch, so the counts don't depend on how often the job runs.
    """
    table = warehouse.live("late_events", _SCHEMA)

    def process_batch(batch: Batch) -> None:
        table.append(
            _compute_lateness_metrics(batch.changes[EVENTS], table.read(), wait),
            batch.step,
        )

    consume(Consumer(warehouse, "late_events", [EVENTS]), feed, process_batch, every)
    # Late-arriving records add a separate row for their load, so aggregate by load.
    return (
        table.read()
        .groupBy("loaded_at")
        .agg(
            F.max("watermark").alias("watermark"),
            *[F.sum(name).alias(name) for name in _COUNTS],
        )
    )


def _compute_lateness_metrics(
    events: DataFrame, existing_metrics: DataFrame, wait: timedelta
) -> DataFrame:
    event_time = F.col("event_time")
    is_clock_error = event_time > F.col("loaded_at")
    # One small row per load regardless of event volume, so a single-partition sort and a broadcast are safe.
    earlier_loads = Window.orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    load_watermarks = (
        events.select(
            "loaded_at", F.when(~is_clock_error, event_time).alias("newest_event")
        )
        .union(existing_metrics.select("loaded_at", "newest_event"))
        .groupBy("loaded_at")
        .agg(F.max("newest_event").alias("newest_event"))
        .withColumn(
            "watermark", F.max("newest_event").over(earlier_loads) - F.lit(wait)
        )
    )
    return (
        events.join(F.broadcast(load_watermarks), "loaded_at")
        .groupBy("loaded_at", "watermark", "newest_event")
        .agg(
            F.count("*").alias("received"),
            F.count_if(event_time.isNull()).alias("untimed"),
            F.count_if(is_clock_error).alias("clock_errors"),
            F.count_if(event_time < F.col("watermark")).alias("late"),
        )
    )
