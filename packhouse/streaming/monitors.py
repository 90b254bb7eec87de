"""Registry of streaming monitors. Each consumes any feed from its own offset and returns its full stored result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from packhouse.entities import Entity
from packhouse.plans.feeds import Feed
from packhouse.sources.warehouse import Warehouse
from packhouse.streaming import alerts, dedup, lateness, progress, rates, sessions

MONITORS = {
    "distinct_events": dedup.keep_distinct_events,
    "throughput": rates.track_throughput,
    "mispick_rate": rates.track_mispick_rate,
    "late_events": lateness.track_late_events,
    "order_progress": progress.track_order_progress,
    "work_sessions": sessions.track_work_sessions,
    "sla_alerts": alerts.raise_sla_alerts,
    "low_stock_alerts": alerts.raise_low_stock_alerts,
}


def run_monitor(
    name: str,
    warehouse: Warehouse,
    feed: Feed,
    employees: Callable[[], DataFrame],
    every: str | None = None,
) -> DataFrame:
    """Run one of the ``MONITORS``, looking up hubs in the ``employees`` dimension and parent keys in the full feed."""
    lookups = {
        "mispick_rate": {"employees": employees},
        "order_progress": {"parents": partial(_all_ids, feed)},
    }
    return MONITORS[name](warehouse, feed, every=every, **lookups.get(name, {}))


def _all_ids(feed: Feed, entity: Entity) -> DataFrame:
    return (
        feed.raw(entity)
        .select(entity.key)
        .union(feed.changes(entity).select(entity.key))
    )
