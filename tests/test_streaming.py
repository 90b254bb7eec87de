"""Test that streaming monitors produce the same tables regardless of batch boundaries or crashes."""

from concurrent.futures import ThreadPoolExecutor
from queue import Queue
from random import Random

import pytest

from packhouse.entities import EVENTS, INVENTORY
from packhouse.operators.history import EMPLOYEE_HISTORY
from packhouse.plans.feeds import ExtractFeed
from packhouse.queries import streams
from packhouse.queries.inputs import Inputs
from packhouse.sources import extract
from packhouse.streaming import alerts, rates, sessions
from tests.support import at, event, load, stock, values


@pytest.fixture
def inputs(spark, source) -> Inputs:
    return Inputs(spark, source.folder)


@pytest.fixture
def feed(spark, source) -> ExtractFeed:
    return ExtractFeed(extract.Extract(spark, source.folder))


def test_late_event_merges_sessions_across_gaps_of_exactly_thirty_minutes(
    warehouse, source, feed
):
    def ingest_and_sessionize(*times: str) -> list:
        source.add_raw(
            EVENTS, [event(1, event_time=at(f"03-01 {time}")) for time in times]
        )
        sessions_df = sessions.track_work_sessions(warehouse, feed)
        return [
            (f"{start:%H:%M}", count)
            for start, count in values(sessions_df, "session_start", "events")
        ]

    assert ingest_and_sessionize("10:00", "11:00", "11:30:00.000001") == [
        ("10:00", 1),
        ("11:00", 1),
        ("11:30", 1),
    ]
    assert ingest_and_sessionize("10:30", "10:00") == [("10:00", 3), ("11:30", 1)]


def test_monitor_state_size_is_independent_of_remark_length(warehouse, source, feed):
    rng = Random(0)
    for length in (1, 10_000):
        source.add_raw(
            EVENTS,
            [
                event(event_id, remarks=rng.randbytes(length).hex())
                for event_id in range(200)
            ],
        )
        throughput_df = rates.track_throughput(warehouse, feed)
    assert values(throughput_df, "events") == [400]
    short_remarks_size, long_remarks_size = map(
        warehouse.root.size, warehouse.table("live/throughput_seen").folders()
    )
    assert long_remarks_size == pytest.approx(short_remarks_size, rel=0.05)


def test_large_full_load_is_fully_processed_in_multiple_batches(
    warehouse, source, feed, monkeypatch
):
    monkeypatch.setattr(extract, "RAW_BATCH_BYTES", 1)
    commits: list[str] = []
    warehouse.on_commit = commits.append
    source.add_raw(EVENTS, [event(1), event(2)])
    source.add_raw(EVENTS, [event(2), event(3)])
    assert values(rates.track_throughput(warehouse, feed), "events") == [3]
    assert commits.count("live/throughput") > 1


def test_monitor_with_trigger_interval_processes_new_loads_until_stopped(
    spark, warehouse, source, feed
):
    commits: Queue[str] = Queue()
    warehouse.on_commit = lambda table: (
        commits.put(table) if table.startswith("live/") else None
    )
    with ThreadPoolExecutor() as pool:
        source.add_loads({INVENTORY: load("07-01 00:00", stock(1, on_hand_qty=9))})
        monitor_future = pool.submit(
            alerts.raise_low_stock_alerts, warehouse, feed, "1 second"
        )
        try:
            assert [commits.get(timeout=120) for _ in range(2)] == [
                "live/low_stock_alerts",
                "live/stock_states",
            ]
            source.add_loads(
                {
                    INVENTORY: load(
                        "07-02 00:00",
                        *(stock(1, on_hand_qty=level) for level in (8, 10, 7)),
                    )
                }
            )
            assert [commits.get(timeout=120) for _ in range(2)] == [
                "live/low_stock_alerts",
                "live/stock_states",
            ]
        finally:
            for stream in spark.streams.active:
                stream.processAllAvailable()
                stream.stop()
    assert values(monitor_future.result(), "on_hand_qty") == [7, 9]
