"""Edge-case tests for anomaly detectors and KPIs."""

import re
from itertools import product
from random import Random

import pytest

from packhouse.entities import EMPLOYEES, EVENTS, INVENTORY, ORDERS
from packhouse.functions.scans import STAGES
from packhouse.operators import anomalies, history, kpis
from packhouse.plans import gold
from packhouse.sources.scratch import materialize
from tests.support import (
    at,
    day,
    employee,
    event,
    create_df,
    order,
    get_query_plan,
    stock,
    values,
)

NOW = at("07-01 00:00")


def find_out_of_sequence_orders(events: list[dict]) -> list[str]:
    def sort_key(scan: dict) -> list:
        keys = (scan["event_time"], scan["event_id"], STAGES.index(scan["event_type"]))
        return [(key is None, key) for key in keys]

    sequences: dict[int, str] = {}
    for scan in sorted(events, key=sort_key):
        sequences[scan["order_id"]] = (
            sequences.get(scan["order_id"], "") + scan["event_type"]
        )
    return sorted(
        str(order_id)
        for order_id, stages in sequences.items()
        if not re.match("pick.*pack.*qc.*ship", stages)
    )


def test_sequence_errors_match_reference_for_all_sequences_up_to_seven_scans(spark):
    sequences = (
        stages for length in range(1, 8) for stages in product(STAGES, repeat=length)
    )
    events = [
        event(-minute, stage, at(f"03-01 10:0{minute}"), order_id=order_id)
        for order_id, stages in enumerate(sequences)
        for minute, stage in enumerate(stages)
    ]
    assert values(
        anomalies.detect_sequence_errors(create_df(spark, EVENTS, events), NOW), "id"
    ) == find_out_of_sequence_orders(events)


def test_scans_are_ordered_by_time_id_and_stage_with_nulls_last(spark):
    rng = Random(0)
    times = [*(at(f"03-01 1{hour}:00") for hour in range(4)), None]
    ids = [-(2**63), 0, 1, 2**63 - 1, None]
    events = [
        event(rng.choice(ids), stage, rng.choice(times), order_id=order_id)
        for order_id in range(5000)
        for stage in [*STAGES, *rng.choices(STAGES, k=order_id % 6)]
    ]
    assert values(
        anomalies.detect_sequence_errors(create_df(spark, EVENTS, events), NOW), "id"
    ) == find_out_of_sequence_orders(events)


def test_sla_deadline_is_start_of_promised_ship_date(spark):
    orders_df = create_df(
        spark,
        ORDERS,
        [order(order_id, promised_ship_date=day("03-04")) for order_id in (1, 2, 3)],
    )
    shipments = [(1, "03-04 00:00"), (1, "03-09 00:00"), (2, "03-04 00:00:00.000001")]
    events_df = create_df(
        spark,
        EVENTS,
        [event(1, "ship", at(time), order_id=order_id) for order_id, time in shipments],
    )
    assert values(anomalies.detect_late_shipments(orders_df, events_df, NOW), "id") == [
        "2"
    ]
    assert values(kpis.sla_score(orders_df, events_df), "sla_score") == [33.33]


def test_mispick_detection_matches_fail_anywhere_in_qc_remarks(spark):
    # The remarks are synthetic.
    remarks = [
        "x" * 30_000 + "\nFaIlEd",
        "no failure found",
        "f a i l",
        "ＦＡＩＬ",
        None,
    ]
    qc_events = [
        event(1, "qc", order_id=order_id, remarks=text)
        for order_id, text in enumerate(remarks)
    ]
    events_df = create_df(
        spark, EVENTS, [*qc_events, event(2, "pack", order_id=9, remarks="fail")]
    )
    assert values(anomalies.detect_mispicks(events_df, NOW), "id") == ["0", "1"]


@pytest.mark.parametrize(
    ("workloads", "flagged"),
    [((2, 2, 8), []), ((1, 3, 8), ["0"]), ((3, 3, 3, 10), ["3"]), ((5,), []), ((), [])],
)
def test_workload_at_exactly_half_or_twice_the_mean_is_not_flagged(
    spark, workloads, flagged
):
    events = [
        event(n, employee_id=employee_id)
        for employee_id, count in enumerate(workloads)
        for n in range(count)
    ]
    workloads_df = anomalies.count_workloads(create_df(spark, EVENTS, events))
    assert (
        values(anomalies.detect_unusual_workloads(workloads_df, NOW), "id") == flagged
    )


def test_shift_hours_count_hour_boundaries_crossed(spark):
    shifts = {1: ("08:59", "10:01"), 2: ("08:00", "08:59")}
    employees = [
        employee(n, shift_start=at(f"03-01 {a}"), shift_end=at(f"03-01 {b}"))
        for n, (a, b) in shifts.items()
    ]
    versions_df = history.first_versions(
        history.EMPLOYEE_HISTORY, create_df(spark, EMPLOYEES, employees), day("07-01")
    )
    events_df = create_df(
        spark,
        EVENTS,
        [event(1, employee_id=employee_id) for employee_id in (1, 1, 1, 2, 3)],
    )
    actual = values(
        kpis.productivity(events_df, versions_df),
        "employee_id",
        "shift_hours",
        "productivity_index",
    )
    assert actual == [(1, 2, 1.5), (2, 0, None)]


def test_rebuild_runs_all_detectors_and_overwrites_existing_anomalies(spark, warehouse):
    scans = [
        event(1, "qc", remarks="fail", employee_id=2),
        *(event(n, "ship", at("03-09 10:00")) for n in range(4)),
    ]
    for entity, rows in {
        ORDERS: [order(1)],
        EVENTS: scans,
        INVENTORY: [stock(2, reserved_qty=21)],
    }.items():
        gold.snapshot_table(warehouse, entity).replace(create_df(spark, entity, rows))
    stale_inventory_df = create_df(spark, INVENTORY, [stock(7, on_hand_qty=0)])
    gold.append_anomalies(
        warehouse, anomalies.overreserved_stock(stale_inventory_df, at("06-01 00:00"))
    )

    gold.rebuild_anomalies(warehouse, NOW)

    anomalies_df = gold.read_anomalies(warehouse)
    assert values(anomalies_df, "issue_type", "id") == [
        ("INVENTORY", "2"),
        ("MIS_PICK", "1"),
        ("PRODUCTIVITY", "2"),
        ("SEQUENCE_ERROR", "1"),
        ("SLA_BREACH", "1"),
    ]
    rates_df = kpis.anomaly_rates(
        anomalies_df, gold.snapshot_table(warehouse, ORDERS).read()
    )
    assert values(rates_df, "anomaly_rate", "by_type_rate") == [(200.0, 500.0)]


def test_order_detectors_read_events_twice_without_sorting_them(
    spark, warehouse, capsys, monkeypatch
):
    monkeypatch.setattr(anomalies, "_FINDINGS_PER_LOT", 2)
    qc_failures = [
        event(n, "qc", remarks="fail", order_id=order_id)
        for order_id in (1, 4, 5)
        for n in range(order_id)
    ]
    events_df = warehouse.gold("scans").replace(create_df(spark, EVENTS, qc_failures))
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_query_plan(df, capsys, "formatted"))
        return materialize(df)

    anomalies_df = capture_plan_and_materialize(
        anomalies.order_findings(
            create_df(spark, ORDERS, [order(1)]),
            events_df,
            NOW,
            capture_plan_and_materialize,
        )
    )

    assert values(anomalies_df.filter("issue_type = 'MIS_PICK'"), "id") == [
        *"1",
        *"4" * 4,
        *"5" * 5,
    ]
    assert [plan.count("gold/scans") for plan in plans] == [1, 1, 0]
    assert (
        not re.search("Sort|ObjectHash", plans[0]) and "SortAggregate" not in plans[1]
    )
