"""End-to-end CLI tests for the initial build and incremental jobs, using CSV files on disk."""

from decimal import Decimal

import pytest

from packhouse import cli
from packhouse.entities import CUSTOMERS, EMPLOYEES, EVENTS, INVENTORY, ORDERS
from packhouse.functions.scans import STAGES
from packhouse.plans.views import set_role
from tests.support import (
    at,
    to_csv_lines,
    customer,
    write_landing_files,
    employee,
    event,
    load,
    order,
    stock,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Yield a function that runs a CLI job against the test warehouse and returns the printed report rows."""

    def run_job(job: str, *args: object) -> list[list[str]]:
        cli.main([job, str(tmp_path / "warehouse"), *map(str, args)])
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table_lines[1:]
        ]

    yield run_job
    set_role(spark, None)


@pytest.mark.parametrize(
    "jobs",
    [
        ["cycle"],
        pytest.param(["merge", "history", "anomalies"], marks=pytest.mark.thorough),
    ],
    ids="_".join,
)
def test_initial_build_and_incremental_jobs_populate_gold(run, tmp_path, jobs):
    master_files = {
        "customers_master.csv": to_csv_lines(
            CUSTOMERS, customer(1), customer(2, state="ZN")
        ),
        "employees_master.csv": to_csv_lines(EMPLOYEES, employee(1)),
        "inventory_master.csv": to_csv_lines(INVENTORY, stock(1)),
        "orders_master.csv": to_csv_lines(ORDERS, order(1), order(1)),
        "events_master.csv": to_csv_lines(
            EVENTS, *(event(n, stage) for n, stage in enumerate(STAGES[:3]))
        ),
    }
    landing_dir = write_landing_files(tmp_path / "inbox", master_files)
    assert [row[0] for row in run("load", "--landing", landing_dir)] == sorted(
        master_files
    )
    summary = run("build", "--run-time", "2024-07-01")
    assert summary == [["1", "3", "1", "2", "1", "1", "10.00", "0.0", "100.0", "100.0"]]

    unpriced_order = order(3, order_value=None)
    incremental_files = {
        "customers_inc.csv": to_csv_lines(
            CUSTOMERS, customer(1, city="Southtown"), customer(3, state="ZN")
        ),
        "inventory_inc.csv": to_csv_lines(INVENTORY, stock(1, on_hand_qty=3)),
        "orders_inc.csv": to_csv_lines(
            ORDERS,
            order(2, customer_id=3),
            order(2, order_value=Decimal(5)),
            unpriced_order,
        ),
        "events_inc.csv": to_csv_lines(
            EVENTS, event(3, "ship", at("03-04 10:00")), event(4, "pack", order_id=2)
        ),
    }
    run("load", "--landing", write_landing_files(landing_dir, incremental_files))
    assert [row[0] for row in run("pending")] == [
        "customers",
        "events",
        "inventory",
        "orders",
    ]
    for job in jobs:
        run(job)
    assert run("pending") == []
    assert {(row[0], row[2]) for row in run("refusals")} == {
        ("inventory", "reserved"),
        ("orders", "order_value"),
    }
    run("compact")

    assert run("sql", "SELECT sum(order_value) FROM fact_orders") == [["15.00"]]
    anomalies = run("sql", "SELECT id, issue_type FROM anomalies ORDER BY id")
    assert anomalies == [["1", "SLA_BREACH"], ["2", "SEQUENCE_ERROR"]]
    assert run("report", "broken_sequences") == [
        ["2", "skipped_stage", "[pick, qc, ship]"]
    ]
    customers_sql = "SELECT city, phone FROM dim_customers WHERE customer_id < 3 ORDER BY customer_id, version_no"
    assert run("sql", customers_sql) == [
        ["Northtown", "XXXXXX"],
        ["Southtown", "XXXXXX"],
    ]
    assert [phone for _, phone in run("sql", customers_sql, "--role", "SYSADMIN")] == [
        "555-1",
        "555-1",
        "555-2",
    ]
    assert [row[2:] for row in run("watch", "low_stock_alerts")] == [
        ["1", "SKU-1", "WH-1", "3", "10"]
    ]
    if jobs == ["cycle"]:
        tables = "executive_kpi_cards, stock_mismatches, kpi_inventory"
        kpi_sql = f"SELECT total_orders, shortfall, kpi_inventory.* FROM {tables}"
        assert run("sql", kpi_sql) == [["2", "2", "100.0", "50.0"]]


@pytest.mark.thorough
def test_stop_file_ends_cycle_before_silver_is_modified(
    run, warehouse, source, tmp_path
):
    run("build", "--extract", source.folder)
    source.add_changes(CUSTOMERS, load("07-06 02:00", customer(1)))
    (tmp_path / "warehouse" / cli.STOP_FILE).touch()
    assert run("cycle", "--extract", source.folder, "--finished") == []
    assert warehouse.silver(CUSTOMERS).read().isEmpty()


def test_check_reports_malformed_line_count_per_file(run, tmp_path):
    files = {
        "orders_master.csv": to_csv_lines(ORDERS, order(1), "a line made up to be bad"),
        "notes.txt": ["hello"],
    }
    report = run("check", "--landing", write_landing_files(tmp_path / "inbox", files))
    assert [(row[0], row[1], row[-1]) for row in report] == [
        ("notes.txt", "NULL", "0"),
        ("orders_master.csv", "orders", "1"),
    ]


def test_profile_reports_key_conflicts_in_full_load(run, source):
    source.add_raw(
        ORDERS, [order(1), order(1), order(1, status=None), order(2), order(2)]
    )
    assert run("profile", "key_conflicts", "--extract", source.folder) == [
        ["orders", "1", "3", "2", "[status]"]
    ]


def test_watch_prints_streaming_results(run, source):
    source.add_changes(
        INVENTORY, load("07-06 02:00", stock(1), stock(2, on_hand_qty=3))
    )
    alerts = run("watch", "low_stock_alerts", "--extract", source.folder, "--finished")
    assert [row[2:] for row in alerts] == [["2", "SKU-1", "WH-1", "3", "10"]]
