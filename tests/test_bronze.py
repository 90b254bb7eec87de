"""Tests for bronze ingestion of CSV files on disk. The malformed lines are synthetic."""

import gzip
import os
from pathlib import Path
from random import Random

import pytest

from packhouse.entities import CUSTOMERS, EVENTS, ORDERS
from packhouse.operators.csv_records import summarize_files
from packhouse.plans import bronze
from packhouse.plans.bronze import OnBadLine
from packhouse.sources.landing import CsvFolder, LineArchive
from tests.odd_data import generate_edge_case_files
from tests.support import (
    assert_same_rows,
    at,
    crash_after_writing,
    to_csv_lines,
    csv_line,
    customer,
    write_landing_files,
    event,
    order,
    settings,
    values,
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    return write_landing_files(tmp_path / "inbox", {})


@pytest.fixture
def landing(spark, inbox) -> CsvFolder:
    return CsvFolder(spark, str(inbox))


def test_csv_folder_matches_line_archive(spark, warehouse, source, inbox, landing):
    files = generate_edge_case_files(Random(0))
    write_landing_files(inbox, files)
    source.add_files(files)
    archive = LineArchive(spark, f"{source.folder}/csv_lines.parquet")
    assert_same_rows(summarize_files(landing.lines()), summarize_files(archive.lines()))
    assert_same_rows(
        bronze.validate_files(warehouse, landing),
        bronze.validate_files(warehouse, archive),
    )


def test_records_round_trip_regardless_of_header_line_ending_or_compression(
    warehouse, inbox, landing
):
    expected = [
        customer(-(2**63), customer_name=' "Änn" \U0001f4e6\\'),
        customer(None, city=None),
    ] * 2
    text = "\r\n".join(["SOME,OTHER,NAMES", "", *map(csv_line, expected)])
    (inbox / "customers_master.csv.gz").write_bytes(gzip.compress(text.encode()))
    bronze.load_files(warehouse, landing, entities=[CUSTOMERS])
    assert_same_rows(bronze.master_rows(warehouse, CUSTOMERS), expected)


def test_file_split_across_partitions_skips_one_header_and_preserves_order(
    spark, warehouse, inbox, landing
):
    first = to_csv_lines(EVENTS, *map(event, range(300)))
    second = to_csv_lines(EVENTS, *map(event, range(300, 310)))
    write_landing_files(inbox, {"events_inc_1.csv": first, "events_inc_2.csv": second})
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_partition_conf):
        bronze.load_files(warehouse, landing, entities=[EVENTS])
    changes = values(
        bronze.read_incremental_changes(warehouse, EVENTS), "change_id", "event_id"
    )
    assert [event_id for _, event_id in changes] == list(range(310))
    assert len(dict(changes)) == 310


def test_malformed_lines_are_quarantined_with_reason(warehouse, inbox, landing):
    errors_by_line = {
        "1,1,2024-03-01": ("FIELD_COUNT", None),
        csv_line(order(2, status="on,hold")): ("FIELD_COUNT", None),
        csv_line(order(2**63)): ("BAD_VALUE", "order_id"),
        csv_line(order(3, order_date="2024-02-30", item_count="many")): (
            "BAD_VALUE",
            "order_date",
        ),
        csv_line(order(4, promised_ship_date="2024")): (
            "BAD_VALUE",
            "promised_ship_date",
        ),
        csv_line(order(5, order_value="100000000.00")): ("BAD_VALUE", "order_value"),
    }
    write_landing_files(
        inbox,
        {
            "orders_master.csv": to_csv_lines(
                ORDERS, order(6, order_value=-1), *errors_by_line
            )
        },
    )
    bronze.load_files(
        warehouse, landing, entities=[ORDERS], on_bad_line=OnBadLine.SKIP_LINE
    )
    quarantined = values(
        bronze.quarantined_lines(warehouse), "line_text", "reason", "column_name"
    )
    assert {
        text: (reason, column) for text, reason, column in quarantined
    } == errors_by_line
    assert values(bronze.master_rows(warehouse, ORDERS), "order_id") == [6]


@pytest.mark.parametrize("last_write", ["audit/files", "bronze/orders"])
def test_files_load_atomically_and_exactly_once_after_crash(
    warehouse, inbox, landing, last_write
):
    def run_load(load_time: str) -> None:
        bronze.load_files(
            warehouse, landing, entities=[ORDERS], clock=lambda: at(load_time)
        )

    valid_csv = to_csv_lines(ORDERS, order(1))
    malformed_csv = to_csv_lines(ORDERS, order(2), "?")
    write_landing_files(
        inbox, {"orders_inc_1.csv": valid_csv, "orders_inc_2.csv": malformed_csv}
    )
    with crash_after_writing(warehouse, last_write):
        run_load("07-01 00:00")
    write_landing_files(
        inbox,
        {
            "orders_inc_3.csv": to_csv_lines(ORDERS, order(3)),
            "orders_inc_4.csv": to_csv_lines(ORDERS),
        },
    )
    run_load("07-02 00:00")
    run_load("07-03 00:00")

    loaded_df = bronze.read_incremental_changes(warehouse, ORDERS)
    assert values(loaded_df, "order_id", "loaded_at") == [
        (1, at("07-01 00:00")),
        (3, at("07-02 00:00")),
    ]
    assert values(bronze.quarantined_lines(warehouse), "line_text") == ["?"]
    assert values(
        bronze.file_report(warehouse), "file_name", "status", "records", "rows_loaded"
    ) == [
        ("orders_inc_1.csv", "LOADED", 1, 1),
        ("orders_inc_2.csv", "FAILED", 2, 0),
        ("orders_inc_3.csv", "LOADED", 1, 1),
        ("orders_inc_4.csv", "LOADED", 0, 0),
    ]


def test_skips_already_loaded_file(spark, warehouse, source):
    archive = LineArchive(spark, f"{source.folder}/csv_lines.parquet")
    for _ in range(2):
        source.add_files(
            {"orders_master.csv": to_csv_lines(ORDERS, order(1), order(1))}
        )
        bronze.load_files(warehouse, archive, entities=[ORDERS])
    assert values(bronze.master_rows(warehouse, ORDERS), "order_id") == [1, 1]


def test_loads_file_regardless_of_modification_time(warehouse, inbox, landing):
    write_landing_files(inbox, {"orders_master_1.csv": to_csv_lines(ORDERS, order(1))})
    bronze.load_files(warehouse, landing, entities=[ORDERS])
    write_landing_files(inbox, {"orders_master_2.csv": to_csv_lines(ORDERS, order(2))})
    os.utime(inbox / "orders_master_2.csv", (1, 1))
    bronze.load_files(warehouse, landing, entities=[ORDERS])
    assert values(bronze.master_rows(warehouse, ORDERS), "order_id") == [1, 2]
