"""Test data builders and assertion helpers. All names and contact details are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packhouse.entities import ENTITIES, Entity
from packhouse.sources.warehouse import Warehouse

LINES_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("line_no", "long")
    .add("line_text", "string")
)

_change_ids = count(1)


def at(text: str) -> datetime:
    """Parse a timestamp in 2024, e.g. ``at("03-01 10:00")``."""
    return datetime.fromisoformat(f"2024-{text}")


def day(text: str) -> date:
    return at(text).date()


def customer(customer_id, **values) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": "Test Person",
        "email": f"person{customer_id}@mail.example",
        "phone": f"555-{customer_id}",
        "city": "Northtown",
        "state": "AP",
        "segment": "consumer",
        "registration_date": day("01-01"),
    } | values


def employee(employee_id, **values) -> dict:
    return {
        "employee_id": employee_id,
        "employee_name": "Test Worker",
        "role": "picker",
        "shift_start": at("06-28 06:00"),
        "shift_end": at("06-28 14:00"),
        "hub_id": "HUB-1",
        "join_date": day("01-01"),
        "status": "active",
    } | values


def stock(inventory_id, **values) -> dict:
    return {
        "inventory_id": inventory_id,
        "sku_id": "SKU-1",
        "sku_name": "kettle",
        "category": "home",
        "on_hand_qty": 20,
        "reserved_qty": 5,
        "reorder_level": 10,
        "last_restock_date": day("01-01"),
        "warehouse_id": "WH-1",
    } | values


def order(order_id, **values) -> dict:
    return {
        "order_id": order_id,
        "customer_id": 1,
        "order_date": day("03-01"),
        "promised_ship_date": day("03-04"),
        "order_value": Decimal("10.00"),
        "item_count": 1,
        "order_channel": "web",
        "priority_flag": 0,
        "status": "created",
    } | values


def event(event_id, event_type="pick", event_time=at("03-01 10:00"), **values) -> dict:
    return {
        "event_id": event_id,
        "order_id": 1,
        "employee_id": 1,
        "event_type": event_type,
        "event_time": event_time,
        "remarks": None,
    } | values


def load(loaded_at: str, *records: dict) -> list[dict]:
    """Build the change records of one load, assigning change IDs in the given order."""
    return [
        {"change_id": next(_change_ids), "loaded_at": at(loaded_at)} | record
        for record in records
    ]


def _to_arrow_table(records: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))


def create_df(
    spark: SparkSession, entity: Entity, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(records, entity.schema), entity.schema)


def create_changes_df(
    spark: SparkSession, entity: Entity, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(records, entity.change_schema), entity.change_schema
    )


class Source:
    """A directory of initially empty source tables. Each write appends a new file."""

    def __init__(self, path: Path):
        self.folder = str(path)
        self._file_numbers = count()
        self.add_files({})
        for entity in ENTITIES:
            self.add_raw(entity, [])
            self.add_changes(entity, [])

    def add_raw(self, entity: Entity, records: Iterable[dict]) -> None:
        self._add(f"{entity.name}_raw", records, entity.schema)

    def add_changes(self, entity: Entity, records: Iterable[dict]) -> None:
        self._add(f"{entity.name}_inc", records, entity.change_schema)

    def copy_full_load(self, source_dir: str) -> None:
        for entity in ENTITIES:
            self.add_raw(entity, read_records(source_dir, f"{entity.name}_raw"))

    def copy_loads(self, source_dir: str, load_times: Sequence[datetime]) -> None:
        """Copy the given loads from all five change feeds of another source."""
        feeds = {
            entity: read_records(source_dir, f"{entity.name}_inc")
            for entity in ENTITIES
        }
        self.add_loads(
            {
                entity: [row for row in feeds[entity] if row["loaded_at"] in load_times]
                for entity in ENTITIES
            }
        )

    def add_loads(self, changes: Mapping[Entity, Sequence[dict]]) -> None:
        """Write complete loads and their manifests."""
        for entity, entity_changes in changes.items():
            self.add_changes(entity, entity_changes)
        self.announce(changes)

    def announce(self, changes: Mapping[Entity, Sequence[dict]]) -> None:
        """Write only the manifests for the loads in ``changes``."""
        row_counts = {
            entity.name: Counter(row["loaded_at"] for row in changes[entity])
            for entity in changes
        }
        manifests = (
            {"loaded_at": loaded_at.isoformat()}
            | {name: counts[loaded_at] for name, counts in row_counts.items()}
            for loaded_at in set().union(*row_counts.values())
        )
        folder = write_landing_files(
            Path(self.folder) / "manifests",
            {"_unfinished": list(map(json.dumps, manifests))},
        )
        (folder / "_unfinished").rename(folder / f"{next(self._file_numbers)}.json")

    def add_files(self, files: Mapping[str, Sequence[str]]) -> None:
        """Append CSV files to the line archive. ``files`` maps each file name to its lines."""
        line_records = (
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        )
        self._add("csv_lines", line_records, LINES_SCHEMA)

    def _add(self, table: str, records: Iterable[dict], schema: StructType) -> None:
        folder = Path(self.folder) / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(records, schema), folder / "_unfinished")
        (folder / "_unfinished").rename(
            folder / f"part-{next(self._file_numbers)}.parquet"
        )


def csv_line(record: dict) -> str:
    return ",".join("" if value is None else str(value) for value in record.values())


def to_csv_lines(entity: Entity, *records: dict | str) -> list[str]:
    """Return a CSV header followed by one line per record. String records are passed through unchanged."""
    return [
        ",".join(entity.columns),
        *(row if isinstance(row, str) else csv_line(row) for row in records),
    ]


def write_landing_files(folder: Path, files: Mapping[str, Sequence[str]]) -> Path:
    """Write CSV files to a landing folder. ``files`` maps each file name to its lines."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return folder


def read_records(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def run_sql(
    source_dir: str, sql: str, changes_up_to: datetime = datetime.max
) -> list[dict]:
    """Run a DuckDB query against the tables in a source directory and return its rows."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            predicate = (
                f"loaded_at <= TIMESTAMP '{changes_up_to}'"
                if path.stem.endswith("_inc")
                else "true"
            )
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}') WHERE {predicate}"
            )
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def _to_multiset(rows: DataFrame | Iterable[dict]) -> Counter:
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple((name, _normalize_value(value)) for name, value in row.items())
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows are equal, ignoring row order. Column order and duplicate counts must match."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"surplus rows: {extra[:3]}\nmissing rows: {missing[:3]}"


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def crash_after_writing(warehouse: Warehouse, table: str) -> Iterator[None]:
    """Crash the enclosed job right after it commits to ``table``. Fail the test if it never does."""

    def crash_on_commit(committed_table: str) -> None:
        if committed_table == table:
            raise SimulatedCrash(table)

    warehouse.on_commit = crash_on_commit
    try:
        with pytest.raises(SimulatedCrash):
            yield
    finally:
        warehouse.on_commit = None
