"""Pure-Python reference implementation of merges and SCD Type 2 history, applying one change at a time."""

from datetime import datetime

from packhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    EVENTS,
    INVENTORY,
    ORDERS,
    Entity,
)
from tests.odd_data import LOAD_TIMES
from tests.support import read_records

Tables = dict[Entity, list[dict]]

_UPDATED_COLUMNS = {
    ORDERS: ("customer_id", "order_value", "status"),
    EVENTS: ("event_type", "event_time"),
}
_PARENT_ENTITIES = {ORDERS: (CUSTOMERS,), EVENTS: (ORDERS, EMPLOYEES)}


def _read_change_batch(
    source_dir: str, entity: Entity, loaded_at: datetime
) -> list[dict]:
    changes = sorted(
        read_records(source_dir, f"{entity.name}_inc"),
        key=lambda change: change["change_id"],
    )
    return [
        {name: change[name] for name in entity.columns}
        for change in changes
        if change["loaded_at"] == loaded_at
    ]


def _is_valid_range(low: object, high: object) -> bool:
    return low is not None and high is not None and low <= high


def _has_valid_values(entity: Entity, record: dict) -> bool:
    if entity == ORDERS:
        return _is_valid_range(0, record["order_value"]) and _is_valid_range(
            1, record["item_count"]
        )
    if entity == EVENTS:
        return record["event_type"] in ("pick", "pack", "qc", "ship")
    if entity == EMPLOYEES and not _is_valid_range(
        record["shift_start"], record["shift_end"]
    ):
        return False
    if entity == INVENTORY and not _is_valid_range(
        record["reserved_qty"], record["on_hand_qty"]
    ):
        return False
    return record[entity.key] is not None


def _find_rows_by_key(tables: Tables, entity: Entity, record: dict) -> list[dict]:
    return [
        row
        for row in tables[entity]
        if row[entity.key] is not None and row[entity.key] == record[entity.key]
    ]


def _upsert_record(tables: Tables, entity: Entity, record: dict) -> None:
    matches = _find_rows_by_key(tables, entity, record)
    if matches and entity in _UPDATED_COLUMNS:
        for row in matches:
            row.update({name: record[name] for name in _UPDATED_COLUMNS[entity]})
    else:
        tables[entity] = [
            *(row for row in tables[entity] if row not in matches),
            record,
        ]


def merge_all_changes(
    tables: Tables, source_dir: str, retry_orphans: bool = False
) -> None:
    """Upsert the changes from an edge-case source into the silver ``tables`` in place."""
    pending_orphans: list[dict] = []
    for loaded_at in LOAD_TIMES:
        for entity in ENTITIES:
            batch = [
                record
                for record in _read_change_batch(source_dir, entity, loaded_at)
                if _has_valid_values(entity, record)
            ]
            if entity == EVENTS:
                batch = pending_orphans + batch
                pending_orphans = []
            for record in batch:
                if all(
                    _find_rows_by_key(tables, parent, record)
                    for parent in _PARENT_ENTITIES.get(entity, ())
                ):
                    _upsert_record(tables, entity, record)
                elif entity == EVENTS and retry_orphans:
                    pending_orphans.append(record)


def add_all_versions(
    versions: list[dict],
    source_dir: str,
    entity: Entity,
    tracked_columns: tuple[str, ...],
) -> None:
    """Apply the changes from an edge-case source to a dimension's initial SCD Type 2 ``versions`` in place."""
    for loaded_at in LOAD_TIMES:
        valid_records = (
            record
            for record in _read_change_batch(source_dir, entity, loaded_at)
            if _has_valid_values(entity, record)
        )
        for key, record in {
            record[entity.key]: record for record in valid_records
        }.items():
            prior_versions = [
                version for version in versions if version[entity.key] == key
            ]
            if prior_versions:
                if all(
                    (prior_versions[-1][name] or "") == (record[name] or "")
                    for name in tracked_columns
                ):
                    continue
                prior_versions[-1].update(end_date=loaded_at.date(), is_active=False)
            scd_fields = {
                "effective_date": loaded_at.date(),
                "end_date": None,
                "is_active": True,
            }
            versions.append(
                record | scd_fields | {"version_no": len(prior_versions) + 1}
            )
