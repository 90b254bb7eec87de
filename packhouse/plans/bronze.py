"""Ingest landed CSV files into the bronze tables, exactly once per file.

A bronze row is a typed record prefixed with ``load_no`` and ``file_name``. Rows from incremental files also have
``loaded_at`` and a ``change_id`` that orders them by file name and line; both are null for rows from master files.
"""

import json
from collections.abc import Callable, Sequence
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.entities import ENTITIES, Entity
from packhouse.functions.arithmetic import total
from packhouse.functions.clock import moment, now
from packhouse.operators.csv_records import (
    INCREMENT,
    LOAD_KINDS,
    MASTER,
    bad_lines,
    is_header,
    parse_lines,
)
from packhouse.operators.joins import lookup_join, union_all
from packhouse.session import map_concurrently
from packhouse.sources.extract import file_stream_reader
from packhouse.sources.landing import Landing
from packhouse.sources.scratch import staged
from packhouse.sources.tables import Step, Table
from packhouse.sources.warehouse import Warehouse
from packhouse.streaming.runner import run_stream

LOADED, FAILED = "LOADED", "FAILED"

_FILE_LOG_SCHEMA = (
    "file_name string, entity string, load_kind string, records bigint, bad_records bigint, "
    "status string, file_no int, loaded_at timestamp_ntz"
)
_QUARANTINE_SCHEMA = (
    "file_name string, line_text string, reason string, column_name string"
)

# Directory under the warehouse root that holds notifications of completed loads.
_NOTIFICATIONS_DIR = "loads"
_NOTIFICATIONS_PER_BATCH = 1000

# The low bits of a change_id hold the line's position, which allows files of up to a terabyte.
_POSITION_BITS = 40


class OnBadLine(Enum):
    """How to handle a file that contains a malformed line. The line itself is always quarantined."""

    FAIL_FILE = "fail-file"
    SKIP_LINE = "skip-line"


def master_rows(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read an entity's full-load records from bronze."""
    return (
        warehouse.bronze(entity)
        .read()
        .filter(F.col("loaded_at").isNull())
        .select(*entity.columns)
    )


def read_incremental_changes(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the rows appended since the full load as change records."""
    return _as_changes(warehouse.bronze(entity).read(), [INCREMENT])


def _as_changes(df: DataFrame, load_kinds: Sequence[str]) -> DataFrame:
    kind_filters = {MASTER: "loaded_at IS NULL", INCREMENT: "loaded_at IS NOT NULL"}
    return df.filter(" OR ".join(kind_filters[kind] for kind in load_kinds)).drop(
        "load_no", "file_name"
    )


def quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Return every line that failed parsing, with the failure reason."""
    return _quarantine_table(warehouse).read()


def _quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.audit("quarantined_lines", _QUARANTINE_SCHEMA)


def file_log_table(warehouse: Warehouse) -> Table:
    """Return the audit table that records the status and load time of every processed file."""
    return warehouse.audit("files", _FILE_LOG_SCHEMA)


def validate_files(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Validate all landed files without loading them. Save the malformed lines for repair and return them."""
    malformed_lines = union_all(
        bad_lines(parse_lines(landing.lines(entity.name), entity))
        for entity in ENTITIES
    )
    return warehouse.audit("landing_quarantine").replace(malformed_lines)


def load_files(
    warehouse: Warehouse,
    landing: Landing,
    load_kinds: Sequence[str] = LOAD_KINDS,
    entities: Sequence[Entity] = ENTITIES,
    *,
    on_bad_line: OnBadLine = OnBadLine.FAIL_FILE,
    clock: Callable[[], datetime] = now,
    every: str | None = None,
) -> None:
    """Ingest files of the given load kinds and entities that have arrived since the last run, as a single load.

    Each file's status is logged first and all later writes derive from the log, so replays are idempotent.
    File names that are already logged are skipped, so a repaired file needs a new name.
    """
    file_log = file_log_table(warehouse)

    def process_batch(batch: DataFrame, step: Step) -> None:
        with staged(warehouse.spark, batch, "entity") as records:
            files = file_log.append(
                _compute_file_statuses(records, file_log.read(), on_bad_line, clock()),
                step,
            )
            load_no = file_log.change_number(step)
            _append_records(warehouse, records, files, entities, load_no, step)
        _publish_load_notification(warehouse, load_no)

    stream_name = "_".join(["load", *load_kinds, *(entity.name for entity in entities)])
    parsed = union_all(
        parse_lines(landing.line_stream(entity.name), entity, load_kinds)
        for entity in entities
    )
    run_stream(warehouse, stream_name, parsed, process_batch, every=every)


def _compute_file_statuses(
    records: DataFrame,
    logged_files: DataFrame,
    on_bad_line: OnBadLine,
    loaded_at: datetime,
) -> DataFrame:
    should_fail = (F.col("bad_records") > 0) & F.lit(on_bad_line is OnBadLine.FAIL_FILE)
    return (
        records.groupBy("file_name", "entity", "load_kind")
        .agg(
            F.count_if(~is_header()).alias("records"),
            F.count("reason").alias("bad_records"),
        )
        .join(logged_files, "file_name", "left_anti")
        .withColumns(
            {
                "status": F.when(should_fail, FAILED).otherwise(LOADED),
                # The window input is only one row per file in the batch.
                "file_no": F.row_number().over(
                    Window.partitionBy("entity").orderBy("file_name")
                ),
                "loaded_at": moment(loaded_at),
            }
        )
    )


def _append_records(
    warehouse: Warehouse,
    records: DataFrame,
    files: DataFrame,
    entities: Sequence[Entity],
    load_no: int,
    step: Step,
) -> None:
    """Append accepted lines from the newly logged ``files`` to bronze, and malformed lines to quarantine."""
    file_statuses = files.select("file_name", "status", "file_no", "loaded_at")
    lines = lookup_join(
        records.filter(~is_header()), file_statuses, "file_name", "inner"
    )
    is_change = F.col("load_kind") == INCREMENT
    overflow_error = F.raise_error(
        F.concat("file_name", F.lit(" is too large to number its changes; split it"))
    )
    position = F.when(
        F.col("position") < 2**_POSITION_BITS, F.col("position")
    ).otherwise(overflow_error)
    change_id = F.col("file_no").cast("bigint") * 2**_POSITION_BITS + position
    accepted = lines.filter(
        F.col("reason").isNull() & (F.col("status") == LOADED)
    ).withColumns(
        {
            "change_id": F.when(is_change, change_id),
            "loaded_at": F.when(is_change, F.col("loaded_at")),
        }
    )
    rows_by_table = {_quarantine_table(warehouse): bad_lines(lines)}
    for entity in entities:
        rows_by_table[warehouse.bronze(entity)] = accepted.filter(
            F.col("entity") == entity.name
        ).select(
            F.lit(load_no).cast("bigint").alias("load_no"),
            "file_name",
            "change_id",
            "loaded_at",
            f"{entity.name}.*",
        )
    map_concurrently(
        warehouse.spark,
        lambda table: table.append(rows_by_table[table], step),
        rows_by_table,
    )


def _publish_load_notification(warehouse: Warehouse, load_no: int) -> None:
    """Notify consumers of a load only after all its tables are written, so they never see a child before its parent."""
    if not warehouse.root.holds(
        notification_path := f"{_NOTIFICATIONS_DIR}/{load_no}.json"
    ):
        warehouse.root.create_text(notification_path, json.dumps({"load_no": load_no}))


def stream_load_notifications(warehouse: Warehouse) -> DataFrame:
    """Return a streaming DataFrame with the ``load_no`` of each completed load."""
    reader = file_stream_reader(warehouse.spark).option(
        "maxFilesPerTrigger", _NOTIFICATIONS_PER_BATCH
    )
    return reader.schema("load_no bigint").json(
        f"{warehouse.root.path}/{_NOTIFICATIONS_DIR}/*.json"
    )


def read_notified_changes(
    warehouse: Warehouse,
    notifications: DataFrame,
    entities: Sequence[Entity],
    load_kinds: Sequence[str],
) -> dict[Entity, DataFrame]:
    """Read the changes for a ``stream_load_notifications`` micro-batch. Parquet filter pushdown skips other loads."""
    is_notified = F.col("load_no").isin(
        [row.load_no for row in notifications.collect()]
    )
    return {
        entity: _as_changes(
            warehouse.bronze(entity).read().filter(is_notified), load_kinds
        )
        for entity in entities
    }


def file_report(warehouse: Warehouse) -> DataFrame:
    """Report each logged file's status and its actual row count in bronze."""
    bronze_rows = union_all(
        warehouse.bronze(entity).read().select("file_name") for entity in ENTITIES
    )
    return (
        file_log_table(warehouse)
        .read()
        .join(
            bronze_rows.groupBy("file_name").agg(F.count("*").alias("rows_loaded")),
            "file_name",
            "left",
        )
        .select(
            "file_name",
            "entity",
            "load_kind",
            "records",
            "bad_records",
            "status",
            "rows_loaded",
        )
        .fillna({"rows_loaded": 0})
    )


def increment_report(warehouse: Warehouse) -> DataFrame:
    """Per entity, count the loaded and failed incremental files and the rows added on top of the master rows."""
    entity_names = F.explode(F.lit([entity.name for entity in ENTITIES])).alias(
        "entity"
    )
    all_entities = warehouse.spark.range(1, numPartitions=1).select(entity_names)
    is_increment = F.col("load_kind") == INCREMENT
    return (
        union_all([file_report(warehouse), all_entities])
        .groupBy("entity")
        .agg(
            total(F.when(~is_increment, F.col("rows_loaded"))).alias("master_rows"),
            F.count_if(is_increment & (F.col("status") == LOADED)).alias(
                "files_loaded"
            ),
            F.count_if(is_increment & (F.col("status") == FAILED)).alias(
                "files_failed"
            ),
            total(F.when(is_increment, F.col("rows_loaded"))).alias("rows_added"),
            total("rows_loaded").alias("total_rows"),
        )
    )


def store_full_load(warehouse: Warehouse, entity: Entity, records: DataFrame) -> None:
    """Overwrite a bronze table with records that are already typed, such as those from an extract."""
    warehouse.bronze(entity).replace(records.to(entity.bronze_schema))


def replay_delivery(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Simulate a duplicate delivery by appending a bronze table to itself, and report total and distinct row counts."""
    table = warehouse.bronze(entity)
    original_rows = table.read()
    table.append(original_rows)
    counts_after = (
        table.read()
        .groupBy(*entity.columns)
        .agg(F.count("*").alias("copies"))
        .agg(total("copies").alias("rows_after"), F.count("*").alias("distinct_rows"))
    )
    rows_before = original_rows.agg(F.count("*")).scalar()
    return counts_after.select(
        F.lit(entity.name).alias("entity"), rows_before.alias("rows_before"), "*"
    )
