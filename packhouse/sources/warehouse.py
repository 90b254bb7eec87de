"""Warehouse layout: maps each table to its location under the root folder."""

import time
from collections.abc import Callable
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from packhouse.entities import ENTITIES, Entity
from packhouse.session import RUNTIME_SETTINGS, apply_default_settings
from packhouse.sources.folders import Folder
from packhouse.sources.scratch import scratch_folder
from packhouse.sources.tables import Layout, Table

LAYERS = ("bronze", "silver", "gold", "audit", "live", "reports")

# How long a superseded table version remains readable by running queries.
RETENTION = timedelta(hours=6)

# Events are sorted by order ID because anomalies are detected per order; ``event_orders`` maps event IDs to orders.
_LAYOUTS = {
    **{f"bronze/{entity.name}": Layout(sorted_by=["load_no"]) for entity in ENTITIES},
    **{
        f"silver/{entity.name}": Layout([entity.key], [entity.key])
        for entity in ENTITIES
    },
    "silver/events": Layout(["event_id"], ["order_id"]),
    "silver/event_orders": Layout(sorted_by=["event_id"]),
    "gold/dim_customers": Layout(["customer_sk"], ["customer_id"]),
    "gold/dim_employees": Layout(["employee_sk"], ["employee_id"]),
    "gold/workloads": Layout(["employee_id"], ["employee_id"]),
    "gold/anomalies": Layout(["subject_id", "subject"], ["subject_id"]),
    "gold/anomaly_history": Layout(
        ["subject_id", "issue_type", "id", "episode_no"], ["subject_id"]
    ),
    "gold/stock_mismatches": Layout(["digest"], ["inventory_id"]),
    "audit/orphan_events": Layout(["loaded_at", "change_id"]),
}


class Warehouse:
    """All tables and stream checkpoints for one site. All state needed to resume a job is stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, retention: timedelta = RETENTION
    ):
        apply_default_settings(spark, RUNTIME_SETTINGS)
        self.spark = spark
        self.root = Folder(spark, root)
        # Callback invoked with the full name of each table modified through this instance.
        self.on_commit: Callable[[str], None] | None = None
        self._retention = retention
        self._own_folders: set[str] = set()
        self._expiring: set[str] = set()
        self._last_sweep = time.monotonic()
        self._sweeping = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage for the lifetime of the application."""
        return cls(spark, scratch_folder(spark).path)

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        layout: Layout = Layout(),
    ) -> Table:
        """A table by its full name, such as ``silver/orders``."""
        return Table(
            self.spark,
            self.root,
            name,
            schema,
            _LAYOUTS.get(name, layout),
            self._committed,
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table by its full name."""
        return self.table(name).read()

    def bronze(self, entity: Entity) -> Table:
        """Return the entity's bronze table: typed records as ingested."""
        return self.table(f"bronze/{entity.name}", entity.bronze_schema)

    def silver(self, entity: Entity) -> Table:
        """Return the entity's silver table: valid records with changes merged in."""
        return self.table(f"silver/{entity.name}")

    def gold(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a gold table: facts, dimensions, anomalies or dashboard data."""
        return self.table(f"gold/{name}", schema)

    def audit(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return an audit table, which records what was loaded, rejected or quarantined, and why."""
        return self.table(f"audit/{name}", schema)

    def live(
        self, name: str, schema: StructType | str, layout: Layout = Layout()
    ) -> Table:
        """Return a table maintained by a streaming monitor."""
        return self.table(f"live/{name}", schema, layout)

    def report(self, name: str) -> Table:
        """Return the table holding the latest result of an analysis or model."""
        return self.table(f"reports/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root.path}/checkpoints/{stream_name}"

    def tables(self, *layers: str) -> list[Table]:
        """List the existing tables in the given layers (all layers by default)."""
        candidates = (
            self.table(f"{layer}/{name}")
            for layer in layers or LAYERS
            for name in self.root.names(layer)
        )
        return [table for table in candidates if table.exists()]

    def unused_folders(self) -> list[str]:
        """List data folders that no table references. They are safe to delete while no job or reader is running."""
        referenced = self._needed_folders()
        all_folders = (
            f"{table.name}/{name}"
            for table in self.tables()
            for name in self.root.names(table.name)
        )
        return [
            f"{self.root.path}/{folder}"
            for folder in all_folders
            if "=" in folder and folder not in referenced
        ]

    def remove_expired(self) -> None:
        """Delete folders written through this instance that have been unreferenced for the retention period.

        Streams call this after every batch, so long-running streams clean up their own obsolete data.
        """
        with self._sweeping:
            if time.monotonic() - self._last_sweep < self._retention.total_seconds():
                return
            unused = self._own_folders.copy() - self._needed_folders()
            for folder in unused & self._expiring:
                self.root.discard(folder)
                self._own_folders.remove(folder)
            self._expiring, self._last_sweep = unused - self._expiring, time.monotonic()

    def _needed_folders(self) -> set[str]:
        return set().union(*(table.needed_folders() for table in self.tables()))

    def _committed(self, table_name: str, new_folders: list[str]) -> None:
        self._own_folders.update(new_folders)
        if self.on_commit:
            self.on_commit(table_name)
