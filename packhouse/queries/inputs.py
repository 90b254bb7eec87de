"""Shared query inputs: reporting dates and the upstream silver and gold tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import EVENTS, ORDERS, Entity
from packhouse.operators import history, quality
from packhouse.operators.history import Dimension
from packhouse.operators.lifecycle import order_lifecycle
from packhouse.plans import gold
from packhouse.plans.feeds import ExtractFeed
from packhouse.plans.merges import MergeOptions, run_merges
from packhouse.plans.silver import build_silver
from packhouse.session import RUNTIME_SETTINGS, apply_default_settings
from packhouse.sources.extract import Extract
from packhouse.sources.warehouse import Warehouse

# The full load covers this period and is ingested and analysed immediately after it ends.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 6, 30)
RUN_TIME = datetime(2024, 7, 1)


class Inputs(Extract):
    """A completed extract and its derived tables. Tables returned as DataFrames are computed on demand."""

    def __init__(self, spark: SparkSession, extract_dir: str):
        apply_default_settings(spark, RUNTIME_SETTINGS)
        super().__init__(spark, extract_dir, finished=True)

    def clean(self, entity: Entity) -> DataFrame:
        """Return the entity's silver table: its validated, deduplicated full load."""
        return quality.clean(entity, self.raw)

    def valid(self, entity: Entity) -> DataFrame:
        """Like ``clean``, but skip deduplication to avoid a shuffle where duplicates can't affect the result."""
        return quality.filter_valid_rows(
            self.raw(entity), quality.RULES[entity], self.raw
        )

    def scans(self) -> DataFrame:
        """Return ``valid`` events without the order foreign key check.

        Intended for first or last scan lookups, where the join to clean orders already excludes unknown orders.
        """
        rules = [rule for rule in quality.RULES[EVENTS] if rule.name != "order"]
        return quality.filter_valid_rows(self.raw(EVENTS), rules, self.raw)

    def lifecycle(self) -> DataFrame:
        """Return the stage timestamps of each order in the full load."""
        return order_lifecycle(self.valid(ORDERS), self.scans())

    def first_versions(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's initial SCD Type 2 versions."""
        return history.first_versions(
            dimension, self.valid(dimension.entity), RUN_TIME.date()
        )

    def all_versions(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's SCD Type 2 history with all changes applied."""
        return history.extend(
            dimension, self.first_versions(dimension), self.changes(dimension.entity)
        )

    def store_all_versions(
        self, warehouse: Warehouse, dimension: Dimension
    ) -> DataFrame:
        """Write a dimension's full history to gold in a single batch and return the stored table."""
        versions_df = history.with_surrogate_keys(
            dimension, self.all_versions(dimension)
        )
        return warehouse.gold(dimension.table_name).replace(versions_df)

    def built(self, *entities: Entity, for_small_loads: bool = False) -> Warehouse:
        """Build a temporary warehouse with the silver tables of ``entities`` and their gold snapshots."""
        warehouse = Warehouse.temporary(self.spark)
        build_silver(warehouse, self.raw, entities, for_small_loads)
        gold.publish_snapshots(
            warehouse, [entity for entity in entities if entity in gold.SNAPSHOTS]
        )
        return warehouse

    def merged(
        self, *entities: Entity, options: MergeOptions = MergeOptions()
    ) -> Warehouse:
        """Build a temporary warehouse and merge all changes for ``entities``. Other parent tables are not updated."""
        rules = [rule for entity in entities for rule in quality.RULES[entity]]
        parents = [
            rule.parent for rule in rules if isinstance(rule, quality.ForeignKeyRule)
        ]
        warehouse = self.built(*dict.fromkeys([*parents, *entities]))
        run_merges(warehouse, ExtractFeed(self), entities, options)
        return warehouse
