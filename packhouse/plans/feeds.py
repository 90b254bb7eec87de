"""Change feeds for the incremental jobs and monitors. Feeds emit only complete loads.

A feed combines the entity streams into one, so a single checkpoint covers them all and a micro-batch
contains parent records together with their children. Each consumer has its own checkpoint.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.entities import Entity
from packhouse.functions.clock import moment
from packhouse.operators.csv_records import INCREMENT, MASTER
from packhouse.operators.joins import union_all
from packhouse.plans import bronze
from packhouse.sources.extract import Extract
from packhouse.sources.scratch import staged
from packhouse.sources.tables import Step
from packhouse.sources.warehouse import Warehouse
from packhouse.streaming.runner import run_stream

Changes = Mapping[Entity, DataFrame]

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Consumer:
    """A named feed subscription. ``MASTER`` records arrive as changes with no sequence number or load time."""

    warehouse: Warehouse
    name: str
    entities: Sequence[Entity]
    kinds: Sequence[str] = (INCREMENT,)


@dataclass(frozen=True)
class Batch:
    """A micro-batch's ``changes`` and its first and last load times. Entities without changes are omitted."""

    changes: Changes
    step: Step
    first_load: datetime | None
    last_load: datetime | None


class Feed(Protocol):
    def raw(self, entity: Entity) -> DataFrame:
        """Return the full-load records that the changes apply to."""

    def changes(self, entity: Entity) -> DataFrame:
        """Return all changes so far without advancing any consumer's checkpoint."""

    def stream(self, consumer: Consumer) -> DataFrame:
        """Return a single stream covering everything ``consumer`` subscribes to."""

    def unpack(
        self, consumer: Consumer, batch_df: DataFrame, step: Step
    ) -> AbstractContextManager[Changes]:
        """Yield the changes of the loads a micro-batch completes. They can be reread until the context exits."""


class ExtractFeed:
    """Feed backed by an extract's tables. Partial loads are buffered in ``audit/<consumer>_waiting`` until complete."""

    def __init__(self, extract: Extract):
        self._extract = extract

    def raw(self, entity: Entity) -> DataFrame:
        return self._extract.raw(entity)

    def changes(self, entity: Entity) -> DataFrame:
        return self._extract.changes(entity)

    def stream(self, consumer: Consumer) -> DataFrame:
        def tag_rows(name: str, df: DataFrame) -> DataFrame:
            return df.select(
                F.lit(name).alias("entity"), "loaded_at", F.struct("*").alias(name)
            )

        readers = {
            MASTER: self._extract.raw_stream,
            INCREMENT: self._extract.change_stream,
        }
        records = [
            tag_rows(e.name, readers[kind](e))
            for e in consumer.entities
            for kind in consumer.kinds
        ]
        manifests = (
            [tag_rows("manifest", self._extract.manifest_stream())]
            if INCREMENT in consumer.kinds
            else []
        )
        return union_all([*records, *manifests])

    @contextmanager
    def unpack(
        self, consumer: Consumer, batch_df: DataFrame, step: Step
    ) -> Iterator[Changes]:
        with staged(self._extract.spark, batch_df, "entity") as incoming_df:
            df = (
                self._whole_loads(consumer, incoming_df, step)
                if INCREMENT in consumer.kinds
                else incoming_df
            )
            yield {
                entity: df.filter(F.col("entity") == entity.name).select(
                    f"{entity.name}.*"
                )
                for entity in consumer.entities
            }

    def _whole_loads(
        self, consumer: Consumer, incoming_df: DataFrame, step: Step
    ) -> DataFrame:
        """Return the buffered and incoming rows that precede the first incomplete load, and buffer the rest.

        Late-arriving rows of an already emitted load are returned immediately, as no further data will complete them.
        """
        buffer = consumer.warehouse.audit(
            f"{consumer.name}_waiting", incoming_df.schema
        )
        if self._extract.finished and not buffer.exists():
            return incoming_df
        df = buffer.read_before(step).unionByName(incoming_df)
        loaded_at = F.col("loaded_at")
        if not buffer.has_taken(step):
            watermark = datetime.fromisoformat(
                buffer.notes().get("handed_on", datetime.min.isoformat())
            )
            count_checks = (
                F.count(entity.name) >= F.zeroifnull(F.max(f"manifest.{entity.name}"))
                for entity in consumer.entities
            )
            is_complete = F.lit(self._extract.finished) | reduce(
                and_, count_checks, F.count("manifest") > 0
            )
            loads_df = (
                df.filter(loaded_at > moment(watermark))
                .groupBy("loaded_at")
                .agg(is_complete.alias("is_whole"))
            )
            first_incomplete = (
                loads_df.filter("NOT is_whole").agg(F.min(loaded_at)).first()[0]
                or datetime.max
            )
            watermark = (
                loads_df.filter(loaded_at < moment(first_incomplete))
                .agg(F.max(loaded_at))
                .first()[0]
                or watermark
            )
            pending_df = df.filter(loaded_at >= moment(first_incomplete))
            buffer.replace(
                pending_df,
                step,
                first_open=first_incomplete.isoformat(),
                handed_on=watermark.isoformat(),
            )
        first_incomplete = datetime.fromisoformat(buffer.notes()["first_open"])
        if first_incomplete < datetime.max:
            _logger.warning(
                "%s waits for the rest of the load of %s, or its manifest",
                consumer.name,
                first_incomplete,
            )
        return df.filter(loaded_at.isNull() | (loaded_at < moment(first_incomplete)))


class BronzeFeed:
    """Feed of rows ingested from files into bronze. A load notification is emitted once all its tables are written."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def raw(self, entity: Entity) -> DataFrame:
        return bronze.master_rows(self._warehouse, entity)

    def changes(self, entity: Entity) -> DataFrame:
        return bronze.read_incremental_changes(self._warehouse, entity)

    def stream(self, consumer: Consumer) -> DataFrame:
        return bronze.stream_load_notifications(self._warehouse)

    @contextmanager
    def unpack(
        self, consumer: Consumer, batch_df: DataFrame, step: Step
    ) -> Iterator[Changes]:
        yield bronze.read_notified_changes(
            self._warehouse, batch_df, consumer.entities, consumer.kinds
        )


def consume(
    consumer: Consumer,
    feed: Feed,
    handler: Callable[[Batch], object],
    every: str | None = None,
) -> None:
    """Read ``feed`` from the consumer's checkpoint and call ``handler`` for each non-empty batch."""

    def on_batch(batch_df: DataFrame, step: Step) -> None:
        with feed.unpack(consumer, batch_df, step) as changes:
            loads_df = union_all(
                changes[e].select(F.lit(e.name).alias("entity"), "loaded_at")
                for e in changes
            )
            names, first, last = loads_df.agg(
                F.collect_set("entity"), F.min("loaded_at"), F.max("loaded_at")
            ).first()
            if names:
                handler(
                    Batch(
                        {e: changes[e] for e in changes if e.name in names},
                        step,
                        first,
                        last,
                    )
                )

    run_stream(
        consumer.warehouse, consumer.name, feed.stream(consumer), on_batch, every=every
    )


def get_load_times(changes: Changes) -> DataFrame:
    """Return the distinct ``loaded_at`` timestamps in a batch."""
    return union_all(df.select("loaded_at") for df in changes.values()).distinct()


@dataclass(frozen=True)
class LoadGroup:
    """Consecutive loads in a batch that are committed together under their own step."""

    step: Step
    previous_load: datetime | None
    last_load: datetime
    is_final: bool

    def share(self, changes: Changes, time_column: str = "loaded_at") -> Changes:
        """Filter ``changes`` to this group's time range. Together, a batch's groups cover every change."""
        timestamp = F.col(time_column)
        after_start = (
            F.lit(True)
            if self.previous_load is None
            else timestamp > moment(self.previous_load)
        )
        at_or_before_end = (
            F.lit(True) if self.is_final else timestamp <= moment(self.last_load)
        )
        return {
            entity: df.filter(after_start & at_or_before_end)
            for entity, df in changes.items()
        }


def plan_load_groups(
    consumer: Consumer, batch: Batch, load_by_load: bool
) -> list[LoadGroup]:
    """Split a batch into one group per load, or a single group for all its loads.

    The grouping is persisted, so a restart resumes the same groups even if ``load_by_load`` has changed.
    """
    last_load_df = consumer.warehouse.spark.range(1, numPartitions=1).select(
        moment(batch.last_load).alias("loaded_at")
    )
    groups_table = consumer.warehouse.audit(f"{consumer.name}_passes")
    groups_df = groups_table.replace(
        get_load_times(batch.changes) if load_by_load else last_load_df, batch.step
    )
    end_times = sorted(row.loaded_at for row in groups_df.collect())
    return [
        LoadGroup(
            batch.step.part(index),
            previous_load,
            last_load,
            is_final=last_load == end_times[-1],
        )
        for index, (previous_load, last_load) in enumerate(
            zip([None, *end_times], end_times)
        )
    ]
