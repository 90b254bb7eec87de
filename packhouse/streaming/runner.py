"""Run streaming queries that write to warehouse tables with exactly-once semantics."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from packhouse.sources.tables import Step
from packhouse.sources.warehouse import Warehouse

_logger = logging.getLogger(__name__)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Step], object],
    *,
    every: str | None = None,
) -> None:
    """Pass each micro-batch of ``stream`` to ``process_batch``, resuming from the checkpoint for ``name``.

    Returns once all available data is processed or, given a trigger interval such as ``every="5 minutes"``,
    runs until the stream is stopped. After a failure, Spark replays the unfinished batch with the same
    ``Step``, so table writes that ``process_batch`` already committed aren't repeated.
    """
    stream_id: Future[str] = Future()
    failures: list[Exception] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        try:
            process_batch(batch, Step(stream_id.result(), (batch_id,)))
            warehouse.remove_expired()
        except Exception as exc:
            failures.append(exc)
            raise
        _logger.info(
            "%s finished batch %d in %.1f s",
            name,
            batch_id,
            time.monotonic() - start_time,
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.trigger(**trigger).foreachBatch(on_batch)
    query = writer.start(checkpointLocation=warehouse.checkpoint(name))
    stream_id.set_result(f"{name}:{query.id}")
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if failures:
            raise failures[0] from None
        raise
    finally:
        query.stop()
