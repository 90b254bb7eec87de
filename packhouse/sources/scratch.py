"""Materialize intermediate results as Parquet on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from packhouse.sources.folders import NO_SUCCESS_MARKER_OPTIONS, TemporaryFolder

# A function that writes a DataFrame and reads it back: ``materialize`` or ``Workspace.keep``.
Materializer = Callable[[DataFrame], DataFrame]


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = f"file:{tempfile.gettempdir()}"
    return TemporaryFolder(spark, checkpoint_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` and read them back, truncating the lineage and giving Spark accurate size statistics.

    The files remain until the application ends. Use a ``Workspace`` for short-lived intermediate results.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, scratch_folder(spark))


class Workspace:
    """A context manager that materializes intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        folder = scratch_folder(self._spark)
        materialized_df = _write_and_read(self._spark, rows, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, materialized_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by ``keep`` before the context exits."""
        self._folders.pop(materialized_df).remove()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for materialized_df in list(self._folders):
            self.release(materialized_df)


@contextmanager
def staged(
    spark: SparkSession, batch: DataFrame, *partition_by: str
) -> Iterator[DataFrame]:
    """Materialize a micro-batch for the duration of the ``with`` block.

    The result is bound to ``spark`` rather than the streaming query's session, where adaptive
    query execution, and therefore skew join handling, may be disabled.
    """
    with scratch_folder(spark) as folder:
        yield _write_and_read(spark, batch, folder, *partition_by)


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: TemporaryFolder, *partition_by: str
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy=list(partition_by)
    )
    return spark.read.schema(rows.schema).parquet(path)
