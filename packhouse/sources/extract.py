"""Readers for a typed source system export, with one full load and one change feed per entity."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from packhouse.entities import ENTITIES, Entity
from packhouse.sources.folders import Folder

# Approximate micro-batch size for streaming a full load, so that a restart resumes instead of starting over.
RAW_BATCH_BYTES = 2**38

_MANIFEST_SCHEMA = "loaded_at timestamp_ntz, " + ", ".join(
    f"{entity.name} bigint" for entity in ENTITIES
)


class Extract:
    """A folder with ``<entity>_raw.parquet`` and ``<entity>_inc.parquet``, each a file or a folder of files.

    An incremental load may arrive as many files, in any order, so the exporter records its row counts in a file
    under ``manifests/``, such as ``{"loaded_at": "2024-07-06T02:00:00", "orders": 120, "events": 480}``. Manifests are
    not needed if the extract is ``finished``: all loads are complete, and nothing is added while a job reads it.
    """

    def __init__(self, spark: SparkSession, folder: str, finished: bool = False):
        self.spark = spark
        self.folder = folder
        self.finished = finished

    def raw(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(entity.schema).parquet(self._path(entity, "raw"))

    def changes(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(entity.change_schema).parquet(
            self._path(entity, "inc")
        )

    def records(self, entity: Entity) -> DataFrame:
        """Return the union of the full load and all change records."""
        return self.raw(entity).union(self.changes(entity).select(*entity.columns))

    def raw_stream(self, entity: Entity) -> DataFrame:
        """Stream the full load using the change schema, with a null sequence number and timestamp."""
        path = self._path(entity, "raw")
        return read_parquet_stream(
            self.spark, path, entity.change_schema, maxBytesPerTrigger=RAW_BATCH_BYTES
        )

    def change_stream(self, entity: Entity) -> DataFrame:
        return read_parquet_stream(
            self.spark, self._path(entity, "inc"), entity.change_schema
        )

    def manifest_stream(self) -> DataFrame:
        reader = file_stream_reader(self.spark).schema(_MANIFEST_SCHEMA)
        return reader.json(f"{self.folder}/manifests/*.json", mode="FAILFAST")

    def _path(self, entity: Entity, kind: str) -> str:
        return f"{self.folder}/{entity.name}_{kind}.parquet"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "100000d")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: int
) -> DataFrame:
    """Stream a Parquet folder or single file. Spark can only stream a single file through a glob pattern."""
    parent, name = posixpath.split(Folder(spark, path).path)
    if not Folder(spark, parent).holds(name):
        raise FileNotFoundError(f"there is nothing at {path}")
    return (
        file_stream_reader(spark)
        .options(**options)
        .schema(schema)
        .parquet(f"{parent}/{{{name}}}")
    )
