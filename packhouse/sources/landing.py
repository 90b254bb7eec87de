"""Read landing zone CSV files as lines, with columns ``file_name``, ``position`` and ``line_text``.

``position`` starts at 0 in each file and increases monotonically. Reading lines rather than parsed records
preserves a malformed line's exact text for quarantine, and lets large files be split across tasks.
"""

from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.sources.extract import file_stream_reader, read_parquet_stream


class Landing(Protocol):
    """A landing zone where each CSV file arrives atomically."""

    def lines(self, prefix: str = "") -> DataFrame:
        """Read the lines of existing files whose names start with ``prefix``."""

    def line_stream(self, prefix: str = "") -> DataFrame:
        """Stream the lines of files whose names start with ``prefix`` as they arrive."""


class CsvFolder:
    """A folder of UTF-8 CSV files, optionally compressed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def lines(self, prefix: str = "") -> DataFrame:
        return _add_line_numbers(
            self._spark.read.text(self._path, pathGlobFilter=f"{prefix}*")
        )

    def line_stream(self, prefix: str = "") -> DataFrame:
        return _add_line_numbers(
            file_stream_reader(self._spark).text(
                self._path, pathGlobFilter=f"{prefix}*"
            )
        )


class LineArchive:
    """A landing folder archived as a Parquet table with one row per line."""

    SCHEMA = "file_name string, line_no bigint, line_text string"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def lines(self, prefix: str = "") -> DataFrame:
        return self._of_files(
            self._spark.read.schema(self.SCHEMA).parquet(self._path), prefix
        )

    def line_stream(self, prefix: str = "") -> DataFrame:
        return self._of_files(
            read_parquet_stream(self._spark, self._path, self.SCHEMA), prefix
        )

    @staticmethod
    def _of_files(archive_df: DataFrame, prefix: str) -> DataFrame:
        lines_df = archive_df.where(F.col("file_name").startswith(prefix))
        return lines_df.select(
            "file_name", (F.col("line_no") - 1).alias("position"), "line_text"
        )


def open_landing(spark: SparkSession, path: str) -> Landing:
    """Return a ``LineArchive`` if ``path`` ends in ``.parquet``, otherwise a ``CsvFolder``."""
    return (
        LineArchive(spark, path)
        if path.rstrip("/").endswith(".parquet")
        else CsvFolder(spark, path)
    )


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number lines starting at their file split's byte offset, an upper bound on the number of preceding lines."""
    split_start = F.col("_metadata.file_block_start")
    split_id = F.xxhash64("_metadata.file_path", split_start)
    # Spark returns URI-encoded file names, where a plus sign is literal and must not be decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"),
        (split_start + _index_within_run(split_id)).alias("position"),
        F.col("value").alias("line_text"),
    )


def _index_within_run(run_key: Column) -> Column:
    """Return a zero-based row index within each run of consecutive equal values, in task read order.

    Spark has no row index for text files, and a window function would shuffle every line to compute one.
    """

    @F.pandas_udf("bigint")
    def index_rows(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        last_key, offset = None, 0
        for keys in batches:
            indices = (
                keys.groupby(keys, sort=False).cumcount() + (keys == last_key) * offset
            )
            last_key = keys.iloc[-1]
            offset = indices.iloc[-1] + 1
            yield indices

    # Mark the UDF nondeterministic so that filters are not pushed down past it.
    return index_rows.asNondeterministic()(run_key)
