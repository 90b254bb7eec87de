"""Helpers for running vectorized code in Spark's Python workers on size-limited slices of Arrow batches."""

import gc
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from packhouse.session import apply_default_settings

Built = TypeVar("Built")

# Each batch of texts is buffered twice: off-heap during transfer to a worker, and again in the worker.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}

_distribution_lock = Lock()


def prepare_workers() -> None:
    """Distribute this package to the executors, so it needn't be installed there, and limit the Arrow batch size."""
    spark = SparkSession.active()
    apply_default_settings(spark, _BATCH_SETTINGS)
    with _distribution_lock:
        _distribute_package_once(spark.sparkContext)


@cache
def _distribute_package_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which Spark already distributes.
    # Spark serves the files in this directory to every executor, including replacements for lost executors.
    archive_path = (
        Path(SparkFiles.getRootDirectory())
        / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.write(source_path, source_path.relative_to(package_dir.parent))
    context.addPyFile(str(archive_path))


@lru_cache(maxsize=2)
def built_once(build: Callable[[str], Built], definition: str) -> Built:
    """Return ``build(definition)``, cached per worker across tasks."""
    return build(definition)


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    slice_bytes: int = 2**22,
) -> Column:
    """Apply ``func`` as an Arrow UDF to non-null string or binary ``values``, splitting batches with ``iter_slices``.

    Workers outlive their tasks and count towards their executor's memory, so they release unused memory
    and clear the ``built_once`` cache left by earlier tasks if ``func`` doesn't use it.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        initial_cache_info = built_once.cache_info()
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                yield func(batch_slice)
                if (
                    initial_cache_info.currsize
                    and built_once.cache_info() == initial_cache_info
                ):
                    built_once.cache_clear()
                    gc.collect()
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()

    prepare_workers()
    return F.arrow_udf(apply, return_type)(values)


def iter_slices(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of a string or binary array of at most ``max_bytes`` each. An oversized value gets its own slice."""
    _, offsets = to_buffers(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
        )
        yield values.slice(start, end - start)
        start = end


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets into it."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :]
    return np.frombuffer(data or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], offsets - np.int64(offsets[0])


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array; the inverse of ``to_buffers``. ``offsets`` are measured in elements of ``data``."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
