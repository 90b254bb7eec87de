"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Writer options that skip the ``_SUCCESS`` marker, for output whose completion is tracked elsewhere.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Folder:
    """A folder on a Hadoop-compatible file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        folder_path = self._hadoop_path(path)
        self._files = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(folder_path).toString().rstrip("/")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.holds(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(subfolder))
        )

    def size(self, name: str) -> int:
        """Return the size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file, never overwriting an existing one.

        This is safe for concurrent writers on local disks and on file systems with an atomic, non-overwriting
        rename, such as HDFS. On S3, run only one writer per table.
        """
        target = self._locate(name)
        temp_name = f"_{uuid.uuid4().hex}.draft"
        if self.path.startswith("file:"):
            _create_local_file_exclusive(
                Path(target.toUri().getPath()), temp_name, content
            )
            return
        temp_path = self._hadoop_path(target.getParent(), temp_name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if self._files.exists(target) or not self._files.rename(temp_path, target):
                raise FileExistsError(f"{self.path}/{name} was written by another job")
        finally:
            self._files.delete(temp_path, False)

    def discard(self, subfolder: str) -> None:
        """Delete a subfolder. Only use this for output that the caller wrote in the current run."""
        self._files.delete(self._locate(subfolder), True)


class TemporaryFolder(Folder):
    """A new, uniquely named folder, deleted when its ``with`` block exits or the application ends."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/packhouse-{uuid.uuid4().hex}")
        self._created = self._hadoop_path(self.path)
        self._files.mkdirs(self._created)
        self._files.deleteOnExit(self._created)

    def remove(self) -> None:
        self._files.delete(self._created, True)
        self._files.cancelDeleteOnExit(self._created)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def _create_local_file_exclusive(target: Path, temp_name: str, content: bytes) -> None:
    """Atomically create a local file using a hard link, which, unlike a rename, fails if the target exists."""
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target.with_name(temp_name)
    try:
        temp_path.write_bytes(content)
        target.hardlink_to(temp_path)
    finally:
        temp_path.unlink(missing_ok=True)
