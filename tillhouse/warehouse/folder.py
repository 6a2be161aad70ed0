"""Helpers for small metadata files and plain Parquet directories on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import WriteError
from tillhouse.operators.rows import named
from tillhouse.session import new_scratch_path

BACKUP_DIR = "_replaced"

_rename_lock = threading.Lock()


class HadoopFolder:
    """A directory on a Hadoop file system. All paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(self.uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._files.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read an entire small file as text."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file. The path must not already exist."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_bytes(temp_path, text.encode())
        return self.rename(temp_path, path)

    def rename(self, src: str, dst: str) -> bool:
        """Rename a file or subdirectory. Return False if the destination already exists."""
        # A distributed file system rejects a rename onto an existing path; a local one needs the check and the lock.
        with _rename_lock:
            return not self.exists(dst) and self._files.rename(
                self._path(src), self._path(dst)
            )

    def _path(self, relative_path: str):
        return self._path_type(f"{self.uri}/{relative_path}")


def overwrite_parquet_folder(
    df: DataFrame, root: str | None, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite `<root>/<name>` with `df` as a plain Parquet directory and return the data read back from it.

    The data is written to a staging path first, so a failed write leaves the existing directory intact. The previous
    directory is then moved under `_replaced`, where `Warehouse.superseded` lists it.
    """
    spark = df.sparkSession
    folder = HadoopFolder(spark, root or new_scratch_path(spark, "output"))
    staging_path, backup_path = (
        f"{BACKUP_DIR}/{name}/{uuid.uuid4().hex}" for _ in range(2)
    )
    df.write.partitionBy(*partition_by).parquet(f"{folder.uri}/{staging_path}")
    if folder.exists(name):
        folder.rename(name, backup_path)
    if not folder.rename(staging_path, name):
        raise WriteError(
            f"cannot put the new {name} in place in {folder.uri}; is another job writing it?"
        )
    return (
        spark.read.schema(df.schema)
        .parquet(f"{folder.uri}/{name}")
        .select(*map(named, df.columns))
    )
