"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Folders written by this process. Only these may be deleted.
_OWN_FOLDERS: set[str] = set()

# Most of the mart's bytes are random IDs. Snappy does not compress them; zstd halves their size.
HIGH_COMPRESSION_CODEC = "zstd"


class FileSystem:
    """The file system that holds ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the absolute path without its scheme or host."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme and host."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if the target already exists."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self.exists(target) and self._system.rename(
            self._path(source), destination
        ):
            return
        if self.exists(target):
            raise FileExistsError(target)
        raise OSError(f"could not move {source} to {target}")

    def create_folder(self, folder: str) -> None:
        """Create a folder if it does not exist."""
        self._system.mkdirs(self._path(folder))

    def write_folder(
        self,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
        **options: str,
    ) -> None:
        """Write ``df`` as Parquet to a new folder. ``codec`` defaults to the session's setting."""
        writer = df.write.options(**options)
        writer.parquet(folder, "errorifexists", list(partition_by) or None, codec)
        _OWN_FOLDERS.add(folder)

    def remove_if_own(self, folder: str) -> bool:
        """Delete a folder only if ``write_folder`` wrote it in this run. Return True if deleted."""
        if folder not in _OWN_FOLDERS:
            return False
        _OWN_FOLDERS.remove(folder)
        return self._system.delete(self._path(folder), True)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a new folder under ``parent`` that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.create_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder
