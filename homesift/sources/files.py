"""File operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Paths created by this application, which it is therefore allowed to delete.
_created_paths: set[str] = set()


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.isDirectory(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._root, name))

    def size(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subdirectories."""
        summary = self._files.getContentSummary(self._root)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` instead of overwriting an existing one."""
        temp_path = self._new_path(self._root, f".{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def new_entry(self, prefix: str) -> str:
        """Generate a unique entry name and register it so that this application can later ``discard`` it."""
        name = f"{prefix}-{uuid4().hex}"
        _created_paths.add(self._full_path(name))
        return name

    def discard(self, name: str) -> bool:
        """Delete an entry only if this application registered it through ``new_entry``."""
        if self._full_path(name) not in _created_paths:
            return False
        _created_paths.remove(self._full_path(name))
        return self._files.delete(self._new_path(self._root, name), True)

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        name = self.new_entry(prefix)
        temp_dir = self._new_path(self._root, name)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"

    def _full_path(self, name: str) -> str:
        return f"{self._files.makeQualified(self._root).toString()}/{name}"
