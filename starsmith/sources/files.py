"""Lightweight file operations for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession

_paths_created_this_run: set[str] = set()


class Folder:
    """A directory on a Hadoop-compatible file system. Intended for metadata, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def absolute_path(self) -> str:
        """Return the path, resolved against the working directory if it is relative."""
        path = (
            self._path
            if self._path.isAbsolute()
            else self._fs.makeQualified(self._path)
        )
        return path.toString()

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._path)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the directory, which must not exist yet, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create()
        self._fs.deleteOnExit(self._path)

    def move_to(self, path: str) -> None:
        """Move the directory to `path`, which must not exist yet."""
        target_path = self._hadoop_path(path)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(self._path, target_path):
            raise FileExistsError(path)

    def reserve(self) -> None:
        """Record the directory as owned by this run without creating it. It must not exist yet."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        _paths_created_this_run.add(self.uri())

    def remove_if_own(self) -> bool:
        """Delete the directory only if this run reserved it or its parent."""
        uri = self.uri()
        is_owned = not _paths_created_this_run.isdisjoint([uri, uri.rpartition("/")[0]])
        return is_owned and self._fs.delete(self._path, True)

    def file_sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob pattern."""
        return [entry.getLen() for entry in self._fs.globStatus(self._child(pattern))]

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._child(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching the others."""
        entries = self._fs.globStatus(self._child(pattern))
        return entries[-1].getPath().getName() if entries else None

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a file atomically. The file must not exist yet."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def add_text(self, name: str, text: str) -> None:
        """Write a UTF-8 text file atomically. The file must not exist yet."""
        self.add_bytes(name, text.encode())
