"""File operations on any file system Spark supports: HDFS, object stores or local disk."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, path: str) -> list[str]:
        """List a directory's sorted entries, skipping those Spark hides; empty if it is missing."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory, or 0 if it is missing."""
        if not self.exists(path):
            return 0
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_entry(self, log_dir: str, value: object) -> None:
        """Append a numbered JSON entry to a log directory. Later entries supersede earlier ones."""
        self.create_text(
            _get_log_entry_path(log_dir, self._count_entries(log_dir) + 1),
            json.dumps(value),
        )

    def entries_from_last(self, log_dir: str) -> Iterator:
        for entry_number in range(self._count_entries(log_dir), 0, -1):
            yield json.loads(self.read_text(_get_log_entry_path(log_dir, entry_number)))

    def last_entry(self, log_dir: str):
        return next(self.entries_from_last(log_dir), None)

    def _count_entries(self, log_dir: str) -> int:
        """Count entries by binary search, because listing gets slower as the log grows."""

        def is_missing(entry_number: int) -> bool:
            return not self.exists(_get_log_entry_path(log_dir, entry_number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)


class OwnedFolder:
    """A directory created by this run. Only these directories may be deleted."""

    def __init__(self, fs: FileSystem, path: str):
        if fs.exists(path):
            raise FileExistsError(path)
        fs.make_folder(path)
        self._files = fs
        self.path = path

    def remove(self) -> None:
        self._files._fs.delete(self._files._path(self.path), True)


def _get_log_entry_path(log_dir: str, entry_number: int) -> str:
    return f"{log_dir}/{entry_number:08d}.json"
