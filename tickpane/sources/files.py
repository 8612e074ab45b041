"""File operations on any storage that Spark supports, using the Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``. All paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(root)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def ensure_folder(self, path: str = ".") -> None:
        """Create a directory and its parents, unless the path already exists."""
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, in ascending order."""
        return [self._name(status, pattern) for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, if any, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return (
            self._name(statuses[len(statuses) - 1], pattern) if len(statuses) else None
        )

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a staging path and renaming it."""
        staging_path = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(staging_path, path)

    def move(self, source: str, target: str) -> None:
        """Atomically rename a file or directory. Raise ``FileExistsError`` if ``target`` exists or the rename fails."""
        self.ensure_folder(posixpath.dirname(target) or ".")
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"cannot create {self._path(target).toString()}; is another job writing there?"
            )

    def discard(self, path: str) -> None:
        """Recursively delete a file or directory that the caller created in this run."""
        self._system.delete(self._path(path), True)

    def discard_at_exit(self, path: str) -> None:
        """Like :meth:`discard`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path(path))

    def _path(self, path: str):
        return self._root if path == "." else self._new_path(self._root, path)

    def _glob(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []

    @staticmethod
    def _name(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
