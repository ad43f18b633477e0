"""Utilities for small files and directories on any file system accessible through Spark's Hadoop configuration."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A root directory on a Hadoop file system. All method paths are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path_class(str(root))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._reserved: set[str] = set()
        self.root: str = self._fs.makeQualified(root_path).toString()

    def url(self, path: str) -> str:
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def state(self, path: str) -> tuple[int, int, int]:
        """Return a path's size in bytes, file count and modification time, used to detect newly arrived data."""
        summary = self._fs.getContentSummary(self._path(path))
        status = self._fs.getFileStatus(self._path(path))
        return summary.getLength(), summary.getFileCount(), status.getModificationTime()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, in sorted order."""
        return [self._relative(status) for status in self._glob(pattern)]

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern, without fetching them from the JVM."""
        return len(self._glob(pattern))

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, without fetching the rest from the JVM."""
        statuses = self._glob(pattern)
        return self._relative(statuses[-1]) if len(statuses) else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._fs.getScheme() == "file":
                # A local rename overwrites its target, whereas a hard link fails if another process created it first.
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            elif self._fs.exists(target_path) or not self._fs.rename(
                temp_path, target_path
            ):
                raise FileExistsError(self.url(path))
        finally:
            self._fs.delete(temp_path, False)

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique path that starts with ``prefix``."""
        path = f"{prefix}{uuid4().hex}"
        self._reserved.add(path)
        return path

    def release(self, path: str, *, at_exit: bool = False) -> None:
        """Delete a path reserved by this instance, either immediately or on application exit."""
        if path not in self._reserved:
            raise ValueError(
                f"{self.url(path)} was not made here, so it is not removed"
            )
        self._reserved.remove(path)
        if at_exit:
            self._fs.mkdirs(self._path(path))
            self._fs.deleteOnExit(self._path(path))
        else:
            self._fs.delete(self._path(path), True)

    def _path(self, path: str):
        return self._path_class(self.url(path))

    def _glob(self, pattern: str):
        statuses = self._fs.globStatus(self._path(pattern))
        return [] if statuses is None else statuses

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")
