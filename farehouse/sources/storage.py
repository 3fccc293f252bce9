"""Listing, path and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Directories allocated by this process. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat `path` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Storage:
    """Wraps the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def resolve(self, path: str) -> str:
        """Return the fully qualified URI of an existing path, which is the same on every node."""
        return self._fs.resolvePath(self._fs.makeQualified(self._path(path))).toString()

    def names(self, folder: str) -> list[str]:
        """List the non-hidden entries of a directory, or return an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not is_hidden(name))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> float:
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def read(self, path: str, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first `limit` bytes of any file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def claim(self, path: str) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._fs.createNewFile(self._path(path))

    def renew(self, path: str) -> None:
        """Refresh a claimed marker's mtime by rewriting it, since object stores cannot set it."""
        self._fs.create(self._path(path), True).close()

    def publish(self, path: str, content: bytes) -> None:
        """Atomically write a small new file."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} already exists")
        self._fs.mkdirs(self._fs.makeQualified(self._path(target)).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def new_folder(self, parent: str, prefix: str) -> str:
        """Generate a unique directory path and register it as deletable by this process."""
        folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
        _own_folders.add(folder)
        return folder

    def remove_if_own(self, path: str) -> None:
        """Delete `path` only if it is a directory from `new_folder` or is inside one."""
        parts = path.split("/")
        if any(
            "/".join(parts[:depth]) in _own_folders
            for depth in range(1, len(parts) + 1)
        ):
            self._fs.delete(self._path(path), True)
            _own_folders.discard(path)

    @contextmanager
    def removed_on_failure(self, folder: str) -> Iterator[None]:
        """Delete a directory from `new_folder` if the `with` block raises an exception."""
        try:
            yield
        except Exception:
            self.remove_if_own(folder)
            raise
