"""File operations missing from the DataFrame API, using the Hadoop file system that Spark resolves for a path."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class SourceFile(NamedTuple):
    """A file's path relative to the listed folder, fully qualified path, size and modification time in milliseconds."""

    path: str
    address: str
    n_bytes: int
    modified: int


class Folder:
    """A folder, or a single file, on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create_for_this_run(self) -> None:
        """Create the folder, which must not exist, and register it for deletion when the application exits."""
        folder = self._hadoop_path(self.path)
        if self._fs.exists(folder):
            raise FileExistsError(self.path)
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)

    @contextmanager
    def made_for_now(self) -> Iterator["Folder"]:
        """Create the folder, which must not exist, and delete it when the context exits."""
        self.create_for_this_run()
        try:
            yield self
        finally:
            self._fs.delete(self._hadoop_path(self.path), True)

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._hadoop_path(self.path))

    def spark_name(self) -> str:
        """Return the fully qualified path in the format used by ``_metadata.file_path``."""
        return (
            self._hadoop_path(
                self._fs.makeQualified(self._hadoop_path(self.path)).toString()
            )
            .toUri()
            .toString()
        )

    def uri(self) -> str:
        """Return the full URI, with scheme and host, for libraries that do not use Spark's default file system."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def parents(self, pattern: str) -> list[str]:
        """Return the distinct parent folder names of the entries that match a glob pattern."""
        return sorted(
            {entry.getPath().getParent().getName() for entry in self._entries(pattern)}
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others from the JVM, or None if nothing matches."""
        entries = self._entries(pattern)
        return entries[-1].getPath().getName() if entries else None

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._entries(pattern))

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def walk(self) -> Iterator[SourceFile]:
        """Recursively yield every file at the path, including hidden files. The path may be a glob pattern."""
        path = self._hadoop_path(self.path)
        roots = (
            [self._fs.getFileStatus(path)]
            if self._fs.exists(path)
            else list(self._fs.globStatus(path) or [])
        )
        if not roots:
            raise FileNotFoundError(f"Path does not exist: {self.path}")
        for root in roots:
            base = root.getPath() if self.exists() else root.getPath().getParent()
            stack = [root]
            prefix = f"{base.toString().rstrip('/')}/"
            while stack:
                entry = stack.pop()
                if entry.isDirectory():
                    stack += self._fs.listStatus(entry.getPath())
                else:
                    full_path = entry.getPath().toString()
                    modified = entry.getModificationTime()
                    yield SourceFile(
                        full_path.removeprefix(prefix),
                        full_path,
                        entry.getLen(),
                        modified,
                    )

    def first_bytes(self, n: int) -> bytes:
        """Read up to ``n`` bytes from the start of the file."""
        stream = self._fs.open(self._hadoop_path(self.path))
        try:
            return bytes(stream.readNBytes(n))
        finally:
            stream.close()

    def copy_to(self, path: str) -> "Folder":
        """Copy the file to ``path``, which may be on another file system."""
        target = Folder(self._spark, path)
        file_util = self._spark._jvm.org.apache.hadoop.fs.FileUtil
        conf = self._fs.getConf()
        file_util.copy(
            self._fs,
            self._hadoop_path(self.path),
            target._fs,
            self._hadoop_path(path),
            False,
            conf,
        )
        return target

    def move(self, pattern: str, path: str) -> None:
        """Move the entries that match a glob pattern into another folder on the same file system."""
        self._fs.mkdirs(self._hadoop_path(path))
        for name in self.names(pattern):
            if not self._fs.rename(
                self._child(name), self._hadoop_path(f"{path}/{name}")
            ):
                raise OSError(f"Could not move {self.path}/{name} to {path}")

    def mark_finished(self) -> None:
        """Create the ``_SUCCESS`` marker that Spark's writers use to signal that a folder is complete."""
        self._fs.createNewFile(self._child("_SUCCESS"))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Write a new JSON file atomically."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def _entries(self, pattern: str) -> Any:
        """Return the entries that match a glob pattern. Hadoop sorts them by name."""
        return self._fs.globStatus(self._child(pattern)) or []
