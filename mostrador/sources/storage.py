"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Paths that this run staged and then committed. No other committed path is ever deleted.
_CREATED_PATHS: set[str] = set()


@lru_cache(maxsize=16)
def _java_class(context: SparkContext, name: str) -> JavaClass:
    return getattr(context._jvm, name)


@lru_cache(maxsize=4096)
def _hadoop_path(context: SparkContext, text: str) -> tuple[JavaObject, JavaObject]:
    path = _java_class(context, "org.apache.hadoop.fs.Path")(text)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Location:
    """A file or directory path on cluster storage. Use `/` to join paths and `str()` to pass one to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def any_of(self, names: Iterable[str]) -> Location:
        """Return a glob pattern matching any of the given child names, which may themselves be globs."""
        return self / f"{{{','.join(names)}}}"

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        return _hadoop_path(self.spark.sparkContext, self.path)

    def qualified(self) -> Location:
        """Return the fully qualified path (absolute, with scheme), which resolves identically on every node."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def _paths(self, statuses: JavaObject) -> list[str]:
        # Join the paths in the JVM, because a Py4J round trip costs more than listing an entry.
        if not statuses:
            return []
        context = self.spark.sparkContext
        paths = _java_class(context, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return (
            _java_class(context, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        fs, path = self._resolve()
        paths = self._paths(fs.listStatus(path)) if fs.exists(path) else []
        return [entry.rpartition("/")[2] for entry in paths]

    def numbered(self, prefix: str) -> list[int]:
        """Return the sorted numbers of the entries named `<prefix>-<number>` in this directory."""
        matches = (re.fullmatch(rf"{prefix}-(-?\d+)", name) for name in self.names())
        return sorted(int(match[1]) for match in matches if match)

    def matches(self) -> list[Location]:
        """Return the files and directories that match this glob pattern."""
        fs, path = self._resolve()
        return [
            Location(self.spark, match) for match in self._paths(fs.globStatus(path))
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read this file into a string. Intended for small text files."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Atomically rename this file or directory. Never overwrites an existing target."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(
                f"Could not move {self} to {target}; is another update running?"
            )

    def commit_as(self, target: Location) -> None:
        """Rename this staging directory (created empty if missing) to `target` and track it as created by this run."""
        self.create_folder()
        self.move_to(target)
        _CREATED_PATHS.add(target.path)

    def remove_if_own(self) -> bool:
        """Delete this file or directory if this run created it, and return whether it was deleted."""
        if self.path not in _CREATED_PATHS:
            return False
        _CREATED_PATHS.remove(self.path)
        fs, path = self._resolve()
        return fs.delete(path, True)

    def add_file(self, name: str, text: str) -> bool:
        """Atomically write a small text file to this directory. If it exists, leave it unchanged and return False."""
        if (self / name).exists():
            return False
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)
        _CREATED_PATHS.add((self / name).path)
        return True


class StagingDir:
    """A uniquely named temporary directory for staging output before it becomes visible to readers.

    Exiting the `with` block deletes the directory and anything still in it.
    """

    def __init__(self, parent: Location):
        self._folder = parent / f"draft-{uuid.uuid4().hex}"

    def __enter__(self) -> Location:
        self._folder.create_folder()
        return self._folder

    def __exit__(self, *exc_info: object) -> None:
        fs, path = self._folder._resolve()
        fs.delete(path, True)
