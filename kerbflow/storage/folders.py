"""Hadoop file system helpers for managing folders and publishing them atomically."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._new_path(self.path))

    def make(self) -> "Folder":
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._new_path(self.path))
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names that start with ``prefix``, excluding those Spark ignores."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._new_path(self.path))
        # Fetch all paths as one string, since a Py4J call costs more than listing an entry.
        jvm = self.spark._jvm
        hadoop_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = jvm.scala.Predef.genericWrapArray(hadoop_paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(
            name for name in names if name.startswith(prefix) and not _is_hidden(name)
        )

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._files.open(self._new_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this folder. Fails if the file already exists."""
        stream = self._files.create(self._new_path(f"{self.path}/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``. Fails if another writer created the target first."""
        destination = self._new_path(target.path)
        self._files.mkdirs(destination.getParent())
        source = self._new_path(self.path)
        moved = not target.exists() and self._files.rename(source, destination)
        # Hadoop moves a folder *into* a target that appears between the check and the rename.
        if not moved or (target / source.getName()).exists():
            raise FileExistsError(
                f"Could not publish {target.path}: is another job writing it?"
            )

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a staging folder hidden from readers. Anything left in it is deleted on exit."""
        staged = self / "_staging" / uuid4().hex
        try:
            yield staged
        finally:
            staged._remove()

    def _remove(self) -> None:
        self._files.delete(self._new_path(self.path), True)


class Versions:
    """The subfolders ``version=1``, ``version=2``, ... of a folder. The highest is current.

    Each version is staged and then published with a single rename, so it is never partially
    visible. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """

    _PREFIX = "version="

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._published_here: set[int] = set()

    def __getitem__(self, number: int) -> Folder:
        return self.folder / f"{self._PREFIX}{number}"

    def numbers(self) -> list[int]:
        """Return the existing version numbers, oldest first."""
        names = self.folder.names(self._PREFIX)
        return sorted(int(name.removeprefix(self._PREFIX)) for name in names)

    def current(self) -> int:
        """Return the current version number, or 0 if there are no versions."""
        return max(self.numbers(), default=0)

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Folder]:
        """Yield a staging folder and publish it as the next version unless the block raises."""
        number = number or self.current() + 1
        with self.folder.staging() as staged:
            yield staged
            staged.move_to(self[number])
        self._published_here.add(number)

    def remove_own(self, keep: set[int]) -> None:
        """Delete the versions published by this instance, except those in ``keep``."""
        for number in self._published_here - keep:
            self[number]._remove()
        self._published_here &= keep


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob characters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _is_hidden(name: str) -> bool:
    """Apply Spark's hidden file rule: a leading dot, or a leading underscore on a non-partition."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
