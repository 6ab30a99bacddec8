"""Folders on any file system that Spark can read: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper with the non-destructive file operations that the jobs need."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self._files.exists(self._hadoop_path):
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self) -> str | None:
        """Return the last entry of `names`, or None, without loading the listing into Python."""
        if not self._files.exists(self._hadoop_path):
            return None
        # `globStatus` returns sorted results, which `listStatus` does not guarantee.
        entries = self._files.globStatus((self / "*")._hadoop_path)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def stamp(self) -> str:
        """Return a fingerprint of size and modification time, used to detect rewrites."""
        size = self._files.getContentSummary(self._hadoop_path).getLength()
        return f"{size}@{self._files.getFileStatus(self._hadoop_path).getModificationTime()}"

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def relative(self, uri: str) -> str:
        """Convert a file URI reported by Spark to a path relative to this folder."""
        base_path = self._files.makeQualified(self._hadoop_path).toUri().getPath()
        return str(PurePosixPath(unquote(urlsplit(uri).path)).relative_to(base_path))

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self.write(name, "")

    def write(self, name: str, text: str) -> None:
        """Create a small text file in the folder. The file must not already exist."""
        with closing(self._files.create((self / name)._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read(self, name: str) -> str:
        with closing(self._files.open((self / name)._hadoop_path)) as stream:
            return stream.readAllBytes().decode()


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on exit unless removed earlier."""

    def __init__(self, parent: Folder):
        super().__init__(
            parent.spark, (parent / f"houselights-{uuid.uuid4().hex}").path
        )
        self.create()
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)
        self._files.cancelDeleteOnExit(self._hadoop_path)
