"""Minimal file system utilities for any storage that Spark can access."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._new_path = self._hadoop("Path")
        raw_path = self._new_path(str(path))
        self._system = raw_path.getFileSystem(self._settings)
        self._path = self._system.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy(self)
        child._path = self._new_path(f"{self}/{name}")
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._system.globStatus(self._path))

    def claim(self) -> bool:
        """Create an empty file at this path. Return False if it already exists."""
        return self._system.createNewFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def temporary_folder(self, prefix: str) -> HadoopPath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[HadoopPath]:
        """Create a temporary subdirectory that is deleted when the `with` block exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically. Raise `FileExistsError` if it already exists."""
        staging_path = self._draft()
        stream = self._system.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._take_over(staging_path)

    def publish_folder(self, write: Callable[[str], None]) -> None:
        """Call `write` on a hidden staging directory, then atomically rename it to this path."""
        staging_path = self._draft()
        write(staging_path.toString())
        self._take_over(staging_path)

    def _draft(self) -> JavaObject:
        return self._new_path(self._path.getParent(), f".draft-{uuid4().hex}")

    def _take_over(self, staging_path: JavaObject) -> None:
        file_context = self._hadoop("FileContext").getFileContext(
            self._path.toUri(), self._settings
        )
        gateway = self._spark.sparkContext._gateway
        no_overwrite_options = gateway.new_array(self._hadoop("Options$Rename"), 0)
        try:
            file_context.rename(staging_path, self._path, no_overwrite_options)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(str(self)) from error
            raise

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")
