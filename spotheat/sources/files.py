"""File system utilities that use the session's Hadoop configuration to support any cluster storage."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from spotheat.session import new_scratch_path

# The local file system checks the target and renames in two steps, so lock to avoid a race between threads.
_rename_lock = threading.Lock()


class Folder:
    """A directory on shared storage. All names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._hadoop.Path(self.root).getFileSystem(self._settings)
        self._own: set[str] = set()

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator[Folder]:
        """Create a uniquely named scratch directory on shared storage and delete it on exit."""
        folder = cls(spark, new_scratch_path(spark, purpose))
        folder.make("")
        try:
            yield folder
        finally:
            folder._storage.delete(folder._locate(""), True)

    @cached_property
    def absolute_root(self) -> str:
        """The fully qualified root URI, independent of the working directory."""
        return self._storage.makeQualified(self._hadoop.Path(self.root)).toString()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """List a subdirectory's entries in sorted order, excluding hidden and marker files."""
        child_names = (
            status.getPath().getName()
            for status in self._storage.listStatus(self._locate(name))
        )
        return sorted(
            child for child in child_names if not child.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.tmp"
        stream = self._storage.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._storage.mkdirs(self._locate(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the target already exists."""
        no_overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        context = self._hadoop.FileContext.getFileContext(
            self._storage.getUri(), self._settings
        )
        try:
            with _rename_lock:
                context.rename(self._locate(source), self._locate(target), no_overwrite)
        except Py4JJavaError as error:
            if self.exists(target):
                raise FileExistsError(self.path(target)) from error
            raise

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique name for a new subdirectory and record it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def discard(self, name: str, subpath: str = "") -> None:
        """Delete a subdirectory or its ``subpath``. Only names from this instance's ``fresh_name`` are allowed."""
        if name not in self._own or ".." in subpath.split("/"):
            raise PermissionError(f"{self.path(name)}/{subpath} was not made here.")
        self._storage.delete(self._locate(f"{name}/{subpath}"), True)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return (
            self._storage.getContentSummary(self._locate(name)).getLength()
            if self.exists(name)
            else 0
        )

    def _locate(self, name: str):
        return self._hadoop.Path(self.path(name))
