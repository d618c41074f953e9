"""Path utilities for the cluster's shared file system."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import SparkSession

# Object stores without a hierarchical namespace, where a rename copies each file.
_OBJECT_STORE_SCHEMES = (
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cos",
    "cosn",
    "swift",
)

_made_in_this_run: set[str] = set()


def require_atomic_renames(location: object) -> None:
    """Reject locations without atomic renames, where readers could see a partially renamed directory."""
    if (scheme := str(location).partition("://")[0].lower()) in _OBJECT_STORE_SCHEMES:
        raise ValueError(
            f"{location}: {scheme} has no atomic renames; use HDFS or a store with real folders"
        )


class SharedPath:
    """A path accessed through Spark's Hadoop configuration, for listings, renames and small text file I/O."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = hadoop.Path
        self._paths_of = hadoop.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        path = self._new_path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __repr__(self) -> str:
        return f"SharedPath({self._location!r})"

    def __truediv__(self, name: str) -> SharedPath:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of a file or folder")
        child = copy.copy(self)
        child._location = f"{self._location.rstrip('/')}/{name}"
        child._path = self._new_path(child._location)
        return child

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def is_on_local_disk(self) -> bool:
        return self._location.startswith("file:")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as a single string to avoid three Py4J calls per entry.
        listing = self._as_sequence(
            self._paths_of(self._files.listStatus(self._path))
        ).mkString("\0")
        return sorted(
            location.rpartition("/")[2] for location in listing.split("\0") if location
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def ensure_folder(self) -> SharedPath:
        """Create this directory if it does not exist."""
        if not self.exists() and not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self}")
        return self

    def new_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory. :meth:`discard` only deletes directories created this way."""
        subdir = (self / f"{prefix}-{uuid.uuid4().hex}").ensure_folder()
        _made_in_this_run.add(str(subdir))
        return subdir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Yield a temporary subdirectory. Anything left unpublished is deleted on exit."""
        temp_dir = self.new_folder(prefix)
        try:
            yield temp_dir
        finally:
            temp_dir.discard()

    def publish_as(self, target: SharedPath) -> None:
        """Atomically rename this directory to ``target``, so that readers see all of its files or none."""
        require_atomic_renames(target)
        if target.exists():
            raise FileExistsError(f"{target} was published by another writer")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
        path_prefixes = accumulate(
            self._location.split("/"), lambda parent, name: f"{parent}/{name}"
        )
        if not _made_in_this_run.isdisjoint(path_prefixes):
            _made_in_this_run.discard(self._location)
            _made_in_this_run.add(str(target))

    def publish_over(self, target: SharedPath) -> None:
        """Atomically rename this file to ``target``, overwriting any existing file."""
        gateway = self.spark.sparkContext._gateway
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._path.toUri(), self._files.getConf()
        )
        context.rename(self._path, target._path, options)

    def discard(self) -> bool:
        """Delete this directory only if the current process created it, and return whether it was deleted."""
        if self._location not in _made_in_this_run:
            return False
        _made_in_this_run.discard(self._location)
        return self._files.delete(self._path, True)
