"""Atomically published folders on any Hadoop file system.

Everything this library stores is written to a hidden staging folder and then renamed into place.
Readers never see partial writes, an interrupted job needs no cleanup before restarting, and exactly
one of any concurrent writers to a path succeeds. Like Spark's streaming checkpoints, this requires
a file system with atomic renames.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadspring.sources.literals import create_empty_df

_METADATA_FILE = "_note.json"


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str | int) -> Folder:
        """Return a subfolder. Integers are zero-padded so that names sort in numeric order."""
        entry = f"{name:010d}" if isinstance(name, int) else name
        return Folder(self.spark, f"{self.path}/{entry}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        return self._fs.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._fs.getContentSummary(self._location).getLength()

    def qualified_path(self) -> str:
        """Return the normalized, fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's published entries."""
        if not self.exists():
            return []
        # Join the paths in the JVM so the Py4J call count is independent of the number of entries.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._location)
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def newest_file(self) -> Folder | None:
        """Recurse into the most recently modified entry and return the file reached, or None."""
        entries = (
            (status.getModificationTime(), status.getPath().getName())
            for status in self._fs.globStatus((self / "[!_.]*")._location)
        )
        if (latest := max(entries, default=None)) is None:
            return None
        entry = self / latest[1]
        return entry if entry.is_file() else entry.newest_file()

    def numbers(self) -> list[int]:
        """Return the numeric names of published entries as integers, in ascending order."""
        return [int(name) for name in self.names() if name.isdigit()]

    def read(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def read_entries(
        self, entries: Sequence[str | int], schema: StructType
    ) -> DataFrame:
        """Read the given subfolders into a single DataFrame."""
        paths = [(self / entry).path for entry in entries]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def reserve_for(self, purpose: str) -> None:
        """Reserve this folder for ``purpose``. Raise if it holds state for another configuration."""
        marker = self / "_purpose"
        if not marker.note_once({"purpose": purpose}):
            stored_purpose = marker.read_note()["purpose"]
            if stored_purpose != purpose:
                raise ValueError(
                    f"{self.path} is in use for {stored_purpose}, not for {purpose}"
                )

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish ``df`` as a new Parquet table and read it back. Raise if the folder exists."""
        if not self.save_once(df, partition_by):
            raise FileExistsError(f"{self.path} already exists")
        return self.read(df.schema).select(*df.columns)

    def save_once(
        self, df: DataFrame, partition_by: Sequence[str] = (), note: dict | None = None
    ) -> bool:
        """Publish ``df`` unless this folder exists. Return whether this call published it."""
        if self.exists():
            return False
        with self.draft() as staging:
            df.write.partitionBy(*partition_by).parquet(staging.path)
            if note is not None:
                staging.write_note(note)
            return self.publish(staging)

    def note_once(self, note: dict) -> bool:
        """Publish a metadata-only folder. Return whether this call published it."""
        with self.draft() as staging:
            staging.write_note(note)
            return self.publish(staging)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a hidden sibling staging folder, deleted on exit unless it was published."""
        staging = self._parent / f"_draft-{uuid4().hex}"
        try:
            yield staging
        finally:
            # If the target was created concurrently, the rename moves the staging folder inside it.
            for leftover in (staging, self / staging.name):
                self._fs.delete(leftover._location, True)

    def publish(self, staging: Folder) -> bool:
        """Rename ``staging`` to this folder. Return False if another writer published first."""
        self._fs.mkdirs(self._parent._location)
        if not self.exists() and self._fs.rename(staging._location, self._location):
            return not (self / staging.name).exists()
        if not self.exists():
            raise OSError(f"could not rename {staging.path} to {self.path}")
        return False

    def write_note(self, note: dict) -> None:
        """Write metadata to a JSON sidecar file that table scans ignore."""
        stream = self._fs.create((self / _METADATA_FILE)._location, False)
        try:
            stream.write(bytearray(json.dumps(note), "utf-8"))
        finally:
            stream.close()

    def has_note(self) -> bool:
        return (self / _METADATA_FILE).exists()

    def read_note(self) -> dict:
        stream = self._fs.open((self / _METADATA_FILE)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def subfolder_until_exit(self) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self / uuid4().hex
        self._fs.mkdirs(folder._location)
        self._fs.deleteOnExit(folder._location)
        return folder

    @contextmanager
    def subfolder_for_block(self) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted when the context exits."""
        folder = self / uuid4().hex
        try:
            yield folder
        finally:
            self._fs.delete(folder._location, True)

    def _hadoop(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    @property
    def _parent(self) -> Folder:
        return Folder(self.spark, self._location.getParent().toString() or ".")

    @cached_property
    def _location(self) -> Any:
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def _fs(self) -> Any:
        return self._location.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )
