"""Versioned Parquet tables with idempotent writes.

Each load or micro-batch writes to the subfolder ``version=<number>``. Writing an existing version
is a no-op, and a table can be read as it was before any version. A step that reads its state
``before`` its own version and then writes that version is therefore safe to retry.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadspring.operators.rows import last_per_key, shared
from leadspring.sources.folders import Folder
from leadspring.sources.ledger import Ledger
from leadspring.sources.literals import create_empty_df

DELETED = "_deleted"
_VERSION = "version"

# Maps each partition folder name to its segments as [version, size in bytes], oldest first.
# A segment is the data that one version wrote to one partition.
PartitionManifest = dict[str, list[list[int]]]


class _VersionedTable:
    def __init__(self, folder: Folder, schema: StructType | str) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self, before: int | None = None) -> list[int]:
        numbers = (
            int(name.removeprefix(f"{_VERSION}=")) for name in self.folder.names()
        )
        return sorted(number for number in numbers if before is None or number < before)

    def has(self, version: int) -> bool:
        return self._folder_of(version).exists()

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def last_note(self, before: int | None = None) -> dict:
        """Return the latest version's metadata, or an empty dict if there is none."""
        versions = (
            [before - 1] if before and self.has(before - 1) else self.versions(before)
        )
        return self._folder_of(versions[-1]).read_note() if versions else {}

    def _folder_of(self, version: int) -> Folder:
        return self.folder / f"{_VERSION}={version}"

    def _scan(
        self, folders: Sequence[Folder], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given subfolders in one scan, deriving partition columns from their paths."""
        schema = schema or self.schema
        if not folders:
            return create_empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.names
        )


class AppendTable(_VersionedTable):
    """An append-only table. Any Parquet reader can read its folder."""

    def append(self, version: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` unless the version exists, and return the version's stored rows."""
        self._folder_of(version).save_once(rows.to(self.schema))
        return self._scan([self._folder_of(version)])

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(
            [self._folder_of(version) for version in self.versions(before)]
        )


class SnapshotTable(_VersionedTable):
    """A table in which each version is a full snapshot."""

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish ``rows`` as the next version, and read them back."""
        metadata = {"schema": self.schema.jsonValue()}
        while True:
            target = self._folder_of(self.next_version())
            if target.save_once(rows, partition_by, metadata):
                return self._scan([target])

    def read(self) -> DataFrame:
        return self._scan(
            [self._folder_of(version) for version in self.versions()[-1:]]
        )

    def obsolete_paths(self) -> list[str]:
        return [self._folder_of(version).path for version in self.versions()[:-1]]


def renew(
    folder: Folder, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the ``SnapshotTable`` in ``folder`` with ``rows``, and read them back."""
    return SnapshotTable(folder, rows.schema).replace(rows, partition_by)


class _PartitionedTable(_VersionedTable):
    """A table with a manifest of live segments per version, so reads avoid scanning all versions."""

    def __init__(
        self, folder: Folder, schema: StructType | str, partition: str
    ) -> None:
        super().__init__(folder, schema)
        self.partition = partition

    def obsolete_paths(self) -> list[str]:
        """Return segment paths that no read or retry needs; a retention job may delete them."""
        versions = self.versions()
        manifests = self._pieces(), self._pieces(before=max(versions, default=0))
        live_paths = {
            folder.path for manifest in manifests for folder in self._folders(manifest)
        }
        folders = map(self._folder_of, versions)
        stored_paths = (
            (folder / name).path for folder in folders for name in folder.names()
        )
        return [path for path in stored_paths if path not in live_paths]

    def _is_due(self, version: int) -> bool:
        """Return whether ``version`` has yet to be written; raise if it would be out of order."""
        if self.has(version):
            return False
        if version < self.next_version():
            raise ValueError(f"{self.folder.path} is already past version {version}")
        return True

    def _pieces(
        self, before: int | None = None, partitions: Iterable | None = None
    ) -> PartitionManifest:
        metadata = self.last_note(before)
        manifest = metadata["pieces"] if metadata else {}
        names = manifest if partitions is None else map(self._name_of, partitions)
        return {name: manifest[name] for name in names if name in manifest}

    def _name_of(self, value: object) -> str:
        return f"{self.partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def _folders(
        self, manifest: PartitionManifest, segment_slice: slice = slice(None)
    ) -> list[Folder]:
        selected = (
            (version, name)
            for name, segments in manifest.items()
            for version, _ in segments[segment_slice]
        )
        return [self._folder_of(version) / name for version, name in selected]

    def _publish(
        self, version: int, rows: DataFrame, retained: PartitionManifest, note: dict
    ) -> bool:
        """Commit a version consisting of the ``retained`` segments plus ``rows``."""
        target = self._folder_of(version)
        with target.draft() as staging:
            rows.write.partitionBy(self.partition).parquet(staging.path)
            sizes = {name: (staging / name).size() for name in staging.names()}
            updated = {
                name: [*retained.get(name, []), [version, size]]
                for name, size in sizes.items()
            }
            layout = {"schema": self.schema.jsonValue(), "partition": self.partition}
            staging.write_note({**layout, "pieces": retained | updated, **note})
            return target.publish(staging)


class DailyTable(_PartitionedTable):
    """A date-partitioned table in which each version overwrites only the given dates.

    Works like Spark's dynamic partition overwrite, but commits a load's partitions atomically.
    """

    def replace(
        self, version: int, dates: Iterable, rows: DataFrame, note: dict | None = None
    ) -> bool:
        """Overwrite the ``dates`` partitions with ``rows``; return False if the version exists."""
        replaced = set(map(self._name_of, dates))
        retained = {
            name: segments
            for name, segments in self._pieces(version).items()
            if name not in replaced
        }
        return self._is_due(version) and self._publish(
            version, rows, retained, note or {}
        )

    def read(
        self, before: int | None = None, dates: Iterable | None = None
    ) -> DataFrame:
        return self._scan(self._folders(self._pieces(before, dates)))


class KeyedTable(_PartitionedTable):
    """A merge-on-read table with one row per key, whose versions store only changed rows.

    A merge adds one segment to each partition it touches. Once a partition has ``most_pieces``
    segments, the next merge compacts the newest ones and skips those that are much larger. This
    bounds the number of segments per read, and old rows are rarely rewritten.

    ``partition_by`` is a name and a non-null expression derived from the row, such as its date.
    Keys are unique within a partition. Without keys, the table is an append-only log.
    Each file is sorted by ``sort_by`` so that repeated values in those columns compress well.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partition_by: tuple[str, Column] | None = None,
        most_pieces: int = 12,
        sort_by: Sequence[str] = (),
    ) -> None:
        partition_col, self._partition_value = partition_by or ("part", F.lit(0))
        super().__init__(folder, schema, partition_col)
        self.keys = list(keys)
        self.most_pieces = most_pieces
        self.sort_by = list(sort_by)
        self._is_partitioned = partition_by is not None
        self._piece_schema = self._as_piece(
            create_empty_df(folder.spark, self.schema), 0
        ).schema

    def merge(self, version: int, changes: DataFrame) -> bool:
        """Upsert ``changes``, one row per key; rows with ``DELETED`` set to true delete their key.

        Returns False without evaluating ``changes`` if the version already exists.
        """
        if not self._is_due(version):
            return False
        retained, to_compact = {}, {}
        for name, segments in self._pieces(before=version).items():
            num_retained = self._pieces_to_keep([size for _, size in segments])
            retained[name], to_compact[name] = (
                segments[:num_retained],
                segments[num_retained:],
            )
        rows = self._as_piece(changes, version)
        if folders := self._folders(to_compact):
            rows = self._newest(
                rows.unionByName(self._scan(folders, self._piece_schema))
            )
        if self._is_partitioned:
            rows = rows.hint("rebalance", self.partition)
        elif folders:
            # Range-partition on the first column so that lookups can skip files.
            rows = rows.repartitionByRange(self.schema.names[0])
        if self.sort_by:
            rows = rows.sortWithinPartitions(self.partition, *self.sort_by)
        partition_type = self._piece_schema[self.partition].dataType.simpleString()
        metadata = {
            "keys": self.keys,
            "partition_type": partition_type if self._is_partitioned else None,
        }
        return self._publish(version, rows.drop(_VERSION), retained, metadata)

    def merge_next(self, version: int, changes: DataFrame) -> None:
        """Merge at a version from ``next_version``; raise if another writer committed it first."""
        if not self.merge(version, changes):
            raise RuntimeError(
                f"another job has changed {self.folder.path}; run this one again"
            )

    def add_up(
        self, version: int, totals: DataFrame, partitions: Iterable | None = None
    ) -> bool:
        """Increment the stored values by ``totals``, whose rows must lie within ``partitions``."""
        totals = shared(totals)
        stored = _null_safe_filter_join(
            self.read(version, partitions), totals, self.keys, "left_semi"
        )
        sums = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        )
        return self.merge(
            version, totals.unionByName(stored).groupBy(self.keys).agg(*sums)
        )

    def read(
        self, before: int | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        return self.read_partitioned(before, partitions).drop(self.partition)

    def read_partitioned(
        self, before: int | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the table with its partition column, so that filters on it can prune partitions."""
        manifest = self._pieces(before, partitions)
        rows = self._scan(self._folders(manifest, slice(1)), self._piece_schema)
        if delta_folders := self._folders(manifest, slice(1, None)):
            changes = self._newest(self._scan(delta_folders, self._piece_schema))
            if self.keys:
                rows = _null_safe_filter_join(
                    rows, changes, self.keys, "left_anti", within=[self.partition]
                )
            rows = rows.unionByName(changes)
        return rows.filter(~F.col(DELETED)).select(*self.schema.names, self.partition)

    def _pieces_to_keep(self, sizes: list[int]) -> int:
        if len(sizes) < self.most_pieces:
            return len(sizes)
        compaction_starts = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return next(compaction_starts, len(sizes) - 2)

    def _as_piece(self, changes: DataFrame, version: int) -> DataFrame:
        is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        return changes.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            is_deleted.alias(DELETED),
            F.lit(version).cast("long").alias(_VERSION),
            self._partition_value.alias(self.partition),
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return (
            last_per_key(rows, [self.partition, *self.keys], [_VERSION])
            if self.keys
            else rows
        )


def _null_safe_filter_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Semi or anti join with null-safe ``keys``. Filters on ``within`` push down to both sides."""
    other_keys = other.select(
        *(F.col(key).alias(f"_other_{key}") for key in (*keys, *within))
    )
    conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return rows.join(
        other_keys,
        conditions + [F.col(key) == F.col(f"_other_{key}") for key in within],
        how,
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a ledger or any job-managed table, even while the job is running."""
    folder = Folder(spark, path)
    ledger = Ledger(spark, path)
    if ledger.exists():
        return ledger.read()
    versions = [
        folder / name for name in folder.names() if name.startswith(f"{_VERSION}=")
    ]
    if not versions or not versions[0].has_note():
        return spark.read.parquet(path)
    metadata = versions[0].read_note()
    schema = StructType.fromJson(metadata["schema"])
    if "partition" not in metadata:
        return SnapshotTable(folder, schema).read()
    if "keys" not in metadata:
        return DailyTable(folder, schema, metadata["partition"]).read()
    if not metadata["partition_type"]:
        return KeyedTable(folder, schema, metadata["keys"]).read()
    partition_by = metadata["partition"], F.lit(None).cast(metadata["partition_type"])
    return KeyedTable(folder, schema, metadata["keys"], partition_by).read_partitioned()
