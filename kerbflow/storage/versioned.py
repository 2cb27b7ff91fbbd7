"""A versioned table with atomic full and partition-level overwrites."""

import json
from collections import deque
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.storage.catalog import CatalogEntry
from kerbflow.storage.folders import Folder, Versions

# Number of snapshots that a long-running writer retains for in-flight queries.
RETAINED_STATES = 20

# Snappy, Spark's default, only compresses repeated sequences. It cannot shrink the hex trip IDs,
# which make up two thirds of a cleaned trip's size.
CODEC = "zstd"

Progress = dict[str, Any]


@dataclass(frozen=True)
class Manifest:
    """The metadata of a table version, published atomically with its data.

    ``partitions`` maps each partition value to the version that holds its rows. ``progress``
    records which input has been committed, so that the writer can detect a replay.
    """

    version: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    partitions: dict[str, int] = field(default_factory=dict)
    progress: Progress = field(default_factory=dict)

    _FILE = "_manifest.json"

    @classmethod
    def read_from(cls, folder: Folder) -> "Manifest":
        """Read the manifest from a version folder."""
        return cls(**json.loads(folder.read_text(cls._FILE)))

    def write_to(self, folder: Folder) -> None:
        """Write the manifest to a staged version folder."""
        folder.write_text(self._FILE, json.dumps(asdict(self)))

    def versions_in_use(self) -> set[int]:
        """Return the versions referenced by this snapshot."""
        return {self.version, *self.partitions.values()}


class VersionedTable:
    """A Parquet table stored in immutable version folders. Every write adds a version.

    Assumes a single writer at a time. Partition values must be non-null dates, months or numbers.
    """

    def __init__(self, folder: Folder, entry: CatalogEntry) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.entry = entry
        self._versions = Versions(folder)
        self._recent_states: deque[set[int]] = deque(maxlen=RETAINED_STATES)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._versions.current() > 0

    def manifest(self) -> Manifest:
        """Return the current manifest, or an empty one before the first write."""
        current = self._versions.current()
        return Manifest.read_from(self._versions[current]) if current else Manifest()

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current snapshot, or only ``partitions`` without listing other partitions.

        Later writes do not affect the returned DataFrame.
        """
        manifest = self._written_manifest()
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        if partitions is None:
            return reader.parquet(*self._data_folders(manifest)).to(schema)
        folders = map(self._partition_folders(manifest).get, map(str, partitions))
        return reader.parquet(*filter(None, folders)).to(schema)

    def data_folders(self) -> list[str]:
        """Return the folders that contain the current snapshot's data files."""
        return self._data_folders(self._written_manifest())

    def superseded_folders(self) -> list[str]:
        """Return the version folders that are no longer referenced, for retention cleanup."""
        manifest = self.manifest()
        older = {
            number for number in self._versions.numbers() if number < manifest.version
        }
        return [
            self._versions[n].path for n in sorted(older - manifest.versions_in_use())
        ]

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, and ensure that it is registered."""
        if self.exists():
            self.register()
        else:
            self.clear(schema)

    def clear(self, schema: StructType, progress: Progress | None = None) -> None:
        """Truncate the table by publishing an empty version with the given schema."""
        version = self._versions.current() + 1
        manifest = Manifest(
            version, schema.toNullable().jsonValue(), {}, progress or {}
        )
        with self._versions.publish(version) as staged:
            manifest.write_to(staged)
        self._announce(manifest)

    def replace(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite all rows and the schema.

        ``audit`` is called on the staged rows before they are published. If it raises, the
        table is left unchanged.
        """
        self._write(rows, self.manifest(), {}, progress, audit)

    def replace_partitions(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        emptied: Collection[str] = (),
    ) -> None:
        """Overwrite or add the partitions in ``rows``, and drop any others in ``emptied``."""
        previous = self.manifest()
        retained = {
            value: v for value, v in previous.partitions.items() if value not in emptied
        }
        self._write(rows, previous, retained, progress)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
        partition_expr: Column | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        Other partitions are neither read nor written. By default an update affects its own
        partition. If given, ``partition_expr`` yields the partitions that may hold its key instead.
        """
        if not self.manifest().partitions:
            # Start the union from the table so the write does not run in the streaming query's
            # session, which may not support rebalancing.
            initial_df = (
                self.read().unionByName(updates_df) if self.exists() else updates_df
            )
            self.replace(self._in_few_files(initial_df), progress)
            return
        partition_col = F.col(self.entry.partition_by)
        updates_df = updates_df.persist()
        try:
            values_df = updates_df.select(
                partition_col if partition_expr is None else partition_expr
            ).distinct()
            affected = [value for (value,) in values_df.collect()]
            merged_df = self._in_few_files(merge_fn(self.read(affected), updates_df))
            self.replace_partitions(
                merged_df, progress, emptied={str(value) for value in affected}
            )
        finally:
            updates_df.unpersist()

    def register(self) -> None:
        """Register the current snapshot in the catalog."""
        manifest = self._written_manifest()

        def has_moved(value: str, catalog_location: str) -> bool:
            folder, _, version = unquote(catalog_location).rpartition("/version=")
            return folder != self.folder.path or manifest.partitions[value] > int(
                version
            )

        self.entry.point_at(
            self._versions[manifest.version].path,
            StructType.fromJson(manifest.schema),
            self._partition_folders(manifest),
            has_moved,
        )

    def _write(
        self,
        rows: DataFrame,
        previous: Manifest,
        retained: dict[str, int],
        progress: Progress | None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        version = previous.version + 1
        schema = rows.schema.toNullable()
        prefix = f"{self.entry.partition_by}="
        with self._versions.publish(version) as staged:
            rows.write.parquet(
                staged.path, partitionBy=self.entry.partition_by, compression=CODEC
            )
            if audit:
                audit(self.spark.read.schema(schema).parquet(staged.path))
            names = staged.names(prefix) if self.entry.partition_by else []
            written = {name.removeprefix(prefix): version for name in names}
            manifest = Manifest(
                version, schema.jsonValue(), retained | written, progress or {}
            )
            manifest.write_to(staged)
        self._announce(manifest)

    def _in_few_files(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files. Large partitions are still split."""
        return rows.hint("rebalance", self.entry.partition_by)

    def _announce(self, manifest: Manifest) -> None:
        self.register()
        self._recent_states.append(manifest.versions_in_use())
        self._versions.remove_own(keep=set().union(*self._recent_states))

    def _written_manifest(self) -> Manifest:
        manifest = self.manifest()
        if not manifest.version:
            raise FileNotFoundError(
                f"{self.entry.name} has not been built in {self.folder.path}"
            )
        return manifest

    def _partition_folders(self, manifest: Manifest) -> dict[str, str]:
        return {
            value: (self._versions[version] / f"{self.entry.partition_by}={value}").path
            for value, version in manifest.partitions.items()
        }

    def _data_folders(self, manifest: Manifest) -> list[str]:
        if manifest.versions_in_use() == {manifest.version}:
            return [self._versions[manifest.version].path]
        return list(self._partition_folders(manifest).values())
