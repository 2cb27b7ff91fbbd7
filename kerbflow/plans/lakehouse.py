"""Lakehouse abstraction: one storage root holding the landing area and every layer's tables."""

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass, fields
from datetime import date, timedelta
from enum import Enum
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.bookkeeping import UPDATED_TS
from kerbflow.plans.glossary import COLUMN_COMMENTS
from kerbflow.settings import Namespaces, Settings
from kerbflow.sources.extracts import Extracts
from kerbflow.sources.feeds import Feed
from kerbflow.sources.landing import Landing
from kerbflow.storage.appended import AppendedTable
from kerbflow.storage.catalog import CatalogEntry, create_namespace, quote_identifier
from kerbflow.storage.folders import Folder
from kerbflow.storage.versioned import VersionedTable
from kerbflow.streaming.ingest import ingest
from kerbflow.streaming.sinks import (
    await_termination,
    start_append_sink,
    start_sum_sink,
    start_upsert_sink,
)

Storage = VersionedTable | AppendedTable


class Upkeep(Enum):
    """Strategy used to refresh a table."""

    REBUILT = "replaced in full by a batch"
    INGESTED = "extended by the new files of a feed"
    MERGED = "merged with each monthly delivery"
    APPENDED = "appended to by a stream"
    SUMMED = "added to by each batch of a stream"
    UPSERTED = "upserted by a streaming aggregate"
    RECORDED = "written by the job that finds its rows"


_STREAMING_MODES = (Upkeep.APPENDED, Upkeep.SUMMED, Upkeep.UPSERTED)


@dataclass(frozen=True)
class Table:
    """A table definition, independent of any lakehouse instance.

    Attributes:
        layer: A field name of `Namespaces`. Also the table's parent folder under the root.
        build: Builds the table's DataFrame from the lakehouse's inputs and other tables.
        unnamed: Builds the DataFrame without joining zone names.
        clustered: Builds the DataFrame in the row order that a rebuild writes.
        audit: Validates rebuilt data before it is published, and raises to reject it.
        feed: For an ingested table, the source feed.
        add_up: For a summed table, combines partial aggregates from ``build`` into one row per key.
        upsert_key: For an upserted table, the columns that uniquely identify a row.
        upsert_touches: For an upserted table, a SQL expression that generates the partitions that
            may contain a previous version of a row.
    """

    name: str
    layer: str
    comment: str
    build: Callable[["Lakehouse"], DataFrame]
    upkeep: Upkeep = Upkeep.REBUILT
    partition_by: str | None = None
    audit: Callable[["Lakehouse", DataFrame], None] | None = None
    feed: Feed | None = None
    add_up: Callable[[DataFrame], DataFrame] | None = None
    upsert_key: tuple[str, ...] = ()
    upsert_touches: str | None = None
    unnamed: Callable[["Lakehouse"], DataFrame] | None = None
    clustered: Callable[["Lakehouse"], DataFrame] | None = None

    def require(self, *allowed_modes: Upkeep) -> None:
        """Raise ``ValueError`` unless the table's refresh mode is in ``allowed_modes``."""
        if self.upkeep not in allowed_modes:
            raise ValueError(f"{self.name} can only be {self.upkeep.value}")


class Lakehouse:
    """Reads, rebuilds, ingests and streams tables under ``root``, registering them in the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings | None = None,
        namespaces: Namespaces | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.settings = settings or Settings()
        self.namespaces = namespaces or Namespaces()
        self.landing = Landing(self.root / "landing", self.settings.city.time_zone)
        self.inputs: Landing | Extracts = self.landing
        self.streaming = False
        self._storage: dict[str, Storage] = {}

    def create_namespaces(self) -> None:
        """Create each layer's database and folder if they do not exist."""
        for layer in fields(Namespaces):
            self.namespace(layer.name)

    def namespace(self, layer: str) -> str:
        """Return a layer's database name, creating the database if it does not exist."""
        database = getattr(self.namespaces, layer)
        if not self.spark.catalog.databaseExists(quote_identifier(database)):
            create_namespace(self.spark, database, (self.root / layer).path)
        return database

    def storage(self, table: Table) -> Storage:
        """Return a table's storage handle, whether or not the table has been written yet."""
        if table.name not in self._storage:
            qualified_name = quote_identifier(self.namespace(table.layer), table.name)
            entry = CatalogEntry(
                self.spark,
                qualified_name,
                table.comment,
                table.partition_by,
                COLUMN_COMMENTS,
            )
            storage_cls = (
                AppendedTable if table.upkeep is Upkeep.APPENDED else VersionedTable
            )
            self._storage.setdefault(
                table.name, storage_cls(self.root / table.layer / table.name, entry)
            )
        return self._storage[table.name]

    def read(self, table: Table, names: bool = True) -> DataFrame:
        """Read a stored table. In streaming mode, append-only tables are read as streams.

        Pass ``names=False`` if zone IDs are sufficient. This lets a sandbox skip the zone lookup
        joins, which Spark would execute even if none of their columns were used.
        """
        if self.streaming and table.upkeep is Upkeep.APPENDED:
            return self.storage(table).read_stream()
        return self.storage(table).read()

    def read_since(self, table: Table, start_date: date) -> DataFrame:
        """Read a date-partitioned table, pruning partitions before ``start_date`` where possible.

        Files in pruned partitions are not listed.
        """
        partitions = self.storage(table).manifest().partitions
        recent_partitions = [day for day in partitions if day >= start_date.isoformat()]
        return (
            self.storage(table).read(recent_partitions)
            if partitions
            else self.read(table)
        )

    def sql_name(self, table: Table) -> str:
        """Return a stored table's qualified SQL name, registering it in the catalog if needed."""
        storage = self.storage(table)
        if not storage.entry.exists():
            storage.register()
        return storage.entry.name

    def rebuild(self, table: Table) -> DataFrame:
        """Fully overwrite a table, adding an update timestamp, and return the stored rows."""
        table.require(Upkeep.REBUILT)
        df = (table.clustered or table.build)(self).withColumn(
            UPDATED_TS, F.current_timestamp()
        )
        self.storage(table).replace(
            df, audit=table.audit and partial(table.audit, self)
        )
        return self.read(table)

    def ingest(self, table: Table, full_refresh: bool = False) -> DataFrame:
        """Ingest newly landed files into a bronze table and return the full table."""
        table.require(Upkeep.INGESTED)
        ingest(self.landing, table.feed, self.storage(table), full_refresh)
        return self.read(table)

    def start(
        self,
        table: Table,
        interval: timedelta | None = None,
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Start a table's streaming query. Without a trigger ``interval``, it stops once caught up.

        ``after_batch`` is called after each update to a summed table.
        """
        table.require(*_STREAMING_MODES)
        stream_df = table.build(self._as_stream())
        storage = self.storage(table)
        if table.upkeep is Upkeep.APPENDED:
            return start_append_sink(stream_df, storage, interval)
        if table.upkeep is Upkeep.SUMMED:
            return start_sum_sink(
                stream_df, storage, table.add_up, interval, after_batch
            )
        partition_expr = F.expr(table.upsert_touches)
        return start_upsert_sink(
            stream_df, storage, table.upsert_key, partition_expr, interval
        )

    def catch_up(self, table: Table) -> DataFrame:
        """Run a table's streaming query over all available input and return the full table."""
        await_termination(self.start(table))
        self.spark.catalog.refreshTable(self.sql_name(table))
        return self.read(table)

    def _as_stream(self) -> Self:
        streaming_lake = copy(self)
        streaming_lake.streaming = True
        return streaming_lake
