"""An append-only table that is written by one stream and can be read by others."""

import json

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kerbflow.storage.catalog import CatalogEntry
from kerbflow.storage.folders import Folder, Versions


class AppendedTable:
    """A table backed by Spark's streaming file sink, whose log commits each batch exactly once.

    The schema is stored alongside the data, so the table can be read before any rows arrive.
    """

    _SCHEMA_FILE = "schema.json"

    def __init__(self, folder: Folder, entry: CatalogEntry) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.entry = entry
        self._rows = folder / "rows"
        self._schemas = Versions(folder / "schema")

    def exists(self) -> bool:
        """Return whether a stream has been started on the table."""
        return self._schemas.current() > 0

    def start(self, writer: DataStreamWriter, schema: StructType) -> StreamingQuery:
        """Start appending, resuming from the table's checkpoint if there is one."""
        schema = schema.toNullable()
        if not self.exists() or self._schema().simpleString() != schema.simpleString():
            with self._schemas.publish() as staged:
                staged.write_text(self._SCHEMA_FILE, schema.json())
        self._rows.make()
        self.register()
        return writer.start(
            self._rows.path,
            format="parquet",
            outputMode="append",
            partitionBy=self.entry.partition_by,
            checkpointLocation=(self.folder / "_checkpoint").path,
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches committed so far."""
        return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        """Read the committed rows as a stream."""
        return self._load(self.spark.readStream)

    def data_folders(self) -> list[str]:
        """Return the folders that contain the data files."""
        return [self._rows.path]

    def superseded_folders(self) -> list[str]:
        """Return an empty list, since appends never supersede existing data."""
        return []

    def register(self) -> None:
        """Register the table's location and schema in the catalog."""
        self.entry.point_at(self._rows.path, self._schema())

    def _schema(self) -> StructType:
        current = self._schemas.current()
        if not current:
            raise FileNotFoundError(
                f"{self.entry.name} has not been built in {self.folder.path}"
            )
        return StructType.fromJson(
            json.loads(self._schemas[current].read_text(self._SCHEMA_FILE))
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Spark returns the partition column last, regardless of its position in the schema. A
        # stream started before the first partition exists would match the columns by position.
        schema = self._schema()
        read_fields = sorted(
            schema, key=lambda column: column.name == self.entry.partition_by
        )
        return (
            reader.schema(StructType(read_fields))
            .parquet(self._rows.path)
            .select(schema.names)
        )
