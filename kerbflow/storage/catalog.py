"""Register storage folders as external tables in the Spark catalog."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted, qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {quote_literal(location)}"
    )


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog name and metadata of an external Parquet table."""

    spark: SparkSession
    name: str
    comment: str
    partition_by: str | None = None
    column_comments: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def point_at(
        self,
        location: str,
        schema: StructType,
        partitions: Mapping[str, str] | None = None,
        has_moved: Callable[[str, str], bool] | None = None,
    ) -> None:
        """Register the table at ``location``, with ``partitions`` mapping each value to its path.

        If the definition is unchanged, the table is altered in place so it stays available to
        polling dashboards. ``has_moved(value, location)`` then reports whether a partition has
        moved since the table had that location. Otherwise the table is created or recreated.
        """
        partitions = partitions or {}
        existing = self.exists() and self.details()
        if existing and existing["type"] != "EXTERNAL":
            raise ValueError(
                f"{self.name} is taken by a {existing['type'].lower()} relation"
            )
        if (
            not existing
            or existing.get("comment") != self.comment
            or not self._has(schema)
        ):
            if existing:
                self.spark.sql(f"DROP TABLE {self.name}")
            self._declare(location, schema, partitions)
            return
        if self.partition_by and has_moved:
            self._update_partitions(
                partitions, lambda value: has_moved(value, existing["location"])
            )
        self._alter(f"SET LOCATION {quote_literal(location)}")

    def details(self) -> dict:
        """Return the table's catalog metadata from ``DESCRIBE EXTENDED``."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _has(self, schema: StructType) -> bool:
        ordered_fields = sorted(
            schema, key=lambda column: column.name == self.partition_by
        )
        expected_schema = StructType(ordered_fields)
        return (
            self.spark.table(self.name).schema.simpleString()
            == expected_schema.simpleString()
        )

    def _described(self, schema: StructType) -> StructType:
        def add_comment(column: StructField) -> StructField:
            comment = self.column_comments.get(column.name)
            return StructField(
                column.name, column.dataType, True, comment and {"comment": comment}
            )

        return StructType([add_comment(column) for column in schema.toNullable()])

    def _declare(
        self, location: str, schema: StructType, partitions: Mapping[str, str]
    ) -> None:
        partition_col = self.partition_by and quote_identifier(self.partition_by)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self._described(schema).toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_col}) " if partition_col else "")
            + f"LOCATION {quote_literal(location)} COMMENT {quote_literal(self.comment)}"
        )
        self._add_partitions(partitions)

    def _update_partitions(
        self, partitions: Mapping[str, str], has_moved: Callable[[str], bool]
    ) -> None:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        existing = {name.partition("=")[2] for (name,) in partition_rows}
        self._add_partitions(
            {value: partitions[value] for value in partitions.keys() - existing}
        )
        for value in filter(has_moved, existing & partitions.keys()):
            self._alter(
                f"{self._partition(value)} SET LOCATION {quote_literal(partitions[value])}"
            )
        if stale := existing - partitions.keys():
            self._alter(f"DROP {', '.join(map(self._partition, stale))}")

    def _add_partitions(self, partitions: Mapping[str, str]) -> None:
        clauses = [
            f"{self._partition(value)} LOCATION {quote_literal(location)}"
            for value, location in partitions.items()
        ]
        if clauses:
            self._alter(f"ADD {' '.join(clauses)}")

    def _partition(self, value: str) -> str:
        return f"PARTITION ({quote_identifier(self.partition_by)} = {quote_literal(value)})"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
