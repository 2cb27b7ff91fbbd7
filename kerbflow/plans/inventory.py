"""Report catalog and file system metadata for stored tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import to_utc_ntz, utc_to_local
from kerbflow.operators.joins import union_all
from kerbflow.plans.lakehouse import Lakehouse, Table


def describe_storage(lake: Lakehouse, tables: Iterable[Table]) -> DataFrame:
    """Return each table's format, location, comment, schema, file count, size and modified time.

    ``superseded_versions`` counts the older versions that still occupy storage. Only file metadata
    is read, not file contents.
    """
    return union_all(_describe_table(lake, table) for table in tables)


def _describe_table(lake: Lakehouse, table: Table) -> DataFrame:
    qualified_name = lake.sql_name(table)
    storage = lake.storage(table)
    details = storage.entry.details()
    schema = lake.spark.table(qualified_name).schema
    reader = lake.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    last_modified_utc = to_utc_ntz(F.max("modificationTime"))
    return reader.load(storage.data_folders()).agg(
        F.lit(table.name).alias("table_name"),
        F.lit(table.layer).alias("layer"),
        F.lit(details["provider"]).alias("format"),
        F.lit(details["location"]).alias("location"),
        F.lit(details["comment"]).alias("comment"),
        F.lit(schema.toDDL()).alias("table_schema"),
        F.lit(len(schema)).alias("column_count"),
        F.count("*").alias("file_count"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"),
        utc_to_local(last_modified_utc, lake.settings.city.time_zone).alias(
            "last_modified"
        ),
        F.lit(len(storage.superseded_folders())).alias("superseded_versions"),
    )
