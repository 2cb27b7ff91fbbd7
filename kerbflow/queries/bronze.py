"""Bronze table queries. Each ingests its feed as a stream and returns the stored rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.plans import backfill, tables
from kerbflow.plans.lakehouse import Table
from kerbflow.queries.source import Source, open_source


def bronze_trips(spark: SparkSession, extracts: str) -> DataFrame:
    """Backfill the trips: land them as monthly Parquet files, and ingest after each year."""
    return _land_and_ingest(spark, extracts, tables.bronze_trips)


def bronze_weather(spark: SparkSession, extracts: str) -> DataFrame:
    """Backfill the weather readings: land them as JSON lines, and ingest after each year."""
    return _land_and_ingest(spark, extracts, tables.bronze_weather)


def bronze_zones(spark: SparkSession, extracts: str) -> DataFrame:
    """Land the zone lookup as CSV and ingest it."""
    return _land_and_ingest(spark, extracts, tables.bronze_zones)


def bronze_sports_events(spark: SparkSession, extracts: str) -> DataFrame:
    """Land the curated game schedule as JSON lines and ingest it."""
    return _land_and_ingest(spark, extracts, tables.bronze_sports_events)


def bronze_ride_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the ride requests into their typed, append-only table."""
    return drop_metadata_columns(
        open_source(spark, source).catch_up(tables.bronze_ride_requests)
    )


def bronze_request_files(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the request files into a table with one row per line, flagging malformed lines."""
    return drop_metadata_columns(
        open_source(spark, source).catch_up(tables.bronze_request_files)
    )


def _land_and_ingest(spark: SparkSession, extracts: str, table: Table) -> DataFrame:
    lake = open_source(spark, extracts)
    ingest = partial(lake.ingest, table)
    backfill.land(lake, table.feed, lake.inputs.read(table.feed), between_years=ingest)
    return drop_metadata_columns(ingest())
