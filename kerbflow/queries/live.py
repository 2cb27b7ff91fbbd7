"""Queries for the streaming ride request tables. Each runs its stream over all available input."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.plans import tables
from kerbflow.plans.lakehouse import Table
from kerbflow.plans.live import DASHBOARD_TABLES, LiveJob
from kerbflow.plans.notices import replay_notices
from kerbflow.queries.source import Source, open_source
from kerbflow.sources import feeds


def live_demand_vs_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last day's demand vs. baseline per 15-minute window and zone, with anomaly bands."""
    return _stream_into_dashboards(spark, source, tables.live_demand_vs_baseline)


def live_surge_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last day's surges, enriched with game and weather context."""
    return _stream_into_dashboards(spark, source, *DASHBOARD_TABLES)


def stream_window_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate requests and fares per 15-minute window and zone, including all late data."""
    return drop_metadata_columns(
        open_source(spark, source).catch_up(tables.live_window_counts)
    )


def stream_closed_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests per 15-minute window and zone, writing each window once when it closes.

    The watermark advances between micro-batches. All data landed before the stream starts forms
    a single batch, so no row in an extract is late, regardless of row order in the files.
    """
    return drop_metadata_columns(
        open_source(spark, source).catch_up(tables.live_closed_windows)
    )


def stream_request_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate redelivered and retried requests to one row per request ID."""
    return drop_metadata_columns(
        open_source(spark, source).catch_up(tables.live_unique_requests)
    )


def stream_surge_notices(spark: SparkSession, extracts: str) -> DataFrame:
    """Replay requests in arrival order, emitting one notice for each surge band a window enters."""
    lake = open_source(spark, extracts)
    replay_notices(lake, lake.inputs.read(feeds.REQUESTS))
    return drop_metadata_columns(lake.read(tables.live_surge_notices))


def _stream_into_dashboards(
    spark: SparkSession, source: Source, *boards: Table
) -> DataFrame:
    lake = open_source(spark, source)
    LiveJob(lake, streams=[tables.live_window_counts], boards=boards).catch_up()
    return drop_metadata_columns(lake.read(boards[-1]))
