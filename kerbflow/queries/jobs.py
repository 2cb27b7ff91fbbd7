"""End-to-end jobs, from the inputs to the stored tables and published views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.joins import union_all
from kerbflow.plans import tables
from kerbflow.plans.backfill import land_extracts
from kerbflow.plans.daily import run_daily
from kerbflow.plans.inventory import describe_storage
from kerbflow.plans.live import LiveJob, compute_request_totals
from kerbflow.plans.serving import publish_views
from kerbflow.queries.source import Source, open_source
from kerbflow.session import run_concurrently


def daily_batch_run(spark: SparkSession, extracts: str) -> DataFrame:
    """Land the extracts, run the daily batch, and return the row count of each stored table.

    The quarantine and rollups are internal tables, so they are refreshed but not listed.
    """
    lake = open_source(spark, extracts)
    land_extracts(lake, lake.inputs)
    return union_all(
        lake.read(report.table).agg(
            F.lit(report.table.name).alias("table_name"),
            F.lit(report.table.layer).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for report in run_daily(lake)
        if report.table not in (*tables.ROLLUPS, tables.quarantine_trips)
    )


def table_storage_details(spark: SparkSession, extracts: str) -> DataFrame:
    """Land the extracts, run the daily batch, and describe how each table is stored."""
    lake = open_source(spark, extracts)
    land_extracts(lake, lake.inputs)
    return describe_storage(
        lake, (report.table for report in run_daily(lake, summarise=False))
    )


def live_stream_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run the live job over all requests, and count the rows and requests in its tables."""
    lake = open_source(spark, source)
    LiveJob(lake).catch_up()
    return compute_request_totals(lake)


def serving_views_publish(spark: SparkSession, extracts: str) -> DataFrame:
    """Rebuild the upstream tables, publish all dashboard views, and query each view by name."""
    lake = open_source(spark, extracts)
    for stage_tables in (
        [tables.gold_zone_hour_rollup, tables.gold_event_od_flows],
        [
            tables.gold_weather_impact,
            tables.gold_event_trend,
            tables.live_demand_vs_baseline,
        ],
        [tables.live_surge_alerts, tables.gold_borough_day_rollup],
    ):
        run_concurrently(spark, lake.rebuild, stage_tables)
    return publish_views(lake)
