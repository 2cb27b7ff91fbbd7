"""Queries for the tiles of the executive and live operations dashboards."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import charts
from kerbflow.plans import tables
from kerbflow.plans.serving import publish_view
from kerbflow.queries.source import Source, open_source


def dash_zone_demand_alltime(spark: SparkSession, source: Source) -> DataFrame:
    """Return typical and peak hourly demand per zone name over all history."""
    return charts.zone_demand(
        open_source(spark, source).read(tables.gold_demand_baseline)
    )


def dash_weekday_demand_alltime(spark: SparkSession, source: Source) -> DataFrame:
    """Return average daily demand per borough and day of week over all history."""
    return charts.weekday_demand(
        open_source(spark, source).read(tables.gold_borough_day_rollup)
    )


def dash_event_demand_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the typical hourly demand curve around each team's games."""
    lake = open_source(spark, source)
    return charts.game_curve(lake.read(tables.gold_event_trend, names=False))


def dash_od_borough_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the borough-level origin-destination matrix for trips around games."""
    lake = open_source(spark, source)
    return charts.borough_matrix(
        lake.read(tables.gold_event_od_flows), lake.settings.city.boroughs
    )


def dash_live_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the request volume within the live horizon as a single row."""
    return charts.live_volume(tables.counts_in_horizon(open_source(spark, source)))


def dash_live_progression(spark: SparkSession, source: Source) -> DataFrame:
    """Count live requests per 15-minute window and borough, with window and grand totals.

    Extracts are first streamed into `live_window_counts`; in a lakehouse, the live job maintains it.
    """
    lake = open_source(spark, source)
    if not lake.storage(tables.live_window_counts).exists():
        lake.catch_up(tables.live_window_counts)
    return charts.live_progression(
        tables.counts_in_horizon(lake), lake.read(tables.silver_zones)
    )


def dash_demand_ratio_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank zones by the ratio of live to baseline demand, including both values."""
    return charts.rank_by_demand_ratio(
        publish_view(open_source(spark, source), "view_live_zone_summary")
    )
