"""Gold table queries for demand, its baseline, and the impact of weather and games."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.operators import demand, games, zones
from kerbflow.plans import tables
from kerbflow.plans.monthly import backfill_deliveries
from kerbflow.queries.source import Source, open_source


def gold_zone_hour_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and distinct trip counts, revenue and averages per date, hour and pickup zone."""
    lake = open_source(spark, source)
    zone_hours = demand.zone_hour_demand_with_distinct_count(
        lake.read(tables.silver_trips, names=False)
    )
    return zones.with_zone(
        zone_hours, lake.read(tables.silver_zones), "pickup", zones.ATTRIBUTE_COLUMNS
    )


def gold_demand_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild and return the baseline demand per zone, month, weekday and hour."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.gold_demand_baseline)
    )


def gold_weather_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild and return each zone-hour's lift over its baseline, joined to the daily weather."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.gold_weather_impact)
    )


def gold_event_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly buckets around each game, labelled as before, during or after it."""
    return games.build_hourly_buckets(
        open_source(spark, source).read(tables.silver_sports_events)
    )


def gold_event_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild and return the hourly pickup curve per game and catchment zone."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.gold_event_trend)
    )


def gold_event_od_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild and return the zone-to-zone flows to and from each game."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.gold_event_od_flows)
    )


def zone_hour_monthly_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the monthly trip batches into the zone-hour demand table, one year at a time."""
    lake = open_source(spark, source)
    backfill_deliveries(lake)
    return drop_metadata_columns(lake.read(tables.gold_zone_hour_merged))
