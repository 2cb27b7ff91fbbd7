"""Silver table queries. Each writes and registers its table, then returns the stored rows."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.operators.layout import count_files_by_date_and_borough
from kerbflow.plans import tables
from kerbflow.queries.source import Source, open_source


def silver_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the zone dimension, with flags for airports and the core borough."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.silver_zones)
    )


def silver_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the trips that pass the quality rules, with trip IDs and pickup and dropoff zones."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.silver_trips)
    )


def silver_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the daily weather per station."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.silver_weather)
    )


def silver_sports_events(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the home games in the city's local time, with their analysis windows."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.silver_sports_events)
    )


def silver_venue_catchment(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each venue's catchment zones, with zone names."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.silver_venue_catchment)
    )


def silver_ride_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Join the ride request stream to the zones and append it to the silver table."""
    return drop_metadata_columns(
        open_source(spark, source).catch_up(tables.silver_ride_requests)
    )


def quarantine_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine the raw trips that fail a quality rule, with the rejection reasons."""
    return drop_metadata_columns(
        open_source(spark, source).rebuild(tables.quarantine_trips)
    )


def trips_clustered_layout(spark: SparkSession, source: Source) -> DataFrame:
    """Write the clean trips clustered by date and borough, and count the files each group spans."""
    lake = open_source(spark, source)
    return count_files_by_date_and_borough(lake.rebuild(tables.silver_trips))
