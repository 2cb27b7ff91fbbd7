"""Queries that load trips, ride requests, and weather and schedule responses into the landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.plans import backfill
from kerbflow.queries.source import Source, open_source
from kerbflow.sources import (
    feeds,
    request_files,
    schedule_feeds,
    trip_files,
    weather_files,
)


def land_trip_months(spark: SparkSession, extracts: str) -> DataFrame:
    """Land the trips in monthly directories and return an inventory by year."""
    lake = open_source(spark, extracts)
    backfill.land(lake, feeds.TRIPS, lake.inputs.read(feeds.TRIPS))
    return trip_files.build_inventory(lake.landing.folder_of(feeds.TRIPS))


def land_request_files(spark: SparkSession, extracts: str) -> DataFrame:
    """Land the ride requests as JSON lines for the live job and audit the files."""
    lake = open_source(spark, extracts)
    backfill.land(lake, feeds.REQUESTS, lake.inputs.read(feeds.REQUESTS))
    return request_files.audit_files(lake.landing.request_files())


def land_weather_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Land the readings from the saved weather responses by year and read them back."""
    lake = open_source(spark, source)
    backfill.land_weather_pages(lake, lake.inputs.read(feeds.WEATHER_PAGES))
    folder = lake.landing.folder_of(feeds.WEATHER)
    return weather_files.read_years(folder, weather_files.PAGE_READINGS_SCHEMA)


def land_weather_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Land the readings from the saved weather responses and return an inventory by year."""
    lake = open_source(spark, source)
    backfill.land_weather_pages(lake, lake.inputs.read(feeds.WEATHER_PAGES))
    return weather_files.inventory(lake.landing.folder_of(feeds.WEATHER))


def land_sports_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the deduplicated home games from both schedule feeds and read them back."""
    lake = open_source(spark, source)
    responses = lake.inputs.read(feeds.SCHEDULE_RESPONSES)
    venues = lake.inputs.read(feeds.VENUES)
    backfill.land_schedule(lake, responses, venues)
    schedule_df = drop_metadata_columns(lake.landing.read(feeds.SCHEDULE))
    non_response_columns = ("venue_pickup_location_id", "source_url")
    return schedule_feeds.parse_schedule_times(schedule_df).drop(*non_response_columns)


def parse_arena_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Return every home game listing in the arena feed responses."""
    return _load_home_games(spark, source, schedule_feeds.ARENA)


def parse_ballpark_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Return every home game listing in the ballpark feed responses."""
    return _load_home_games(spark, source, schedule_feeds.BALLPARK)


def _load_home_games(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    lake = open_source(spark, source)
    responses = lake.inputs.read(feeds.SCHEDULE_RESPONSES).filter(F.col("feed") == feed)
    games = schedule_feeds.extract_home_games(
        backfill.parse_schedules(lake, responses), lake.settings
    )
    return games.drop("feed", "home_venue")
