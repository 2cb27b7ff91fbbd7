"""Backfill the landing area from saved responses and extracts."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.weather import parse_reading_date
from kerbflow.plans import tables
from kerbflow.plans.lakehouse import Lakehouse
from kerbflow.session import run_concurrently
from kerbflow.sources import (
    feeds,
    request_files,
    schedule_feeds,
    trip_files,
    weather_files,
)
from kerbflow.sources.extracts import Extracts

log = logging.getLogger(__name__)

# Input feeds of the daily batch.
DAILY_FEEDS = (feeds.TRIPS, feeds.ZONES, feeds.WEATHER, feeds.SCHEDULE, feeds.CATCHMENT)


def land(
    lake: Lakehouse,
    feed: feeds.Feed,
    rows: DataFrame,
    between_years: Callable[[], object] | None = None,
) -> None:
    """Write rows to the landing area using the feed's file format and directory layout.

    Trip months, past weather years and ride requests that have already landed are skipped.
    Snapshot feeds are overwritten, but never with an empty snapshot.

    Trips and weather are published one year at a time. Ingesting in the ``between_years`` callback
    keeps each run of a long backfill small and makes early years available while later ones load.
    """
    folder = lake.landing.folder_of(feed)
    current_year = lake.settings.now().year
    if feed == feeds.TRIPS:
        trip_files.land_months(rows, folder, between_years)
    elif feed == feeds.WEATHER:
        # Assign readings without a date to the current year.
        year = F.coalesce(F.year(parse_reading_date()), F.lit(current_year))
        weather_files.land_years(rows, year, folder, [current_year], between_years)
    elif feed == feeds.REQUESTS:
        request_files.land_requests(rows, lake.landing.folder_of(feeds.REQUEST_FILES))
    else:
        lake.landing.publish(feed, rows, allow_empty=not folder.names())


def land_extracts(
    lake: Lakehouse,
    extracts: Extracts,
    selected_feeds: Sequence[feeds.Feed] = DAILY_FEEDS,
) -> None:
    """Land the extracts for ``selected_feeds`` concurrently."""
    run_concurrently(
        lake.spark, lambda feed: land(lake, feed, extracts.read(feed)), selected_feeds
    )


def land_weather_pages(
    lake: Lakehouse, pages: DataFrame, reopen: Sequence[int] = ()
) -> dict[int, int]:
    """Land readings from saved weather responses and return the row count per year written.

    The current year and any past years in ``reopen`` are overwritten with their latest fetch.
    """
    open_years = {lake.settings.now().year, *reopen}
    readings_df = weather_files.extract_readings(pages, open_years)
    folder = lake.landing.folder_of(feeds.WEATHER)
    return weather_files.land_years(
        readings_df, F.col("request_year"), folder, open_years
    )


def parse_schedules(lake: Lakehouse, responses: DataFrame) -> DataFrame:
    """Parse saved schedule responses and quarantine malformed ones without adding duplicates."""
    parsed_df = schedule_feeds.parse_responses(responses)
    malformed_df = schedule_feeds.get_malformed_responses(parsed_df)
    if count := malformed_df.count():
        quarantine = lake.storage(tables.quarantine_schedule_responses)
        combined_df = (
            malformed_df.union(quarantine.read())
            if quarantine.exists()
            else malformed_df
        )
        quarantine.replace(combined_df.distinct())
        log.warning(
            "Skipped %d unreadable schedule responses: %s", count, quarantine.entry.name
        )
    return parsed_df


def land_schedule(
    lake: Lakehouse, responses: DataFrame, venues: DataFrame, allow_empty: bool = False
) -> int:
    """Curate saved schedule responses, publish the schedule and return the number of games.

    An empty result indicates broken feeds, so unless ``allow_empty`` is set, this raises and
    preserves the existing schedule.
    """
    games_df = schedule_feeds.extract_home_games(
        parse_schedules(lake, responses), lake.settings
    )
    schedule_df = schedule_feeds.curate_schedule(games_df, venues, lake.settings)
    formatted_df = schedule_feeds.format_schedule_times(
        schedule_df, lake.settings.city.time_zone
    )
    return lake.landing.publish(feeds.SCHEDULE, formatted_df, allow_empty)
