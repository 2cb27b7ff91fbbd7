"""Bootstrap the daily pipeline: land source data, ingest it into bronze and build silver."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.joins import union_all
from kerbflow.plans import backfill, tables
from kerbflow.plans.daily import run_steps
from kerbflow.plans.lakehouse import Lakehouse
from kerbflow.session import checkpoint_dataframe, run_concurrently
from kerbflow.sources import feeds
from kerbflow.sources.extracts import Extracts

# Source name -> (bronze table, silver table, business date column in the silver table).
SOURCES = {
    "trips": (tables.bronze_trips, tables.silver_trips, "pickup_date"),
    "zones": (tables.bronze_zones, tables.silver_zones, None),
    "weather": (tables.bronze_weather, tables.silver_weather, "weather_date"),
    "schedule": (
        tables.bronze_sports_events,
        tables.silver_sports_events,
        "event_start_date_local",
    ),
}


@dataclass(frozen=True)
class Deliveries:
    """Source data received so far. May include records that have already landed."""

    trips: DataFrame
    zones: DataFrame
    weather_pages: DataFrame
    schedule_responses: DataFrame
    venues: DataFrame

    @classmethod
    def of(cls, extracts: Extracts) -> "Deliveries":
        """Load deliveries from a folder of extracts."""
        return cls(
            trips=extracts.read(feeds.TRIPS),
            zones=extracts.read(feeds.ZONES),
            weather_pages=extracts.read(feeds.WEATHER_PAGES),
            schedule_responses=extracts.read(feeds.SCHEDULE_RESPONSES),
            venues=extracts.read(feeds.VENUES),
        )


def bootstrap(lake: Lakehouse, deliveries: Deliveries) -> DataFrame:
    """Land and ingest the four sources, rebuild their silver tables and return per-source stats.

    Trip months, the zone file and past weather years are landed only once. The current weather
    year and the schedule are overwritten, and their bronze tables are updated to match. A non-empty
    schedule is never overwritten with an empty one. A failed step prevents later steps from
    starting, and the next run completes an interrupted one.
    """
    lake.create_namespaces()
    allow_empty = not lake.landing.read(feeds.SCHEDULE).select("event_id").take(1)
    landing_tasks = [
        partial(backfill.land, lake, feeds.TRIPS, deliveries.trips),
        partial(backfill.land_weather_pages, lake, deliveries.weather_pages),
        partial(
            backfill.land_schedule,
            lake,
            deliveries.schedule_responses,
            deliveries.venues,
            allow_empty,
        ),
    ]
    if not lake.landing.folder_of(feeds.ZONES).names():
        landing_tasks.append(
            partial(backfill.land, lake, feeds.ZONES, deliveries.zones)
        )
    run_concurrently(lake.spark, lambda task: task(), landing_tasks)

    bronze_tables, (trips_table, *lookup_tables), _ = zip(
        *SOURCES.values(), strict=True
    )
    run_steps(lake, [bronze_tables, lookup_tables, [trips_table]], summarise=False)
    return checkpoint_dataframe(
        union_all(_count_source_records(lake, name) for name in SOURCES)
    )


def _count_source_records(lake: Lakehouse, source_name: str) -> DataFrame:
    """Return a source's current landing, bronze and silver row counts and its silver date range."""
    bronze_table, silver_table, date_col_name = SOURCES[source_name]
    date_col = F.col(date_col_name) if date_col_name else F.lit(None).cast("date")

    def count_rows(df: DataFrame) -> Column:
        return df.select(F.count("*")).scalar()

    stats_df = lake.read(silver_table).agg(
        F.count("*"), F.min(date_col), F.max(date_col)
    )
    return stats_df.toDF("clean_rows", "first_date", "last_date").select(
        F.lit(source_name).alias("source_name"),
        count_rows(lake.landing.records(bronze_table.feed)).alias("landed_rows"),
        count_rows(lake.read(bronze_table)).alias("raw_rows"),
        "*",
    )
