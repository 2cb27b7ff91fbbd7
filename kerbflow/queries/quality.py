"""Data quality checks on the landed files and built tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.functions.json_text import infer_field_types
from kerbflow.operators import profiles, schedule_history
from kerbflow.operators.requests import summarise_arrival_delays
from kerbflow.operators.trips import (
    audit_deliveries,
    summarise_refunds,
    build_rule_funnel,
)
from kerbflow.plans import backfill, tables
from kerbflow.queries.source import Source, open_source
from kerbflow.sources import feeds, request_files, schedule_feeds, weather_files


def request_schema_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the fields and types in the request files, and report where each field first appeared."""
    return infer_field_types(open_source(spark, source).inputs.request_lines())


def dq_request_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the record count and byte size of each landed request file, flagging the latest."""
    return request_files.audit_files(open_source(spark, source).inputs.request_files())


def dq_latest_request_file(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the lines of the latest request file the same way ingestion does."""
    files = open_source(spark, source).inputs.request_files()
    return drop_metadata_columns(request_files.parse_newest_file(files))


def dq_request_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise ride request arrival delays per day, to help tune the watermark delay."""
    lake = open_source(spark, source)
    return summarise_arrival_delays(tables.read_valid_requests(lake), lake.settings)


def dq_weather_fetches(spark: SparkSession, source: Source) -> DataFrame:
    """Check each weather API fetch for completeness against its reported result count."""
    return weather_files.audit_fetches(
        open_source(spark, source).inputs.read(feeds.WEATHER_PAGES)
    )


def dq_schedule_fetches(spark: SparkSession, source: Source) -> DataFrame:
    """Report failed schedule fetches and home games per team and season."""
    return schedule_history.build_fetch_report(
        *_load_responses_and_games(spark, source)
    )


def schedule_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the games announced, dropped, postponed or moved between consecutive fetches."""
    return schedule_history.build_change_log(*_load_responses_and_games(spark, source))


def dq_landed_events(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw schedule rows per year, league, team and venue."""
    return profiles.landed_games(
        open_source(spark, source).read(tables.bronze_sports_events)
    )


def dq_trip_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw trips rejected by each quality rule and those remaining after it."""
    lake = open_source(spark, source)
    return build_rule_funnel(lake.read(tables.bronze_trips), lake.settings)


def dq_trip_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw, clean and out-of-month trips per monthly batch."""
    lake = open_source(spark, source)
    return audit_deliveries(lake.read(tables.bronze_trips), lake.settings)


def dq_trips_out_of_range(spark: SparkSession, source: Source) -> DataFrame:
    """Profile out-of-range pickup dates in the raw trips. None should reach the clean table."""
    lake = open_source(spark, source)
    raw_df = lake.read(tables.bronze_trips)
    clean_df = lake.read(tables.silver_trips, names=False)
    return profiles.profile_out_of_range_dates(raw_df, clean_df, lake.settings)


def dq_clean_trip_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report the row count, time range and zone coverage of the clean trips."""
    lake = open_source(spark, source)
    routes = profiles.aggregate_routes(lake.read(tables.silver_trips, names=False))
    return profiles.trip_profile(routes, lake.read(tables.silver_zones))


def dq_trips_by_borough(spark: SparkSession, source: Source) -> DataFrame:
    """Count clean trips per pickup borough."""
    lake = open_source(spark, source)
    routes = profiles.aggregate_routes(lake.read(tables.silver_trips, names=False))
    return profiles.trips_by_borough(routes, lake.read(tables.silver_zones))


def dq_top_pickup_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 20 zone names by pickup count in the clean trips."""
    lake = open_source(spark, source)
    routes = profiles.aggregate_routes(lake.read(tables.silver_trips, names=False))
    return profiles.top_pickup_zones(routes, lake.read(tables.silver_zones))


def dq_repeated_trip_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate trips in the clean table and how much they overstate revenue."""
    lake = open_source(spark, source)
    return profiles.profile_duplicate_trips(lake.read(tables.silver_trips, names=False))


def dq_reversed_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise, per month, the clean trips that were refunded but still count as revenue."""
    lake = open_source(spark, source)
    return summarise_refunds(lake.read(tables.bronze_trips), lake.settings)


def dq_zone_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count zones per borough and service zone, and check that their IDs are unique."""
    return profiles.zone_profile(open_source(spark, source).read(tables.silver_zones))


def dq_catchment_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each venue's catchment zones that have no matching name in the zone lookup."""
    lake = open_source(spark, source)
    return profiles.catchment_coverage(lake.read(tables.silver_venue_catchment))


def dq_weather_by_condition(spark: SparkSession, source: Source) -> DataFrame:
    """Report day counts and typical measurements per weather condition."""
    return profiles.weather_by_condition(
        open_source(spark, source).read(tables.silver_weather)
    )


def dq_events_by_team(spark: SparkSession, source: Source) -> DataFrame:
    """Report the count and time range of cleaned games per team and venue."""
    return profiles.games_by_team(
        open_source(spark, source).read(tables.silver_sports_events)
    )


def dq_baseline_by_borough(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the baseline's size and demand level per borough."""
    lake = open_source(spark, source)
    return profiles.baseline_by_borough(lake.read(tables.gold_demand_baseline))


def dq_baseline_top_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 20 busiest baseline slots in the core borough."""
    return profiles.busiest_core_slots(
        open_source(spark, source).read(tables.gold_demand_baseline)
    )


def dq_baseline_by_daypart(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the baseline by daypart for weekdays and weekends."""
    lake = open_source(spark, source)
    return profiles.baseline_by_daypart(
        lake.read(tables.gold_demand_baseline, names=False)
    )


def dq_weather_impact_by_condition(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the city-wide impact of each weather condition on demand and speed."""
    lake = open_source(spark, source)
    return profiles.impact_by_condition(
        lake.read(tables.gold_weather_impact, names=False)
    )


def dq_event_trend_by_phase(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise demand and lift before, during and after games at each venue."""
    lake = open_source(spark, source)
    return profiles.trend_by_phase(lake.read(tables.gold_event_trend, names=False))


def dq_od_by_window(spark: SparkSession, source: Source) -> DataFrame:
    """Return total inbound and outbound game traffic per venue."""
    lake = open_source(spark, source)
    return profiles.flows_by_window(lake.read(tables.gold_event_od_flows, names=False))


def dq_od_top_borough_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 50 largest borough-to-borough flows around games."""
    return profiles.top_borough_pairs(
        open_source(spark, source).read(tables.gold_event_od_flows)
    )


def dq_od_top_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 50 largest single-game zone-to-zone flows."""
    return profiles.get_top_flows(
        open_source(spark, source).read(tables.gold_event_od_flows)
    )


def _load_responses_and_games(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    lake = open_source(spark, source)
    parsed_responses = backfill.parse_schedules(
        lake, lake.inputs.read(feeds.SCHEDULE_RESPONSES)
    )
    return parsed_responses, schedule_feeds.extract_home_games(
        parsed_responses, lake.settings
    )
