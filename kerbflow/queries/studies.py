"""Cross-checks of the gold tables, plus approximate aggregates and statistical models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import (
    circulation,
    demand,
    estimates,
    forecast,
    game_impact,
    games,
    regression,
    surges,
)
from kerbflow.plans import tables
from kerbflow.plans.lakehouse import Lakehouse
from kerbflow.queries.source import Source, open_source
from kerbflow.session import checkpoint_dataframe

log = logging.getLogger(__name__)


def demand_baseline_zero_filled(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the demand baseline, counting hours without trips as zero."""
    lake = open_source(spark, source)
    return demand.zero_filled_baseline(
        lake.read(tables.gold_zone_hour_rollup, names=False)
    )


def event_trend_exact_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Compare pickups in each game bucket's exact time range with the clock-hour approximation."""
    lake = open_source(spark, source)
    return game_impact.count_exact_bucket_pickups(
        games.build_hourly_buckets(lake.read(tables.silver_sports_events)),
        lake.read(tables.silver_venue_catchment, names=False),
        lake.read(tables.silver_trips, names=False),
    )


def event_lift_game_free(spark: SparkSession, source: Source) -> DataFrame:
    """Compute game lift against the standard baseline and one that excludes game hours."""
    lake = open_source(spark, source)
    return game_impact.compute_lift_vs_non_game_hours(
        games.build_hourly_buckets(lake.read(tables.silver_sports_events)),
        lake.read(tables.silver_venue_catchment, names=False),
        lake.read(tables.gold_zone_hour_rollup, names=False),
    )


def venue_catchment_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute post-game pickups per venue and zone to validate the manual catchment mapping."""
    lake = open_source(spark, source)
    zone_hours = lake.read(tables.gold_zone_hour_rollup, names=False)
    return game_impact.compute_post_game_zone_lift(
        games.build_hourly_buckets(lake.read(tables.silver_sports_events)),
        checkpoint_dataframe(
            zone_hours.select("pickup_date", *demand.SLOT_KEY, "trip_count")
        ),
        lake.read(tables.silver_venue_catchment, names=False),
        lake.read(tables.silver_zones),
    )


def surge_alert_history(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the surge rules in batch over all requests and summarise daily surges and causes."""
    lake = open_source(spark, source)
    return surges.summarise_surge_history(
        _compare_all_windows_to_baseline(lake),
        lake.read(tables.silver_sports_events),
        lake.read(tables.silver_venue_catchment, names=False),
        lake.read(tables.silver_weather),
    )


def surge_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group each zone's consecutive surge windows into episodes with duration and intensity."""
    lake = open_source(spark, source)
    return surges.build_surge_episodes(
        _compare_all_windows_to_baseline(lake),
        lake.read(tables.silver_sports_events),
        lake.read(tables.silver_venue_catchment, names=False),
        lake.settings,
    )


def approx_trip_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the approximate median and 90th-percentile amount and duration per pickup zone."""
    lake = open_source(spark, source)
    return estimates.trip_percentiles(lake.read(tables.silver_trips, names=False))


def approx_distinct_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate distinct trip and route counts per month and borough."""
    lake = open_source(spark, source)
    trips = lake.read(tables.silver_trips, names=False)
    zones = lake.read(tables.silver_zones)
    return estimates.count_distinct_trips_and_routes(trips, zones)


def zone_flow_steady_state(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the steady-state distribution of vehicles across zones with demand.

    Assumes each vehicle's next pickup is in the zone of its last dropoff.
    """
    lake = open_source(spark, source)
    return circulation.compute_steady_state(lake.read(tables.silver_trips, names=False))


def weather_lift_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress demand on rain and snow (per inch) and temperature (per degree) for each borough."""
    return regression.fit_weather_regression(
        open_source(spark, source).read(tables.gold_weather_impact)
    )


def demand_forecast(
    spark: SparkSession, source: Source, first_held_out_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Backtest the zone-hour demand forecast and log the holdout errors.

    Trains on data before ``first_held_out_day`` and predicts from that day onward.
    """
    lake = open_source(spark, source)
    zone_hours = demand.zone_hour_demand_with_distinct_count(
        lake.read(tables.silver_trips, names=False)
    )
    features = forecast.with_conditions(
        zone_hours.select(
            "pickup_date", *demand.SLOT_KEY, "trip_count", "distinct_trip_count"
        ),
        lake.read(tables.silver_weather),
        games.build_hourly_buckets(lake.read(tables.silver_sports_events)),
        lake.read(tables.silver_venue_catchment, names=False),
    )
    predictions = checkpoint_dataframe(forecast.backtest(features, first_held_out_day))
    log.info(
        "Held-out errors: %s",
        forecast.compute_forecast_errors(predictions).first().asDict(),
    )
    return predictions


def _compare_all_windows_to_baseline(lake: Lakehouse) -> DataFrame:
    """Compare live demand with the baseline for all windows, ignoring the live horizon."""
    return surges.compare_demand_to_baseline(
        lake.read(tables.live_window_counts),
        lake.read(tables.gold_demand_baseline, names=False),
        lake.read(tables.silver_zones),
        lake.settings,
    )
