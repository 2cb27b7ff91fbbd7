"""Recurring analyst queries, parameterised by day, location or team."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import timestamp_ntz_literal
from kerbflow.functions.labels import SNOW
from kerbflow.functions.numbers import rounded, rounded_mean
from kerbflow.operators.profiles import get_top_n
from kerbflow.settings import Settings


def rank_busiest_zones(
    baseline: DataFrame, day_of_week: int, time_of_day: str, limit: int
) -> DataFrame:
    """Rank the top ``limit`` zones by mean hourly demand for a day of week and time of day."""
    demand = (
        baseline.filter(F.col("pickup_day_of_week") == day_of_week)
        .filter(F.col("time_of_day") == time_of_day)
        .groupBy("pickup_location_id", "pickup_borough", "pickup_zone")
        .agg(rounded_mean("avg_trip_count").alias("avg_hourly_demand"))
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc("avg_hourly_demand"), "pickup_location_id")
    )
    top_zones = get_top_n(demand, limit, "avg_hourly_demand", "pickup_location_id")
    return top_zones.select(rank.alias("demand_rank"), "*")


def compare_snow_demand(impact: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """Compare demand in snow with demand in all other known weather for each of ``boroughs``."""
    is_snow = F.col("weather_condition") == SNOW

    def mean_where(condition: Column, column: str) -> Column:
        return rounded(F.avg(F.when(condition, F.col(column))))

    borough_metrics = (
        impact.filter(F.col("pickup_borough").isin(*boroughs))
        .groupBy("pickup_borough")
        .agg(
            F.count_if(is_snow).alias("snow_zone_hours"),
            mean_where(is_snow, "trip_count").alias("snow_avg_trip_count"),
            mean_where(is_snow, "baseline_avg_trip_count").alias(
                "snow_avg_baseline_trip_count"
            ),
            mean_where(is_snow, "demand_lift_pct").alias("snow_avg_lift_pct"),
            mean_where(~is_snow, "demand_lift_pct").alias("other_avg_lift_pct"),
        )
    )
    requested_boroughs = impact.sparkSession.tvf.explode(F.lit(list(boroughs))).toDF(
        "pickup_borough"
    )
    return requested_boroughs.join(borough_metrics, "pickup_borough", "left").fillna(
        {"snow_zone_hours": 0}
    )


def revenue_by_weather(
    trips: DataFrame, weather: DataFrame, conditions: Sequence[str]
) -> DataFrame:
    """Compute average revenue per trip and per day for each weather condition.

    A day counts towards a condition if any station reports it.
    """
    daily_totals = trips.groupBy(F.col("pickup_date").alias("weather_date")).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    daily_conditions = (
        weather.filter(F.col("weather_condition").isin(*conditions))
        .select("weather_date", "weather_condition")
        .distinct()
    )
    return (
        daily_totals.join(daily_conditions, "weather_date")
        .groupBy("weather_condition")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("trips").alias("trip_count"),
            rounded(F.sum("revenue") / F.sum("trips")).alias("avg_trip_amount"),
            rounded_mean("revenue").alias("avg_daily_revenue"),
        )
    )


def get_top_routes(flows: DataFrame, team: str, limit: int) -> DataFrame:
    """Return the origin-destination zone pairs with the most trips around a team's games."""
    routes = (
        flows.filter(F.col("team_name") == team)
        .groupBy(
            "origin_location_id",
            "origin_zone",
            "destination_location_id",
            "destination_zone",
        )
        .agg(
            F.sum("trip_count").alias("total_trips"),
            F.count_distinct("event_id").alias("event_count"),
        )
    )
    return get_top_n(
        routes, limit, "total_trips", "origin_location_id", "destination_location_id"
    )


def venue_surge(trend: DataFrame, team: str, venue: str) -> DataFrame:
    """Compute hourly demand around a team's games at one venue, by catchment type."""
    return (
        trend.filter((F.col("team_name") == team) & (F.col("venue_name") == venue))
        .groupBy("catchment_type", "relative_hour_from_start")
        .agg(
            F.count_distinct("event_id").alias("event_count"),
            rounded_mean("pickup_trip_count").alias("avg_pickup_trips"),
            rounded_mean("baseline_avg_trip_count").alias("avg_baseline_trips"),
            rounded_mean("demand_lift_pct").alias("avg_demand_lift_pct"),
        )
    )


def district_demand(
    demand: DataFrame, zones: DataFrame, district: str, settings: Settings
) -> DataFrame:
    """Return demand in the last complete window for each zone whose name contains ``district``.

    Zones with no requests are included with a count of zero.
    """
    district_zones = zones.filter(
        F.lower("zone_name").contains(district.lower())
    ).select(
        F.col("location_id").alias("pickup_location_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone_name").alias("pickup_zone"),
    )
    latest_demand = demand.filter(
        F.col("window_start_ts")
        == timestamp_ntz_literal(settings.last_complete_window())
    )
    metrics = latest_demand.select(
        "pickup_location_id",
        "live_request_count",
        "baseline_avg_trip_count",
        "demand_ratio",
        "anomaly_band",
    )
    return district_zones.join(metrics, "pickup_location_id", "left").fillna(
        {"live_request_count": 0}
    )
