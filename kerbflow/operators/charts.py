"""Aggregations for the executive and live operations dashboard tiles."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.numbers import rounded, rounded_mean
from kerbflow.operators.profiles import TEAM_KEY
from kerbflow.operators.zones import with_zone


def zone_demand(baseline: DataFrame) -> DataFrame:
    """Compute average and peak (maximum p90) hourly demand per zone name across all time slots."""
    return baseline.groupBy("pickup_borough", "pickup_zone").agg(
        rounded_mean("avg_trip_count").alias("avg_hourly_demand"),
        F.max("p90_trip_count").alias("p90_hourly_demand"),
        rounded_mean("avg_total_amount").alias("avg_total_amount"),
        rounded_mean("avg_trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )


def weekday_demand(borough_days: DataFrame) -> DataFrame:
    """Compute average daily trips and revenue by borough and day of week over the full history."""
    days = F.count("*")
    trips = F.sum("trip_count")
    revenue = F.sum("total_revenue_amount")
    return borough_days.groupBy(
        "pickup_borough",
        F.dayofweek("pickup_date").alias("pickup_day_of_week"),
        F.date_format("pickup_date", "EEEE").alias("day_of_week_name"),
        (F.weekday("pickup_date") + 1).alias("day_of_week_sort"),
    ).agg(
        trips.alias("total_trip_count"),
        days.alias("observed_days"),
        rounded(trips / days).alias("avg_daily_trip_count"),
        rounded(revenue / days).alias("avg_daily_revenue"),
        rounded(revenue / trips).alias("avg_trip_amount"),
    )


def game_curve(trend: DataFrame) -> DataFrame:
    """Compute average demand for each team by hour relative to game start."""
    return trend.groupBy(*TEAM_KEY, "relative_hour_from_start", "event_phase").agg(
        rounded_mean("pickup_trip_count").alias("avg_pickup_trips"),
        rounded_mean("demand_lift_pct").alias("avg_demand_lift_pct"),
    )


def borough_matrix(flows: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """Pivot game trips into a matrix of origin boroughs (rows) by destination boroughs (columns).

    Destinations that are null or not in ``boroughs`` are counted under ``to_other``.
    """
    destination = F.col("destination_borough")

    def sum_trips_where(condition: Column, name: str) -> Column:
        column = "to_" + re.sub(r"\W+", "_", name.lower())
        return F.sum(F.when(condition, F.col("trip_count")).otherwise(0)).alias(column)

    return flows.groupBy("origin_borough").agg(
        *(sum_trips_where(destination == borough, borough) for borough in boroughs),
        sum_trips_where(destination.isNull() | ~destination.isin(*boroughs), "other"),
        F.sum("trip_count").alias("total_trips"),
    )


def live_volume(counts: DataFrame) -> DataFrame:
    """Return a one-row summary of requests, estimated fares and active zones across the windows."""
    return counts.agg(
        F.coalesce(F.sum("request_count"), F.lit(0)).alias("live_request_count"),
        rounded(F.sum("estimated_fare_total")).alias("estimated_fare_total"),
        F.count_distinct("pickup_location_id").alias("active_zone_count"),
        F.max("window_start_ts").alias("latest_window_start_ts"),
    )


def live_progression(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum requests by window and borough, adding per-window and overall totals."""
    window = Window.partitionBy("window_start_ts")
    return (
        with_zone(counts, zones, "pickup")
        .groupBy("window_start_ts", "pickup_borough")
        .agg(F.sum("request_count").alias("live_request_count"))
        .withColumn("window_request_count", F.sum("live_request_count").over(window))
        .withColumn(
            "total_request_count", counts.select(F.sum("request_count")).scalar()
        )
    )


def rank_by_demand_ratio(zone_summary: DataFrame) -> DataFrame:
    """Rank the zones that have a baseline by their displayed demand ratio. Ties share a rank.

    The ranking uses an unpartitioned window, but the input has only one row per city zone.
    """
    return zone_summary.filter(F.col("demand_ratio").isNotNull()).select(
        "pickup_location_id",
        "pickup_borough",
        "pickup_zone",
        "live_request_count",
        "baseline_avg_trip_count",
        "demand_ratio",
        F.rank().over(Window.orderBy(F.desc("demand_ratio"))).alias("ratio_rank"),
    )
