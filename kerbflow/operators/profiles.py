"""Profiling summaries for sanity-checking newly built tables.

Top-N queries break ties on key columns, so their results are deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import parse_date
from kerbflow.functions.numbers import rounded, rounded_mean
from kerbflow.operators.games import START
from kerbflow.operators.trips import find_duplicate_trips, trip_id
from kerbflow.operators.zones import with_zone
from kerbflow.settings import Settings

TEAM_KEY = ("league", "team_name", "venue_name")

_BITS_PER_WORD = 63
_TRIP_ENDPOINTS = ("pickup", "dropoff")
_TIME_BOUNDS = [
    (bound, f"{endpoint}_ts")
    for endpoint in _TRIP_ENDPOINTS
    for bound in ("min", "max")
]


def get_top_n(df: DataFrame, size: int, order_by: str, *tie_breakers: str) -> DataFrame:
    """Return the top ``size`` rows by ``order_by``, with ``tie_breakers`` ascending, nulls last."""
    return df.orderBy(
        F.desc(order_by), *(F.asc_nulls_last(name) for name in tie_breakers)
    ).limit(size)


def zone_profile(zones: DataFrame) -> DataFrame:
    """Count zones per borough and service zone, with overall row and distinct ID counts."""
    return (
        zones.groupBy("borough", "service_zone")
        .agg(F.count("*").alias("zone_count"))
        .withColumn("total_rows", zones.select(F.count("*")).scalar())
        .withColumn(
            "distinct_location_ids",
            zones.select(F.count_distinct("location_id")).scalar(),
        )
    )


def catchment_coverage(catchment: DataFrame) -> DataFrame:
    """Count each venue's mapped zones and those with no name in the zone lookup."""
    return catchment.groupBy("venue_name").agg(
        F.count("*").alias("mapped_zone_count"),
        _count_nulls("zone_name").alias("missing_zone_rows"),
    )


def aggregate_routes(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and min/max timestamps per zone pair, as input to trip summaries."""
    return trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("trips"),
        *(
            F.expr(f"{bound}({ts_col}) AS {bound}_{ts_col}")
            for bound, ts_col in _TIME_BOUNDS
        ),
    )


def trip_profile(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarise `aggregate_routes` in one row: trip count, time bounds and null borough counts."""
    for endpoint in _TRIP_ENDPOINTS:
        routes = with_zone(routes, zones, endpoint, ["borough"])
    return routes.selectExpr(
        "coalesce(sum(trips), 0) AS total_rows",
        *(
            f"{bound}({bound}_{ts_col}) AS {bound}_{ts_col}"
            for bound, ts_col in _TIME_BOUNDS
        ),
        *(
            f"coalesce(sum(if({endpoint}_borough IS NULL, trips, 0)), 0) AS missing_{endpoint}_zone_rows"
            for endpoint in _TRIP_ENDPOINTS
        ),
    )


def trips_by_borough(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per pickup borough from the output of `aggregate_routes`."""
    return _count_pickups_by(routes, zones, "pickup_borough")


def top_pickup_zones(routes: DataFrame, zones: DataFrame, size: int = 20) -> DataFrame:
    """Return the top pickup zones in `aggregate_routes`, grouped by name and borough, not ID."""
    group_cols = ("pickup_zone", "pickup_borough")
    return get_top_n(
        _count_pickups_by(routes, zones, *group_cols), size, "trip_count", *group_cols
    )


def profile_out_of_range_dates(
    raw: DataFrame, trips: DataFrame, settings: Settings
) -> DataFrame:
    """Count raw and clean rows for each raw pickup date outside the configured history range."""

    def count_out_of_range(
        df: DataFrame, date_col: Column, count_name: str
    ) -> DataFrame:
        out_of_range = df.filter(
            (date_col < settings.history_start) | (date_col >= settings.history_end())
        )
        return out_of_range.groupBy(date_col.alias("pickup_date")).agg(
            F.count("*").alias(count_name)
        )

    raw_counts = count_out_of_range(raw, F.to_date("tpep_pickup_datetime"), "raw_rows")
    clean_counts = count_out_of_range(trips, F.col("pickup_date"), "clean_rows")
    return raw_counts.join(clean_counts, "pickup_date", "left").fillna(
        {"clean_rows": 0}
    )


def profile_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Report duplicate trips and the excess revenue from their extra rows.

    Distinct source months are counted with a bitmap, one bit per month. A regular distinct
    count would shuffle every trip a second time.
    """
    month_key = F.shiftleft(F.col("source_year").cast("long"), 32) + F.col(
        "source_month"
    )
    month_keys = [key for (key,) in trips.select(month_key).distinct().collect()]
    month_count = F.lit(0).cast("long")
    for offset in range(0, len(month_keys), _BITS_PER_WORD):
        position = F.array_position(
            F.lit(month_keys[offset : offset + _BITS_PER_WORD]), month_key
        )
        bit = F.call_function(
            "shiftleft", (position > 0).cast("long"), position.cast("int")
        )
        month_count += F.bit_count(F.bit_or(bit))
    return find_duplicate_trips(trips, month_count.alias("source_month_count")).select(
        trip_id().alias("trip_id"),
        "pickup_ts",
        "pickup_location_id",
        "row_count",
        "source_month_count",
        (F.col("total_amount") * (F.col("row_count") - 1)).alias("excess_revenue"),
    )


def weather_by_condition(weather: DataFrame) -> DataFrame:
    """Return the station-day count and average measurements per weather condition."""
    return weather.groupBy("weather_condition").agg(
        F.count("*").alias("day_count"),
        rounded_mean("precipitation_inches", 3).alias("avg_precipitation_inches"),
        rounded_mean("snowfall_inches", 3).alias("avg_snowfall_inches"),
        rounded_mean("temp_avg_f", 1).alias("avg_temp_f"),
    )


def landed_games(schedule: DataFrame) -> DataFrame:
    """Count all raw schedule rows per year, team and venue, with each league's yearly total."""
    year = F.year(parse_date(F.col("event_date_local"))).alias("event_year")
    league_year_window = Window.partitionBy("event_year", "league")
    return (
        schedule.groupBy(year, *TEAM_KEY)
        .agg(F.count("*").alias("event_count"))
        .withColumn("league_year_count", F.sum("event_count").over(league_year_window))
    )


def games_by_team(games: DataFrame) -> DataFrame:
    """Count games per team and venue, with the earliest and latest start times."""
    return games.groupBy(*TEAM_KEY).agg(
        F.count("*").alias("event_count"),
        F.min(START).alias("first_event"),
        F.max(START).alias("last_event"),
    )


def baseline_by_borough(baseline: DataFrame) -> DataFrame:
    """Summarise baseline row counts and hourly demand per borough."""
    return baseline.groupBy("pickup_borough").agg(
        F.count("*").alias("baseline_rows"),
        rounded_mean("avg_trip_count").alias("avg_hourly_trip_count"),
        F.max("p90_trip_count").alias("max_p90_trip_count"),
    )


def baseline_by_daypart(baseline: DataFrame) -> DataFrame:
    """Average the baseline trip count by time of day and day type (weekday or weekend)."""
    return baseline.groupBy("time_of_day", "day_type").agg(
        rounded_mean("avg_trip_count").alias("avg_trip_count")
    )


def busiest_core_slots(baseline: DataFrame, size: int = 20) -> DataFrame:
    """Return the core borough's baseline slots with the highest mean demand."""
    time_cols = ("pickup_month", "pickup_day_of_week", "pickup_hour")
    core_slots = baseline.filter(F.col("pickup_is_core"))
    return get_top_n(
        core_slots, size, "avg_trip_count", "pickup_location_id", *time_cols
    ).select(
        "pickup_location_id",
        "pickup_borough",
        "pickup_zone",
        *time_cols,
        "observed_days",
        _round_for_display("avg_trip_count"),
        "median_trip_count",
        "p90_trip_count",
        _round_for_display("avg_total_amount"),
    )


def impact_by_condition(impact: DataFrame) -> DataFrame:
    """Summarise citywide demand, lift and speed per weather condition."""
    return impact.groupBy("weather_condition").agg(
        F.count("*").alias("zone_hour_rows"),
        rounded_mean("trip_count").alias("avg_observed_trip_count"),
        rounded_mean("baseline_avg_trip_count").alias("avg_baseline_trip_count"),
        rounded_mean("demand_lift_pct").alias("avg_demand_lift_pct"),
        rounded_mean("avg_trip_duration_minutes").alias("avg_trip_duration_minutes"),
        rounded_mean("avg_speed_mph").alias("avg_speed_mph"),
    )


def trend_by_phase(trend: DataFrame) -> DataFrame:
    """Summarise demand and lift per venue before, during and after games."""
    return trend.groupBy("venue_name", "event_phase").agg(
        F.count("*").alias("trend_rows"),
        rounded_mean("pickup_trip_count").alias("avg_pickup_trips"),
        rounded_mean("baseline_avg_trip_count").alias("avg_baseline_trips"),
        rounded_mean("demand_lift_pct").alias("avg_demand_lift_pct"),
        rounded_mean("event_day_lift_vs_avg_hour_pct").alias("avg_event_day_lift_pct"),
    )


def flows_by_window(flows: DataFrame) -> DataFrame:
    """Count trips and origin-destination rows per venue and flow window (inbound or outbound)."""
    return flows.groupBy("venue_name", "flow_window").agg(
        F.sum("trip_count").alias("total_trips"), F.count("*").alias("od_pairs")
    )


def top_borough_pairs(flows: DataFrame, size: int = 50) -> DataFrame:
    """Return the largest borough-to-borough flows by venue and direction, across all games."""
    group_cols = ("venue_name", "flow_window", "origin_borough", "destination_borough")
    totals = flows.groupBy(*group_cols).agg(F.sum("trip_count").alias("total_trips"))
    return get_top_n(totals, size, "total_trips", *group_cols)


def get_top_flows(flows: DataFrame, size: int = 50) -> DataFrame:
    """Return the largest single-game zone-to-zone flows."""
    key_cols = (
        "event_id",
        "flow_window",
        "origin_location_id",
        "destination_location_id",
    )
    return get_top_n(flows, size, "trip_count", *key_cols).select(
        "event_id",
        "event_name",
        "venue_name",
        "flow_window",
        "origin_location_id",
        "origin_zone",
        "destination_location_id",
        "destination_zone",
        "trip_count",
        _round_for_display("avg_total_amount"),
        _round_for_display("avg_trip_duration_minutes"),
    )


def _count_pickups_by(
    routes: DataFrame, zones: DataFrame, *group_cols: str
) -> DataFrame:
    enriched = with_zone(routes, zones, "pickup")
    return enriched.groupBy(*group_cols).agg(F.sum("trips").alias("trip_count"))


def _count_nulls(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _round_for_display(column: str) -> Column:
    return rounded(F.col(column)).alias(column)
