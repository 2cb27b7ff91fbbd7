"""Zone-hour demand aggregates, demand baselines and weather impact.

Trips are partially aggregated to zone-hours before the first shuffle, so busy zones cause no skew
downstream. The number of zone-hours is bounded by the number of zones and the date range.

A *slot* is a (month, day of week, hour, zone) combination across years. It has at most five
zone-hours a year, so ranking them gives exact percentiles and no slot can be a hot key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.labels import (
    WEATHER_LIFT_BANDS,
    ThresholdBands,
    day_type,
    time_of_day,
)
from kerbflow.functions.numbers import lift_pct, percentile_rank
from kerbflow.operators.trips import NATURAL_KEY, with_derived_columns

ZONE_HOUR_KEY = ("pickup_date", "pickup_hour", "pickup_location_id")
SLOT_KEY = ("pickup_month", "pickup_day_of_week", "pickup_hour", "pickup_location_id")

# Maps each zone-hour mean column to its source trip column.
TRIP_MEANS: Mapping[str, str] = {
    "avg_fare_amount": "fare_amount",
    "avg_total_amount": "total_amount",
    "avg_trip_distance_miles": "trip_distance_miles",
    "avg_trip_duration_minutes": "trip_duration_minutes",
    "avg_speed_mph": "avg_speed_mph",
}


def zone_hour_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and means per date, hour and pickup zone that has trips."""
    totals = trips.groupBy(*ZONE_HOUR_KEY).agg(
        F.count("*").alias("trip_count"),
        *(F.avg(column).alias(name) for name, column in TRIP_MEANS.items()),
        F.sum("total_amount").alias("total_revenue_amount"),
    )
    return _with_calendar_columns(totals)


def zone_hour_demand_with_distinct_count(trips: DataFrame) -> DataFrame:
    """`zone_hour_demand` with a ``distinct_trip_count``, from one scan.

    Finding repeats takes a shuffle of every trip, which is why the rollup goes without. Only a
    trip's identity and fare are shuffled, and the rest is derived from those afterwards.
    """
    row_count = F.col("rows")
    distinct_trips = trips.groupBy(*NATURAL_KEY).agg(
        F.count("*").alias("rows"),
        F.sum("fare_amount").alias("fare_total"),
        F.count("fare_amount").alias("fares"),
    )
    means = {
        name: F.sum(F.col(column) * row_count) / F.sum(row_count)
        for name, column in TRIP_MEANS.items()
    }
    means["avg_fare_amount"] = F.try_divide(F.sum("fare_total"), F.sum("fares"))
    totals = (
        with_derived_columns(distinct_trips)
        .groupBy(*ZONE_HOUR_KEY)
        .agg(
            F.sum(row_count).alias("trip_count"),
            F.count("*").alias("distinct_trip_count"),
            *(mean.alias(name) for name, mean in means.items()),
            F.sum(F.col("total_amount") * row_count).alias("total_revenue_amount"),
        )
    )
    return _with_calendar_columns(totals)


def borough_day_demand(zone_hours: DataFrame) -> DataFrame:
    """Sum trips, revenue, distance and duration per date and pickup borough."""
    trip_count = F.col("trip_count")
    return zone_hours.groupBy("pickup_date", "pickup_borough").agg(
        F.sum(trip_count).alias("trip_count"),
        F.sum("total_revenue_amount").alias("total_revenue_amount"),
        F.sum(F.col("avg_trip_distance_miles") * trip_count).alias(
            "total_distance_miles"
        ),
        F.sum(F.col("avg_trip_duration_minutes") * trip_count).alias(
            "total_duration_minutes"
        ),
    )


def with_slot_cume_dist(zone_hours: DataFrame) -> DataFrame:
    """Add the cumulative distribution of trip counts within each slot, for `slot_quantile`."""
    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("trip_count")
    return zone_hours.withColumn("share_no_busier", F.cume_dist().over(slot_window))


def slot_quantile(quantile: float) -> Column:
    """Return an aggregate for an exact quantile of trip counts. Requires `with_slot_cume_dist`."""
    return F.min(F.when(F.col("share_no_busier") >= quantile, F.col("trip_count")))


def demand_baseline(zone_hours: DataFrame) -> DataFrame:
    """Compute each slot's baseline, weighting hours equally and excluding those without trips."""
    ranked_hours = with_slot_cume_dist(zone_hours)
    slots = ranked_hours.groupBy(*SLOT_KEY).agg(
        F.count("*").alias("observed_days"),
        F.avg("trip_count").alias("avg_trip_count"),
        slot_quantile(0.5).alias("median_trip_count"),
        slot_quantile(0.9).alias("p90_trip_count"),
        F.min("trip_count").alias("min_trip_count"),
        F.max("trip_count").alias("max_trip_count"),
        *(F.avg(name).alias(name) for name in TRIP_MEANS),
        F.avg("total_revenue_amount").alias("avg_total_revenue_amount"),
    )
    return slots.withColumns(
        {
            "day_type": day_type(F.col("pickup_day_of_week")),
            "time_of_day": time_of_day(F.col("pickup_hour")),
        }
    )


def zero_filled_baseline(zone_hours: DataFrame) -> DataFrame:
    """Compute a baseline that counts hours without trips as 0, to avoid overestimating quiet zones.

    Only service days (dates with at least one trip) count. The zeros are never materialized: they
    would sort first within a slot, so they only offset the rank of each percentile.
    """
    # This filter is always true. It makes both branches of the plan require the same counts, so
    # Spark reuses one scan and one shuffle for the two.
    service_days = (
        zone_hours.filter(F.col("trip_count") > 0)
        .groupBy("pickup_month", "pickup_day_of_week")
        .agg(F.count_distinct("pickup_date").alias("service_days"))
    )
    # A slot's few rows are spread across tasks, so map-side aggregation would not reduce the shuffle.
    repartitioned = zone_hours.repartition(*SLOT_KEY)
    slots = repartitioned.groupBy(*SLOT_KEY).agg(
        F.count("*").alias("observed_days"),
        F.sum("trip_count").alias("trips"),
        F.sort_array(F.collect_list("trip_count")).alias("counts"),
    )
    day_count = F.col("service_days")

    def percentile(percent: int) -> Column:
        rank = percentile_rank(day_count, percent) - (
            day_count - F.col("observed_days")
        ).cast("int")
        return F.when(rank > 0, F.get("counts", rank - 1)).otherwise(0)

    return slots.join(service_days, ["pickup_month", "pickup_day_of_week"]).select(
        *SLOT_KEY,
        "service_days",
        "observed_days",
        (F.col("trips") / day_count).alias("avg_trip_count"),
        percentile(50).alias("median_trip_count"),
        percentile(90).alias("p90_trip_count"),
    )


def weather_impact(
    zone_hours: DataFrame,
    weather: DataFrame,
    bands: ThresholdBands = WEATHER_LIFT_BANDS,
) -> DataFrame:
    """Compare each zone-hour with its slot baseline, with one row per station reporting that day.

    The baseline comes from the same rows, so a window over the slot avoids a self-join.
    """
    slot_window = Window.partitionBy(*SLOT_KEY)
    ranked_hours = with_slot_cume_dist(zone_hours)
    with_lift = ranked_hours.withColumns(
        {
            "baseline_avg_trip_count": F.avg("trip_count").over(slot_window),
            "baseline_p90_trip_count": slot_quantile(0.9).over(slot_window),
        }
    ).withColumn("demand_lift_pct", lift_pct("trip_count", "baseline_avg_trip_count"))
    return with_lift.join(
        weather, F.col("pickup_date") == F.col("weather_date"), "left"
    ).select(
        "pickup_date",
        *SLOT_KEY,
        "station_id",
        "weather_condition",
        "precipitation_inches",
        "snowfall_inches",
        "temp_avg_f",
        "trip_count",
        "baseline_avg_trip_count",
        "baseline_p90_trip_count",
        "demand_lift_pct",
        bands.label(F.col("demand_lift_pct")).alias("demand_lift_band"),
        "avg_total_amount",
        "avg_trip_duration_minutes",
        "avg_speed_mph",
    )


def aggregate_monthly_batches(trips: DataFrame) -> DataFrame:
    """Aggregate complete monthly batches into zone-hour totals that `add_totals` can merge."""
    batch_totals = trips.groupBy(*ZONE_HOUR_KEY, "source_year", "source_month").agg(
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_revenue_amount"),
        F.sum("trip_duration_minutes").alias("_total_duration_minutes"),
        F.lit(1).alias("delivery_count"),
    )
    return _merge_partial_totals(batch_totals)


def add_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge the `aggregate_monthly_batches` results of two disjoint sets of batches."""
    return _merge_partial_totals(stored.unionByName(arrived))


def _with_calendar_columns(zone_hours: DataFrame) -> DataFrame:
    return zone_hours.selectExpr(
        "pickup_date",
        "month(pickup_date) AS pickup_month",
        "dayofweek(pickup_date) AS pickup_day_of_week",
        "* EXCEPT (pickup_date)",
    )


def _merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    trip_count = F.sum("trip_count")
    total_minutes = F.sum("_total_duration_minutes")
    return partial_totals.groupBy(*ZONE_HOUR_KEY).agg(
        trip_count.alias("trip_count"),
        F.sum("total_revenue_amount").alias("total_revenue_amount"),
        (total_minutes / trip_count).alias("avg_trip_duration_minutes"),
        F.sum("delivery_count").alias("delivery_count"),
        total_minutes.alias("_total_duration_minutes"),
        F.trunc("pickup_date", "month").alias("_month"),
    )
