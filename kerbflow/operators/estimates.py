"""Sketch-based approximations of aggregates that would otherwise shuffle every trip.

Each task builds sketches of its own rows and only those are shuffled, so groups can be any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import year_month
from kerbflow.operators.trips import NATURAL_KEY
from kerbflow.operators.zones import with_zone

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def trip_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of total amount and duration per pickup zone."""
    measures = {
        "total_amount": "total_amount",
        "duration_minutes": "trip_duration_minutes",
    }
    estimates = trips.groupBy("pickup_location_id").agg(
        F.count("*").alias("trip_count"),
        *(
            F.percentile_approx(column, [0.5, 0.9], PERCENTILE_ACCURACY).alias(name)
            for name, column in measures.items()
        ),
    )
    return estimates.select(
        "pickup_location_id",
        "trip_count",
        *(
            F.col(name)[index].alias(f"{percentile}_{name}")
            for name in measures
            for index, percentile in enumerate(("median", "p90"))
        ),
    )


def count_distinct_trips_and_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips and zone-to-zone routes per month and pickup borough."""

    def approx_distinct(hash_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(hash_column, SKETCH_BITS))

    # Hash in a separate projection to use whole-stage codegen, which sketch aggregates do not support.
    hashed = with_zone(trips, zones, "pickup", ["borough"]).select(
        F.trunc("pickup_date", "month").alias("month"),
        "pickup_borough",
        F.xxhash64(*NATURAL_KEY).alias("trip"),
        F.xxhash64("pickup_location_id", "dropoff_location_id").alias("route"),
    )
    estimates = hashed.groupBy("month", "pickup_borough").agg(
        F.count("*").alias("trip_rows"),
        approx_distinct("trip").alias("approx_distinct_trips"),
        approx_distinct("route").alias("approx_distinct_routes"),
    )
    return estimates.select(year_month("month").alias("year_month"), "*").drop("month")
