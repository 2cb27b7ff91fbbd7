"""Enrichment, windowed aggregation and deduplication of ride requests, for streaming or batch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import (
    as_utc_instant,
    format_interval,
    seconds_between,
    to_utc_ntz,
    to_local_epoch_seconds,
)
from kerbflow.functions.numbers import rounded_mean
from kerbflow.operators.zones import with_zone
from kerbflow.settings import HOUR, Settings

# Sort order that determines a request's first delivery (ascending, nulls last).
DELIVERY_ORDER = (
    "landed_at",
    "event_ts",
    "pickup_location_id",
    "dropoff_location_id",
    "estimated_fare_amount",
)

# The watermark starts at the Unix epoch and treats earlier events as late, so shift by whole days.
_EPOCH_OFFSET = timedelta(days=720_000)


def add_date_and_hour(requests: DataFrame) -> DataFrame:
    """Select the business columns of each request and add its event date and hour."""
    return requests.select(
        "request_id",
        "event_ts",
        F.to_date("event_ts").alias("event_date"),
        F.hour("event_ts").alias("event_hour"),
        "pickup_location_id",
        "dropoff_location_id",
        "passenger_count",
        "requested_vehicle_type",
        "estimated_distance_miles",
        "estimated_fare_amount",
        "request_status",
        "schema_version",
    )


def enrich_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and drop-off zone and borough names, keeping requests with unmatched zones."""
    return with_zone(with_zone(requests, zones, "pickup"), zones, "dropoff")


def aggregate_window_counts(requests: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate request counts and estimated fares per window and pickup zone."""
    return add_up_windows(assign_windows(requests, settings))


def assign_windows(requests: DataFrame, settings: Settings) -> DataFrame:
    """Map each request to its window, pickup zone, count and fare. Drop null event times."""
    window = F.window("event_ts", format_interval(settings.live_window))
    return requests.withColumn("window", window).select(
        F.col("window.start").alias("window_start_ts"),
        F.col("window.end").alias("window_end_ts"),
        "pickup_location_id",
        F.lit(1).alias("request_count"),
        F.col("estimated_fare_amount").alias("estimated_fare_total"),
    )


def add_up_windows(parts: DataFrame) -> DataFrame:
    """Sum rows from `assign_windows` or earlier aggregates per window and pickup zone."""
    totals = parts.groupBy(
        "window_start_ts", "window_end_ts", "pickup_location_id"
    ).agg(
        *(F.sum(name).alias(name) for name in ("request_count", "estimated_fare_total"))
    )
    return totals.withColumn("_window_date", F.to_date("window_start_ts"))


def aggregate_closed_windows(requests: DataFrame, settings: Settings) -> DataFrame:
    """Count requests per window and pickup zone for an append-mode stream.

    A window is emitted and its state evicted once the watermark (the latest event time minus the
    allowed lateness) reaches its end. Requests that arrive after that are dropped.
    """
    shifted_ts = as_utc_instant(F.col("event_ts") + _EPOCH_OFFSET)
    counts = (
        requests.filter(F.col("event_ts").isNotNull())
        .select(shifted_ts.alias("instant"), "pickup_location_id")
        .withWatermark("instant", format_interval(settings.allowed_lateness))
        .groupBy(
            F.window("instant", format_interval(settings.live_window)),
            "pickup_location_id",
        )
        .count()
    )
    return counts.select(
        (to_utc_ntz(F.col("window.start")) - _EPOCH_OFFSET).alias("window_start_ts"),
        (to_utc_ntz(F.col("window.end")) - _EPOCH_OFFSET).alias("window_end_ts"),
        "pickup_location_id",
        F.col("count").alias("request_count"),
    )


def summarise_arrival_delays(requests: DataFrame, settings: Settings) -> DataFrame:
    """Summarise ingestion delay per landing date against the configured thresholds.

    A request delayed beyond the allowed lateness may arrive after its window has closed. One
    delayed beyond the live horizon never appears on a live dashboard.
    """
    delay = F.col("delay")

    def count_delays_over(threshold: timedelta) -> Column:
        return F.count_if(delay > threshold.total_seconds())

    return (
        requests.withColumn("delay", seconds_between("event_ts", "_landed_at"))
        .groupBy(F.to_date("_landed_at").alias("landed_date"))
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_if(delay.isNull()).alias("untimed_count"),
            F.count_if(delay < 0).alias("early_count"),
            count_delays_over(settings.allowed_lateness).alias("late_count"),
            count_delays_over(settings.live_horizon).alias("beyond_horizon_count"),
            rounded_mean("delay").alias("avg_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by request ID, keeping the first delivery and the delivery count.

    Min and count are order-independent and partially aggregated before the shuffle, however
    skewed the IDs are. ``_delivery_hours`` lists the hours in which an ID landed, which are the
    only partitions that can hold an existing row for it. New IDs all land in the current hour,
    so a batch rewrites little more than that partition.
    """
    sort_fields = (
        field
        for name in DELIVERY_ORDER
        for field in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    )

    def to_epoch_hour(ts_col: str) -> Column:
        return F.floor(to_local_epoch_seconds(ts_col) / HOUR.total_seconds())

    per_request = (
        requests.filter(F.col("request_id").isNotNull())
        .withColumnRenamed("_landed_at", "landed_at")
        .groupBy("request_id")
        .agg(
            F.min(F.struct(*sort_fields)).alias("first"),
            F.count("*").alias("delivery_count"),
            F.collect_set(to_epoch_hour("landed_at")).alias("_delivery_hours"),
        )
    )
    return per_request.select(
        "request_id",
        *(f"first.{name}" for name in DELIVERY_ORDER),
        "delivery_count",
        "_delivery_hours",
        to_epoch_hour("first.landed_at").alias("_landed_hour"),
    )
