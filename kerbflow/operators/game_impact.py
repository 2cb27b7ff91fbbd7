"""Impact of games on demand: hourly trends around a venue, and its inbound and outbound flows.

Trips are joined to the catchment and the games separately, so Spark knows the size of each table
before shuffling any trips. If the two were joined first, Spark would estimate the result as the
product of their sizes and start shuffling all trips by zone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import to_local_epoch_seconds
from kerbflow.functions.labels import GAME_LIFT_BANDS, POST_EVENT, ThresholdBands
from kerbflow.functions.numbers import lift_pct, rounded
from kerbflow.operators.demand import (
    SLOT_KEY,
    TRIP_MEANS,
    ZONE_HOUR_KEY,
    with_slot_cume_dist,
    slot_quantile,
    zero_filled_baseline,
)
from kerbflow.operators.games import END, GAME_COLUMNS, START
from kerbflow.operators.joins import range_join
from kerbflow.operators.trips import NATURAL_KEY, count_distinct_trips
from kerbflow.operators.zones import with_zone

INBOUND = "Pre-event inbound"
OUTBOUND = "Post-event outbound"
CATCHMENT_ZONE = "venue_catchment_location_id"

_MEAN_COLUMNS = (
    "avg_total_amount",
    "avg_trip_duration_minutes",
    "avg_trip_distance_miles",
)
_BUCKET_SLOT_KEY = ("bucket_month", "bucket_day_of_week", "bucket_hour", CATCHMENT_ZONE)


def demand_trend(
    buckets: DataFrame,
    catchment: DataFrame,
    zone_hours: DataFrame,
    bands: ThresholdBands = GAME_LIFT_BANDS,
) -> DataFrame:
    """Compare pickups per game, catchment zone and bucket with the baseline and the game's hourly mean.

    Each bucket uses the aggregate for the clock hour it starts in, which avoids rescanning trips;
    `count_exact_bucket_pickups` measures the resulting error. Hours without trips count as 0.
    """
    hour_metrics = F.col("hours_by_date")[F.col("bucket_date")]
    bucket_demand = (
        buckets.join(_select_catchment_zones(catchment), "venue_name")
        .join(
            _build_catchment_slots(zone_hours, catchment),
            list(_BUCKET_SLOT_KEY),
            "left",
        )
        .withColumn(
            "pickup_trip_count", F.coalesce(hour_metrics["trip_count"], F.lit(0))
        )
    )
    game_zone_window = Window.partitionBy("event_id", CATCHMENT_ZONE)
    with_lift = bucket_demand.withColumns(
        {
            "demand_lift_pct": lift_pct("pickup_trip_count", "baseline_avg_trip_count"),
            "event_day_avg_hourly_trip_count": F.avg("pickup_trip_count").over(
                game_zone_window
            ),
            "event_day_max_hourly_trip_count": F.max("pickup_trip_count").over(
                game_zone_window
            ),
        }
    )
    lift_within_game = lift_pct("pickup_trip_count", "event_day_avg_hourly_trip_count")
    return with_lift.select(
        *buckets.drop("bucket_date").columns,
        CATCHMENT_ZONE,
        "catchment_type",
        "pickup_trip_count",
        *(hour_metrics[name].alias(name) for name in _MEAN_COLUMNS),
        "baseline_avg_trip_count",
        "baseline_p90_trip_count",
        "demand_lift_pct",
        bands.label(F.col("demand_lift_pct")).alias("demand_lift_band"),
        "event_day_avg_hourly_trip_count",
        "event_day_max_hourly_trip_count",
        lift_within_game.alias("event_day_lift_vs_avg_hour_pct"),
    )


def compute_post_game_zone_lift(
    buckets: DataFrame, zone_hours: DataFrame, catchment: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compare observed and expected post-game pickups per venue and zone, citywide.

    Use this to validate the manually defined catchment. A post-game hour shared by two games at a
    venue counts once, and only service days (dates with at least one trip) are included.
    """
    hour_key = ["pickup_date", "pickup_hour"]
    calendar_key = list(SLOT_KEY[:-1])
    post_game_hours = (
        buckets.filter(
            (F.col("event_phase") == POST_EVENT) & F.col("venue_name").isNotNull()
        )
        .select(
            "venue_name",
            "bucket_date",
            "bucket_month",
            "bucket_day_of_week",
            "bucket_hour",
        )
        .toDF("venue_name", "pickup_date", *calendar_key)
        .distinct()
        .join(zone_hours.select("pickup_date").distinct(), "pickup_date", "left_semi")
    )
    group_key = ("venue_name", F.col("pickup_location_id").alias("location_id"))
    pickups = post_game_hours.join(zone_hours, hour_key)
    observed = pickups.groupBy(*group_key).agg(F.sum("trip_count").alias("trip_count"))
    slot_counts = post_game_hours.groupBy("venue_name", *calendar_key).count()
    expected = (
        slot_counts.join(zero_filled_baseline(zone_hours), calendar_key)
        .groupBy(*group_key)
        .agg(
            F.sum(F.col("count") * F.col("avg_trip_count")).alias("expected_trip_count")
        )
    )
    ratio = F.col("trip_count") / F.col("expected_trip_count")
    hour_counts = slot_counts.groupBy("venue_name").agg(
        F.sum("count").alias("post_game_hours")
    )
    venue_zone_key = ["venue_name", "location_id"]
    return (
        observed.join(expected, venue_zone_key)
        .join(hour_counts, "venue_name")
        .join(
            catchment.select(*venue_zone_key, "catchment_type"), venue_zone_key, "left"
        )
        .join(zones, "location_id", "left")
        .select(
            "venue_name",
            "location_id",
            "borough",
            "zone_name",
            "catchment_type",
            "post_game_hours",
            "trip_count",
            "expected_trip_count",
            ratio.alias("demand_ratio"),
            GAME_LIFT_BANDS.label(100 * (ratio - 1)).alias("demand_lift_band"),
        )
    )


def compute_lift_vs_non_game_hours(
    buckets: DataFrame, catchment: DataFrame, zone_hours: DataFrame
) -> DataFrame:
    """Compute lift over the baseline and over non-game hours per venue, catchment type and phase.

    The baseline includes game hours, so it understates the effect of a venue that is used every
    week. Like the baseline, this only counts hours with trips. Slots with no non-game observations
    are excluded.
    """
    game_hours = buckets.join(catchment, "venue_name").withColumnsRenamed(
        dict(
            zip(
                ("bucket_date", "bucket_hour", "location_id"),
                ZONE_HOUR_KEY,
                strict=True,
            )
        )
    )
    game_flags = game_hours.groupBy(*ZONE_HOUR_KEY).agg(F.lit(True).alias("has_game"))
    trip_count = F.col("trip_count")
    slot_window = Window.partitionBy(*SLOT_KEY)
    with_baselines = (
        _filter_to_catchment(zone_hours, catchment)
        .join(game_flags, list(ZONE_HOUR_KEY), "left")
        .withColumn("usual", F.avg(trip_count).over(slot_window))
        .withColumn(
            "game_free",
            F.avg(F.when(F.col("has_game").isNull(), trip_count)).over(slot_window),
        )
        .filter(F.col("game_free").isNotNull())
    )
    group_key = ("venue_name", "catchment_type", "event_phase")
    sums = (F.sum(name).alias(name) for name in ("trip_count", "usual", "game_free"))
    return (
        with_baselines.join(game_hours, list(ZONE_HOUR_KEY))
        .groupBy(*group_key)
        .agg(F.count("*").alias("game_hours"), *sums)
        .select(
            *group_key,
            "game_hours",
            "trip_count",
            rounded(lift_pct("trip_count", "usual")).alias("demand_lift_pct"),
            rounded(lift_pct("trip_count", "game_free")).alias("game_free_lift_pct"),
        )
    )


def count_exact_bucket_pickups(
    buckets: DataFrame, catchment: DataFrame, trips: DataFrame
) -> DataFrame:
    """Count pickups in each bucket's exact time range and in the clock hour it starts in.

    Both ranges fall between the start of that clock hour and the end of the bucket, so one range
    join serves both counts. Buckets shared by several games are computed once.
    """
    zones = _select_catchment_zones(catchment).select("venue_name", CATCHMENT_ZONE)
    start_ts = F.col("bucket_start_ts")
    pickup_ts = F.col("pickup_ts")
    clock_hour = F.timestamp_add(
        "SECOND", -F.pmod(to_local_epoch_seconds(start_ts), F.lit(3600)), start_ts
    )
    intervals = (
        buckets.select("venue_name", "bucket_start_ts", "bucket_end_ts")
        .distinct()
        .withColumn("clock_hour_ts", clock_hour)
    )
    pickups = trips.select(pickup_ts, F.col("pickup_location_id").alias(CATCHMENT_ZONE))
    matched = range_join(
        pickups.join(zones, CATCHMENT_ZONE),
        intervals,
        on=["venue_name"],
        at="pickup_ts",
        between=("clock_hour_ts", "bucket_end_ts"),
    )
    bucket_key = ["venue_name", CATCHMENT_ZONE, "bucket_start_ts"]
    counts = matched.groupBy(bucket_key).agg(
        F.count_if(pickup_ts >= start_ts).alias("exact"),
        F.count_if(F.hour(pickup_ts) == F.hour(start_ts)).alias("clock"),
    )
    exact_count, clock_hour_count = (
        F.coalesce(name, F.lit(0)) for name in ("exact", "clock")
    )
    return (
        buckets.join(zones, "venue_name")
        .join(counts, bucket_key, "left")
        .select(
            "event_id",
            CATCHMENT_ZONE,
            "relative_hour_from_start",
            "bucket_start_ts",
            "event_phase",
            exact_count.alias("exact_trip_count"),
            clock_hour_count.alias("clock_hour_trip_count"),
            (exact_count - clock_hour_count).alias("count_difference"),
        )
    )


def compute_od_flows(
    games: DataFrame, catchment: DataFrame, trips: DataFrame
) -> DataFrame:
    """Compute origin-destination flows into a venue's catchment before each game and out after it.

    Both directions match on pickup time, and a trip counts for every game it matches. Trip counts
    are deduplicated, but the means include duplicate rows. Trips are scanned once and joined only
    on IDs and timestamps; game attributes are joined after aggregation.
    """

    def build_flow_window(name: str, start_column: str, end_column: str) -> Column:
        bounds = F.col(start_column).alias("opens_ts"), F.col(end_column).alias(
            "closes_ts"
        )
        return F.struct(F.lit(name).alias("flow_window"), *bounds)

    flow_windows = F.array(
        build_flow_window(INBOUND, "analysis_window_start_ts", START),
        build_flow_window(OUTBOUND, END, "analysis_window_end_ts"),
    )
    game_windows = games.select(*GAME_COLUMNS, F.inline(flow_windows))
    window_key = ["venue_name", "flow_window", "opens_ts", "closes_ts"]
    trip_endpoints = trips.unpivot(
        [*NATURAL_KEY, "trip_duration_minutes"],
        [
            F.col("dropoff_location_id").alias(INBOUND),
            F.col("pickup_location_id").alias(OUTBOUND),
        ],
        "flow_window",
        CATCHMENT_ZONE,
    )
    matched = range_join(
        trip_endpoints.join(_select_catchment_zones(catchment), CATCHMENT_ZONE),
        game_windows.select(window_key).distinct(),
        on=["venue_name", "flow_window"],
        at="pickup_ts",
        between=("opens_ts", "closes_ts"),
    )
    flows = matched.groupBy(
        *window_key,
        CATCHMENT_ZONE,
        "catchment_type",
        F.col("pickup_location_id").alias("origin_location_id"),
        F.col("dropoff_location_id").alias("destination_location_id"),
    ).agg(
        count_distinct_trips().alias("trip_count"),
        *(F.avg(TRIP_MEANS[name]).alias(name) for name in _MEAN_COLUMNS),
    )
    direction = F.when(F.col("flow_window") == INBOUND, "Inbound to venue")
    return flows.join(game_windows, window_key).select(
        *GAME_COLUMNS,
        "flow_window",
        direction.otherwise("Outbound from venue").alias("flow_direction"),
        *flows.columns[len(window_key) :],
    )


def add_flow_zone_names(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the names of the catchment zone, the origin and the destination."""
    flows = with_zone(flows, zones, "venue_catchment", ["zone"])
    return with_zone(with_zone(flows, zones, "origin"), zones, "destination")


def _select_catchment_zones(catchment: DataFrame) -> DataFrame:
    return catchment.selectExpr(
        "venue_name", f"location_id AS {CATCHMENT_ZONE}", "catchment_type"
    )


def _filter_to_catchment(zone_hours: DataFrame, catchment: DataFrame) -> DataFrame:
    in_catchment = F.col("pickup_location_id") == F.col("location_id")
    return zone_hours.join(catchment, in_catchment, "left_semi")


def _build_catchment_slots(zone_hours: DataFrame, catchment: DataFrame) -> DataFrame:
    """Build each catchment slot's baseline and date-to-metrics map, so one join provides both."""
    map_entry = F.struct("pickup_date", F.struct("trip_count", *_MEAN_COLUMNS))
    return (
        with_slot_cume_dist(_filter_to_catchment(zone_hours, catchment))
        .groupBy(*SLOT_KEY)
        .agg(
            F.avg("trip_count").alias("baseline_avg_trip_count"),
            slot_quantile(0.9).alias("baseline_p90_trip_count"),
            F.map_from_entries(F.collect_list(map_entry)).alias("hours_by_date"),
        )
        .withColumnsRenamed(dict(zip(SLOT_KEY, _BUCKET_SLOT_KEY, strict=True)))
    )
