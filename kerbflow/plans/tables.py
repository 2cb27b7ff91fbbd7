"""Every table of the lakehouse and what it is made of.

A function's name is the table's name and its docstring is the table's comment in the catalog.
Tables are computed on the ids of zones, and get the names of those in a last step.
"""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.bookkeeping import INGEST_BATCH, RESCUED, get_lineage_columns
from kerbflow.operators import (
    demand,
    game_impact,
    games,
    layout,
    notices,
    requests,
    surges,
    trips,
    weather,
    zones,
)
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.plans.lakehouse import Lakehouse, Table, Upkeep
from kerbflow.sources import feeds, request_files, schedule_feeds

log = logging.getLogger(__name__)

TABLES_BY_NAME: dict[str, Table] = {}


class AuditFailed(ValueError):
    """A rebuilt table failed its check, so the earlier version stays in place."""


def list_stored_tables(lake: Lakehouse) -> list[Table]:
    """The tables that have been written to a lakehouse."""
    return [table for table in TABLES_BY_NAME.values() if lake.storage(table).exists()]


def _register_table(table: Table) -> Table:
    TABLES_BY_NAME[table.name] = table
    return table


def _table(
    layer: str, **options: Any
) -> Callable[[Callable[[Lakehouse], DataFrame]], Table]:
    def define(build: Callable[[Lakehouse], DataFrame]) -> Table:
        comment = " ".join(build.__doc__.split())
        return _register_table(Table(build.__name__, layer, comment, build, **options))

    return define


def _clustered_gold_table(
    **options: Any,
) -> Callable[[Callable[[Lakehouse], DataFrame]], Table]:
    def define(build: Callable[[Lakehouse], DataFrame]) -> Table:
        def clustered(lake: Lakehouse) -> DataFrame:
            return layout.cluster_aggregate(build(lake))

        return _table("gold", clustered=clustered, **options)(build)

    return define


def _define_bronze_table(name: str, feed: feeds.Feed, comment: str) -> Table:
    def build(lake: Lakehouse) -> DataFrame:
        return lake.inputs.read(feed)

    return _register_table(
        Table(name, "bronze", comment, build, Upkeep.INGESTED, INGEST_BATCH, feed=feed)
    )


# Bronze: the landed files, unchanged and append-only.

bronze_trips = _define_bronze_table(
    "bronze_trips", feeds.TRIPS, "Metered trips as they landed in the monthly files."
)
bronze_zones = _define_bronze_table(
    "bronze_zones", feeds.ZONES, "The zone lookup as it landed."
)
bronze_weather = _define_bronze_table(
    "bronze_weather",
    feeds.WEATHER,
    "Weather readings as they landed, revisions included.",
)
bronze_sports_events = _define_bronze_table(
    "bronze_sports_events", feeds.SCHEDULE, "The curated game schedule as it landed."
)


# Silver: cleaned, typed and on the city's clock.


def _ids_are_unique(lake: Lakehouse, rows: DataFrame) -> None:
    count, ids = rows.agg(F.count("*"), F.count_distinct("location_id")).first()
    if count != ids:
        raise AuditFailed(
            f"The zone lookup has {count} rows but {ids} different location ids"
        )


def _report_kept_trips(lake: Lakehouse, rows: DataFrame) -> None:
    log.info("Kept %d of %d raw trips", rows.count(), lake.read(bronze_trips).count())


def _accounts_for_every_trip(lake: Lakehouse, rows: DataFrame) -> None:
    raw = lake.read(bronze_trips).count()
    kept = lake.read(silver_trips, names=False).count()
    rejected = rows.count()
    if kept + rejected != raw:
        raise AuditFailed(
            f"{kept} kept and {rejected} rejected trips are not the {raw} raw ones"
        )
    log.info("Quarantined %d of %d raw trips", rejected, raw)


@_table("silver", audit=_ids_are_unique)
def silver_zones(lake: Lakehouse) -> DataFrame:
    """One row per taxi zone, with flags for airports and the core borough."""
    return zones.clean_zones(lake.read(bronze_zones), lake.settings.city)


def _clean_trips(lake: Lakehouse) -> DataFrame:
    return trips.clean_trips(lake.read(bronze_trips), lake.settings)


def _clustered_trips(lake: Lakehouse) -> DataFrame:
    """Only what the meter recorded is shuffled, and ids are added after the sort, which may spill.

    What follows from a trip's readings takes more room than they do.
    """
    raw = lake.read(bronze_trips)
    lookup = broadcast_if_small(lake.read(silver_zones))
    located = zones.with_zone(
        trips.filter_valid_raw_trips(raw, lake.settings), lookup, "pickup", ["borough"]
    )

    def named(rows: DataFrame) -> DataFrame:
        return trips.with_both_zones(trips.standardise_trips(rows), lookup)

    carry = [*trips.METER_COLUMNS, *get_lineage_columns(raw)]
    return trips.with_trip_id(layout.cluster_trips(located, named, carry=carry))


@_table(
    "silver", unnamed=_clean_trips, clustered=_clustered_trips, audit=_report_kept_trips
)
def silver_trips(lake: Lakehouse) -> DataFrame:
    """Trips that pass the quality rules, with their zones. Repeated rows share a trip_id."""
    return trips.enrich_trips(_clean_trips(lake), lake.read(silver_zones))


@_table("quarantine", audit=_accounts_for_every_trip)
def quarantine_trips(lake: Lakehouse) -> DataFrame:
    """Raw trips that break a quality rule, with the names of all the rules that they break."""
    return trips.get_rejected_trips(lake.read(bronze_trips), lake.settings)


@_table("quarantine", upkeep=Upkeep.RECORDED)
def quarantine_schedule_responses(lake: Lakehouse) -> DataFrame:
    """The fetches of a team's schedule whose response could not be read."""
    responses = lake.inputs.read(feeds.SCHEDULE_RESPONSES)
    return schedule_feeds.get_malformed_responses(
        schedule_feeds.parse_responses(responses)
    )


@_table("silver")
def silver_weather(lake: Lakehouse) -> DataFrame:
    """The weather per day and station, in metric and US units, with the day's condition."""
    return weather.aggregate_daily_weather(lake.read(bronze_weather))


@_table("silver")
def silver_sports_events(lake: Lakehouse) -> DataFrame:
    """Home games in town, on the city's wall clock, with the window in which they are studied."""
    return games.clean_games(lake.read(bronze_sports_events), lake.settings)


def _catchment_list(lake: Lakehouse) -> DataFrame:
    return lake.inputs.read(feeds.CATCHMENT)


@_table("silver", unnamed=_catchment_list)
def silver_venue_catchment(lake: Lakehouse) -> DataFrame:
    """The primary and the nearby zones of each venue."""
    return zones.add_catchment_zone_names(
        _catchment_list(lake), lake.read(silver_zones)
    )


# Gold: only the zone-hour rollup and the flows read single trips. The rest starts from that rollup.


def _with_pickup_zone(lake: Lakehouse, rows: DataFrame) -> DataFrame:
    return zones.with_zone(
        rows, lake.read(silver_zones), "pickup", zones.ATTRIBUTE_COLUMNS
    )


def _hourly_totals(lake: Lakehouse) -> DataFrame:
    return demand.zone_hour_demand(lake.read(silver_trips, names=False))


@_clustered_gold_table(unnamed=_hourly_totals)
def gold_zone_hour_rollup(lake: Lakehouse) -> DataFrame:
    """Trips, revenue and mean measures per date, hour and pickup zone."""
    return _with_pickup_zone(lake, _hourly_totals(lake))


@_clustered_gold_table()
def gold_borough_day_rollup(lake: Lakehouse) -> DataFrame:
    """Trips, revenue, miles and minutes per date and pickup borough."""
    return demand.borough_day_demand(lake.read(gold_zone_hour_rollup))


# Steps on the way to the other gold tables and the views, kept so that trips are read only once.
ROLLUPS = (gold_zone_hour_rollup, gold_borough_day_rollup)


def _slot_baselines(lake: Lakehouse) -> DataFrame:
    return demand.demand_baseline(lake.read(gold_zone_hour_rollup, names=False))


@_clustered_gold_table(unnamed=_slot_baselines)
def gold_demand_baseline(lake: Lakehouse) -> DataFrame:
    """Normal demand per zone, month, weekday and hour, over the hours that had trips."""
    return _with_pickup_zone(lake, _slot_baselines(lake))


def _weather_lifts(lake: Lakehouse) -> DataFrame:
    zone_hours = lake.read(gold_zone_hour_rollup, names=False)
    return demand.weather_impact(zone_hours, lake.read(silver_weather))


@_clustered_gold_table(unnamed=_weather_lifts)
def gold_weather_impact(lake: Lakehouse) -> DataFrame:
    """Each zone-hour's demand against its baseline, once per weather station of that day."""
    return zones.with_zone(_weather_lifts(lake), lake.read(silver_zones), "pickup")


def _game_curves(lake: Lakehouse) -> DataFrame:
    return game_impact.demand_trend(
        games.build_hourly_buckets(lake.read(silver_sports_events)),
        lake.read(silver_venue_catchment, names=False),
        lake.read(gold_zone_hour_rollup, names=False),
    )


@_table("gold", unnamed=_game_curves)
def gold_event_trend(lake: Lakehouse) -> DataFrame:
    """Hourly pickups around each game in each catchment zone, against the baseline."""
    return zones.with_zone(
        _game_curves(lake), lake.read(silver_zones), "venue_catchment"
    )


def _game_flows(lake: Lakehouse) -> DataFrame:
    return game_impact.compute_od_flows(
        lake.read(silver_sports_events),
        lake.read(silver_venue_catchment, names=False),
        lake.read(silver_trips, names=False),
    )


@_table("gold", unnamed=_game_flows)
def gold_event_od_flows(lake: Lakehouse) -> DataFrame:
    """Zone-to-zone trips into a venue's catchment before each game and out of it afterwards."""
    return game_impact.add_flow_zone_names(_game_flows(lake), lake.read(silver_zones))


@_table("gold", upkeep=Upkeep.MERGED, partition_by="_month")
def gold_zone_hour_merged(lake: Lakehouse) -> DataFrame:
    """Trips and revenue per date, hour and pickup zone, extended by each monthly delivery."""
    return demand.aggregate_monthly_batches(lake.read(silver_trips, names=False))


# Live: ride requests, in a namespace apart from the historical tables.


@_table("live", upkeep=Upkeep.APPENDED)
def bronze_ride_requests(lake: Lakehouse) -> DataFrame:
    """Every delivery of a ride request, typed. Late, repeated and broken ones are kept."""
    return lake.inputs.ride_requests(lake.streaming)


@_table("live", upkeep=Upkeep.APPENDED)
def bronze_request_files(lake: Lakehouse) -> DataFrame:
    """Every line of the landed request files, with the text of those that are malformed."""
    return request_files.parse_lines(lake.inputs.request_files(lake.streaming))


def read_valid_requests(lake: Lakehouse) -> DataFrame:
    """The rows of `bronze_ride_requests` that are not broken lines."""
    return lake.read(bronze_ride_requests).filter(F.col(RESCUED).isNull())


def _dated_requests(lake: Lakehouse) -> DataFrame:
    return requests.add_date_and_hour(read_valid_requests(lake))


@_table(
    "live", unnamed=_dated_requests, upkeep=Upkeep.APPENDED, partition_by="event_date"
)
def silver_ride_requests(lake: Lakehouse) -> DataFrame:
    """Ride requests with their date, their hour and the names of their zones."""
    return requests.enrich_requests(_dated_requests(lake), lake.read(silver_zones))


@_table(
    "live",
    upkeep=Upkeep.SUMMED,
    add_up=requests.add_up_windows,
    partition_by="_window_date",
)
def live_window_counts(lake: Lakehouse) -> DataFrame:
    """Running requests and fares per window and pickup zone, corrected for late requests."""
    return requests.assign_windows(read_valid_requests(lake), lake.settings)


@_table("live", upkeep=Upkeep.APPENDED)
def live_closed_windows(lake: Lakehouse) -> DataFrame:
    """Requests per window and pickup zone, written once when the window closes."""
    return requests.aggregate_closed_windows(read_valid_requests(lake), lake.settings)


@_table(
    "live",
    upkeep=Upkeep.UPSERTED,
    upsert_key=("request_id",),
    partition_by="_landed_hour",
    upsert_touches="explode(_delivery_hours)",
)
def live_unique_requests(lake: Lakehouse) -> DataFrame:
    """One row per ride request: its first delivery, and how often it was delivered."""
    return requests.deduplicate_requests(read_valid_requests(lake))


def _build_arrivals(lake: Lakehouse) -> DataFrame:
    baseline = lake.read(gold_demand_baseline, names=False)
    return notices.aggregate_arrivals(
        read_valid_requests(lake), baseline, lake.settings
    )


@_table("live", upkeep=Upkeep.RECORDED, partition_by="_window_date")
def live_notice_ledger(lake: Lakehouse) -> DataFrame:
    """The requests per window and pickup zone that the surge notices have taken into account."""
    return notices.ledger_totals(_build_arrivals(lake))


@_table("live", upkeep=Upkeep.RECORDED, partition_by="_raised_date")
def live_surge_notices(lake: Lakehouse) -> DataFrame:
    """Each time that a zone's window rose into a surge band, and when that became known."""
    empty_ledger = live_notice_ledger.build(lake).limit(0)
    return notices.generate_notices(_build_arrivals(lake), empty_ledger, lake.settings)


def counts_in_horizon(lake: Lakehouse) -> DataFrame:
    """The part of `live_window_counts` that the live tables and dashboards show."""
    first_day = (lake.settings.now() - lake.settings.live_horizon).date()
    counts = lake.read_since(live_window_counts, first_day)
    enriched = lake.read(silver_ride_requests, names=False)
    return surges.get_counts_in_horizon(counts, enriched, lake.settings)


@_table("live")
def live_demand_vs_baseline(lake: Lakehouse) -> DataFrame:
    """Recent requests per window and pickup zone against the baseline, with an anomaly band."""
    return surges.compare_demand_to_baseline(
        counts_in_horizon(lake),
        lake.read(gold_demand_baseline, names=False),
        lake.read(silver_zones),
        lake.settings,
    )


@_table("live")
def live_surge_alerts(lake: Lakehouse) -> DataFrame:
    """Recent surges, each explained by the games nearby and the day's weather."""
    return surges.build_surge_alerts(
        lake.read(live_demand_vs_baseline),
        lake.read(silver_sports_events),
        lake.read(silver_venue_catchment, names=False),
        lake.read(silver_weather),
    )
