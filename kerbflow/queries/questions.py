"""Queries for recurring analyst questions. Use keyword arguments to select another location or team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.labels import CLEAR, FRIDAY, RAIN
from kerbflow.operators import answers, surges
from kerbflow.operators.zones import search_zones
from kerbflow.plans import tables
from kerbflow.queries.source import Source, open_source

# Name substrings of the districts around the venues, and the boroughs that have a venue.
VENUE_DISTRICTS = (
    "highmarket",
    "lantern",
    "tidewright",
    "copperleaf",
    "marlspike",
    "old rope",
)
VENUE_BOROUGHS = ("Aldermoor", "Brackwell", "Norhollow", "Quillhaven")


def ask_friday_evening_zones(
    spark: SparkSession, source: Source, size: int = 5
) -> DataFrame:
    """Return the zones with the highest mean hourly demand on Friday evenings."""
    baseline = open_source(spark, source).read(tables.gold_demand_baseline)
    return answers.rank_busiest_zones(baseline, FRIDAY, "Evening", size)


def ask_snow_by_borough(
    spark: SparkSession,
    source: Source,
    boroughs: Sequence[str] = ("Aldermoor", "Brackwell"),
) -> DataFrame:
    """Compare snow's impact on demand by borough, defaulting to the core borough and its neighbour."""
    impact = open_source(spark, source).read(tables.gold_weather_impact)
    return answers.compare_snow_demand(impact, boroughs)


def ask_revenue_rain_vs_clear(spark: SparkSession, source: Source) -> DataFrame:
    """Compare revenue per trip and per day between rainy and clear days."""
    lake = open_source(spark, source)
    trips = lake.read(tables.silver_trips, names=False)
    weather = lake.read(tables.silver_weather)
    return answers.revenue_by_weather(trips, weather, [RAIN, CLEAR])


def ask_venue_surge(
    spark: SparkSession,
    source: Source,
    team: str = "Aldermoor Comets",
    venue: str = "Lantern Hall",
) -> DataFrame:
    """Return the demand trend around a team's games at the given venue."""
    trend = open_source(spark, source).read(tables.gold_event_trend, names=False)
    return answers.venue_surge(trend, team, venue)


def ask_top_od_for_team(
    spark: SparkSession, source: Source, team: str = "Aldermoor Comets", size: int = 20
) -> DataFrame:
    """Return the origin-destination pairs with the most trips around a team's games."""
    flows = open_source(spark, source).read(tables.gold_event_od_flows)
    return answers.get_top_routes(flows, team, size)


def ask_live_zone_demand(
    spark: SparkSession, source: Source, district: str = "highmarket"
) -> DataFrame:
    """Return the current demand in a district's zones."""
    lake = open_source(spark, source)
    demand = lake.read(tables.live_demand_vs_baseline)
    zones = lake.read(tables.silver_zones)
    return answers.district_demand(demand, zones, district, lake.settings)


def ask_current_surges(spark: SparkSession, source: Source) -> DataFrame:
    """Return zones currently above baseline demand, with the surge start and nearby game count."""
    lake = open_source(spark, source)
    return surges.find_current_surges(
        lake.read(tables.live_demand_vs_baseline),
        lake.read(tables.silver_sports_events),
        lake.read(tables.silver_venue_catchment, names=False),
        lake.settings,
    )


def zone_name_search(
    spark: SparkSession,
    source: Source,
    fragments: Sequence[str] = VENUE_DISTRICTS,
    boroughs: Sequence[str] = VENUE_BOROUGHS,
) -> DataFrame:
    """Find candidate zones for a venue's catchment by name or borough."""
    return search_zones(
        open_source(spark, source).read(tables.silver_zones), fragments, boroughs
    )
