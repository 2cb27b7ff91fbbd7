"""The daily batch: ingest what has landed, then rebuild the cleaned and the analytical tables."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from kerbflow.operators import profiles
from kerbflow.plans import tables
from kerbflow.plans.lakehouse import Lakehouse, Table
from kerbflow.session import checkpoint_dataframe, run_concurrently

log = logging.getLogger(__name__)

# The steps of each layer. The tables of a step read only those of earlier steps.
LAYERS: dict[str, list[list[Table]]] = {
    "bronze": [
        [
            tables.bronze_trips,
            tables.bronze_zones,
            tables.bronze_weather,
            tables.bronze_sports_events,
        ],
    ],
    "silver": [
        [tables.silver_zones, tables.silver_weather, tables.silver_sports_events],
        [tables.silver_trips, tables.silver_venue_catchment],
    ],
    "quarantine": [[tables.quarantine_trips]],
    "gold": [
        [tables.gold_zone_hour_rollup, tables.gold_event_od_flows],
        [
            tables.gold_demand_baseline,
            tables.gold_weather_impact,
            tables.gold_event_trend,
            tables.gold_borough_day_rollup,
        ],
    ],
}

# Each summary with the tables that it reads. It is reported when the first has been written.
# All are per team, borough or the like, or top lists, so none grows with the number of trips.
SUMMARIES: dict[Callable[..., DataFrame], list[Table]] = {
    profiles.landed_games: [tables.bronze_sports_events],
    profiles.zone_profile: [tables.silver_zones],
    profiles.weather_by_condition: [tables.silver_weather],
    profiles.games_by_team: [tables.silver_sports_events],
    profiles.trip_profile: [tables.silver_trips, tables.silver_zones],
    profiles.trips_by_borough: [tables.silver_trips, tables.silver_zones],
    profiles.top_pickup_zones: [tables.silver_trips, tables.silver_zones],
    profiles.catchment_coverage: [tables.silver_venue_catchment],
    profiles.flows_by_window: [tables.gold_event_od_flows],
    profiles.top_borough_pairs: [tables.gold_event_od_flows],
    profiles.baseline_by_borough: [tables.gold_demand_baseline],
    profiles.baseline_by_daypart: [tables.gold_demand_baseline],
    profiles.busiest_core_slots: [tables.gold_demand_baseline],
    profiles.impact_by_condition: [tables.gold_weather_impact],
    profiles.trend_by_phase: [tables.gold_event_trend],
}


@dataclass(frozen=True)
class TableReport:
    """What was found in a table after it was written."""

    table: Table
    row_count: int
    summaries: dict[str, list[Row]]


def run_daily(
    lake: Lakehouse,
    layers: Collection[str] = tuple(LAYERS),
    full_refresh: Collection[Table] = (),
    summarise: bool = True,
) -> list[TableReport]:
    """Run the given layers in their order, each from the stored tables of the one before.

    The first failure ends the run, before any later step has started. Every write is all or
    nothing, so after a failure or a stop it is enough to run again. The raw tables in
    ``full_refresh`` are made anew from all landed files.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"Unknown layers: {sorted(unknown)}")
    steps = [step for layer in LAYERS if layer in layers for step in LAYERS[layer]]
    return run_steps(lake, steps, full_refresh, summarise)


def run_steps(
    lake: Lakehouse,
    steps: Sequence[Sequence[Table]],
    full_refresh: Collection[Table] = (),
    summarise: bool = True,
) -> list[TableReport]:
    """Ingest or rebuild the tables of one step after the other, those of a step side by side."""

    def update(table: Table) -> TableReport:
        rows = (
            lake.ingest(table, table in full_refresh)
            if table.feed
            else lake.rebuild(table)
        )
        row_count = rows.count()
        log.info("%s holds %d rows", table.name, row_count)
        return TableReport(
            table, row_count, _collect_summaries(lake, table) if summarise else {}
        )

    lake.create_namespaces()
    return [
        report
        for step in steps
        for report in run_concurrently(lake.spark, update, step)
    ]


def _collect_summaries(lake: Lakehouse, table: Table) -> dict[str, list[Row]]:
    rows = lake.read(table)
    if table == tables.silver_trips:
        rows = checkpoint_dataframe(profiles.aggregate_routes(rows))

    def summarise(profile: Callable[..., DataFrame]) -> tuple[str, list[Row]]:
        lines = profile(rows, *map(lake.read, SUMMARIES[profile][1:])).collect()
        text = "".join(f"\n  {line.asDict()}" for line in lines)
        log.info("%s, %s:%s", table.name, profile.__name__, text)
        return profile.__name__, lines

    due = [profile for profile, inputs in SUMMARIES.items() if inputs[0] == table]
    return dict(run_concurrently(lake.spark, summarise, due))
