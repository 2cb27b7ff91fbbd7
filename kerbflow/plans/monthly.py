"""Incrementally merge new months into hourly zone demand to avoid rereading all trips."""

import logging
from collections.abc import Iterable

from kerbflow.operators.demand import add_totals, aggregate_monthly_batches
from kerbflow.operators.trips import clean_trips
from kerbflow.plans.lakehouse import Lakehouse
from kerbflow.plans.tables import gold_zone_hour_merged
from kerbflow.sources.feeds import Month

log = logging.getLogger(__name__)


def merge_new_deliveries(
    lake: Lakehouse, months: Iterable[Month] | None = None
) -> list[Month]:
    """Merge unprocessed monthly deliveries into the table and return their months.

    ``months`` defaults to all landed deliveries. Only new ones are read. A delivery may contain
    trips from any date, and only the affected calendar months are rewritten. The list of merged
    deliveries is committed atomically with the data, so none is double-counted, even if the run is
    interrupted or a month is redelivered in different files.
    """
    target = lake.storage(gold_zone_hour_merged)
    merged_months = {
        Month(*month) for month in target.manifest().progress.get("deliveries", [])
    }
    new_months = sorted(
        set(lake.inputs.trip_months() if months is None else months) - merged_months
    )
    if new_months or not target.exists():
        totals_df = aggregate_monthly_batches(
            clean_trips(lake.inputs.trips_of(new_months), lake.settings)
        )
        target.merge(
            totals_df,
            add_totals,
            progress={"deliveries": sorted(merged_months.union(new_months))},
        )
    else:
        target.register()
    log.info(
        "Merged %d new deliveries into the %d earlier ones",
        len(new_months),
        len(merged_months),
    )
    return new_months


def backfill_deliveries(lake: Lakehouse) -> None:
    """Merge historical deliveries one year at a time to limit the work lost on interruption."""
    months = lake.inputs.trip_months()
    for year in sorted({month.year for month in months})[:-1]:
        merge_new_deliveries(lake, (month for month in months if month.year <= year))
    merge_new_deliveries(lake, months)
