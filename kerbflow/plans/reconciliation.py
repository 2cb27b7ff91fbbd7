"""Reconcile trip counts across the bronze, silver, quarantine and gold layers."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import year_month
from kerbflow.operators.demand import ZONE_HOUR_KEY
from kerbflow.operators.joins import union_all
from kerbflow.operators.trips import standardise_trips
from kerbflow.operators.zones import with_zone
from kerbflow.plans import tables
from kerbflow.plans.lakehouse import Lakehouse, Table
from kerbflow.session import checkpoint_dataframe

log = logging.getLogger(__name__)


def reconcile_trips(lake: Lakehouse) -> DataFrame:
    """Return trip and file counts across the stored layers, by pickup month and borough.

    Each layer is counted from its own table. The bronze count must equal silver plus quarantine,
    and the gold total must equal silver. Every group with a mismatch is logged as an error.
    """

    def count_by_zone(table: Table) -> DataFrame:
        counts_df = (
            standardise_trips(lake.read(table))
            .groupBy("pickup_date", "pickup_location_id")
            .count()
        )
        return with_zone(counts_df, lake.read(tables.silver_zones), "pickup")

    def count_by_file(table: Table) -> DataFrame:
        group_cols = ("pickup_date", "pickup_borough", "_metadata.file_path")
        return lake.read(table).groupBy(*group_cols).count()

    impact_df = lake.read(tables.gold_weather_impact)
    zone_hours_df = impact_df.select(
        *ZONE_HOUR_KEY, "pickup_borough", "trip_count"
    ).distinct()
    row_count = F.sum("count")
    file_count = F.count_distinct("file_path")
    metrics = {
        "raw_rows": (count_by_zone(tables.bronze_trips), row_count),
        "clean_rows": (count_by_file(tables.silver_trips), row_count),
        "quarantined_rows": (count_by_zone(tables.quarantine_trips), row_count),
        "gold_trip_count": (zone_hours_df, F.sum("trip_count")),
        "clean_file_count": (count_by_file(tables.silver_trips), file_count),
        "gold_file_count": (count_by_file(tables.gold_weather_impact), file_count),
    }
    metrics_df = union_all(
        _aggregate_metric(name, *metric) for name, metric in metrics.items()
    )
    grouped = metrics_df.groupBy("year_month", "pickup_borough")
    report_df = checkpoint_dataframe(
        grouped.pivot("figure", list(metrics)).sum("value").fillna(0)
    )

    has_mismatch = (
        "raw_rows != clean_rows + quarantined_rows OR gold_trip_count != clean_rows"
    )
    for row in report_df.filter(has_mismatch).collect():
        log.error("The layers disagree: %s", row.asDict())
    return report_df


def _aggregate_metric(metric_name: str, df: DataFrame, agg_expr: Column) -> DataFrame:
    grouped = df.groupBy(
        year_month("pickup_date").alias("year_month"), "pickup_borough"
    )
    return grouped.agg(F.lit(metric_name).alias("figure"), agg_expr.alias("value"))
