"""Dashboard views. Each query publishes its view over the stored tables and selects from it.

The views are defined by the SQL files in ``kerbflow/plans/views``.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.serving import publish_view
from kerbflow.queries.source import Source, open_source


def view_executive_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return top-level KPIs across all cleaned trips."""
    return publish_view(open_source(spark, source), "view_executive_kpis")


def view_daily_borough_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips, revenue, distance and duration per day and borough."""
    return publish_view(open_source(spark, source), "view_daily_borough_metrics")


def view_top_demand_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean and 90th-percentile hourly demand per zone and calendar month."""
    return publish_view(open_source(spark, source), "view_top_demand_zones")


def view_dow_borough_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return average daily demand per calendar month, borough and day of week."""
    return publish_view(open_source(spark, source), "view_dow_borough_demand")


def view_dim_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month dimension, limited to months with trips."""
    return publish_view(open_source(spark, source), "view_dim_month")


def view_dim_borough(spark: SparkSession, source: Source) -> DataFrame:
    """Return the borough dimension, limited to boroughs with pickups."""
    return publish_view(open_source(spark, source), "view_dim_borough")


def view_weather_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return demand, lift and speed per weather condition and borough."""
    return publish_view(open_source(spark, source), "view_weather_summary")


def view_weather_sensitive_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each zone's lift per weather condition during its busy hours."""
    return publish_view(open_source(spark, source), "view_weather_sensitive_zones")


def view_weather_lift_borough(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effect of weather on demand per calendar month and borough."""
    return publish_view(open_source(spark, source), "view_weather_lift_borough")


def view_event_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the demand trend for each game and catchment zone."""
    return publish_view(open_source(spark, source), "view_event_trend")


def view_event_od_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return origin-destination flows between zones around each game."""
    return publish_view(open_source(spark, source), "view_event_od_flows")


def view_event_ops_opportunity(spark: SparkSession, source: Source) -> DataFrame:
    """Return post-game demand, revenue and priority per venue and team."""
    return publish_view(open_source(spark, source), "view_event_ops_opportunity")


def view_live_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return live demand per 15-minute window and zone."""
    return publish_view(open_source(spark, source), "view_live_demand")


def view_live_zone_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each zone's live demand aggregated over the live horizon."""
    return publish_view(open_source(spark, source), "view_live_zone_summary")


def view_live_surge_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return surge alerts with their attributed causes and lift."""
    return publish_view(open_source(spark, source), "view_live_surge_alerts")
