"""Compare live demand with the baseline to detect surges and identify their likely causes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.functions.clock import (
    format_interval,
    seconds_between,
    timestamp_ntz_literal,
)
from kerbflow.functions.labels import (
    LIVE_RATIO_BANDS,
    SURGE_BANDS,
    WET_CONDITIONS,
    event_phase,
)
from kerbflow.functions.numbers import lift_pct, rounded
from kerbflow.operators.demand import SLOT_KEY
from kerbflow.operators.games import END, START
from kerbflow.operators.joins import range_join
from kerbflow.operators.requests import aggregate_window_counts
from kerbflow.operators.zones import with_zone
from kerbflow.settings import DAY, HOUR, Settings

# Columns of a related game that are included in an alert.
_RELATED_GAME_COLUMNS = ("event_id", "event_name", "venue_name")


def get_counts_in_horizon(
    counts: DataFrame, requests: DataFrame, settings: Settings
) -> DataFrame:
    """Return window counts for requests since the start of the live horizon.

    Full windows come from the running ``counts``. If the horizon starts mid-window, that partial
    window is recomputed from the enriched ``requests``.
    """
    horizon_start = settings.now() - settings.live_horizon
    full_windows = counts.filter(
        (F.col("_window_date") >= horizon_start.date())
        & (F.col("window_start_ts") >= timestamp_ntz_literal(horizon_start))
    )
    first_window_start = settings.window_start(horizon_start)
    if first_window_start == horizon_start:
        return full_windows
    partial_window_requests = requests.filter(
        (F.col("event_date") == horizon_start.date())
        & (F.col("event_hour") == horizon_start.hour)
        & (F.col("event_ts") >= timestamp_ntz_literal(horizon_start))
        & (
            F.col("event_ts")
            < timestamp_ntz_literal(first_window_start + settings.live_window)
        )
    )
    return full_windows.unionByName(
        aggregate_window_counts(partial_window_requests, settings)
    )


def with_window_baseline(
    counts: DataFrame, baseline: DataFrame, settings: Settings
) -> DataFrame:
    """Add the slot's hourly baseline prorated to the window length, or null if it has none."""
    window_start = F.col("window_start_ts")
    keyed_counts = counts.withColumns(
        {
            "pickup_month": F.month(window_start),
            "pickup_day_of_week": F.dayofweek(window_start),
            "pickup_hour": F.hour(window_start),
        }
    )
    trips_per_window = F.col("avg_trip_count") / (HOUR / settings.live_window)
    window_baseline = baseline.select(
        *SLOT_KEY, trips_per_window.alias("baseline_avg_trip_count")
    )
    return keyed_counts.join(window_baseline, list(SLOT_KEY), "left")


def demand_ratio(request_count: Column) -> Column:
    """Return the ratio of requests to the window's baseline, rounded for display."""
    return rounded(F.try_divide(request_count, "baseline_avg_trip_count"))


def compare_demand_to_baseline(
    counts: DataFrame, baseline: DataFrame, zones: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each window's request count with its prorated hourly baseline.

    The anomaly band is derived from the rounded ratio, so it always matches the displayed value.
    """
    compared = with_window_baseline(counts, baseline, settings).select(
        "window_start_ts",
        "window_end_ts",
        "pickup_location_id",
        F.col("request_count").alias("live_request_count"),
        "baseline_avg_trip_count",
        demand_ratio(F.col("request_count")).alias("demand_ratio"),
        rounded(lift_pct("request_count", "baseline_avg_trip_count"), 1).alias(
            "demand_lift_pct"
        ),
    )
    return with_zone(compared, zones, "pickup").withColumn(
        "anomaly_band", LIVE_RATIO_BANDS.label(F.col("demand_ratio"))
    )


def build_surge_alerts(
    demand: DataFrame, games: DataFrame, catchment: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build one alert, with a reason, per surge, related game and weather station."""
    surges = _filter_surges(demand).drop("demand_lift_pct")
    phase = event_phase("window_start_ts", "window_end_ts")
    same_day = F.to_date("window_start_ts") == F.col("weather_date")
    return (
        _with_related_games(surges, games, catchment)
        .join(weather, same_day, "left")
        .select(
            *surges.columns,
            *(F.col(name).alias(f"related_{name}") for name in _RELATED_GAME_COLUMNS),
            F.when(F.col("event_id").isNotNull(), phase).alias("event_phase"),
            "station_id",
            "weather_condition",
        )
        .withColumn("alert_reason", _alert_reason())
    )


def summarise_surge_history(
    demand: DataFrame, games: DataFrame, catchment: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count surges per date and anomaly band, and how many coincide with games or wet weather."""
    daily_weather = weather.groupBy(F.col("weather_date").alias("alert_date")).agg(
        F.bool_or(F.col("weather_condition").isin(*WET_CONDITIONS)).alias("is_wet")
    )
    is_near_game = F.col("related_event_count") > 0
    is_wet = F.col("is_wet").eqNullSafe(True)
    surges = _filter_surges(demand).drop("pickup_borough", "pickup_zone")
    return (
        _with_game_count(surges, games, catchment)
        .withColumn("alert_date", F.to_date("window_start_ts"))
        .join(daily_weather, "alert_date", "left")
        .groupBy("alert_date", "anomaly_band")
        .agg(
            F.count("*").alias("surge_count"),
            F.sum("live_request_count").alias("request_count"),
            F.count_if(is_near_game).alias("near_event_count"),
            F.count_if(is_wet).alias("wet_count"),
            F.count_if(~is_near_game & ~is_wet).alias("unexplained_count"),
        )
    )


def build_surge_episodes(
    demand: DataFrame, games: DataFrame, catchment: DataFrame, settings: Settings
) -> DataFrame:
    """Sessionise each zone's consecutive surge windows into one row per episode.

    A sustained surge raises an alert in every window, but dispatchers handle it as one incident.
    """
    session_window = F.session_window(
        "window_start_ts", format_interval(settings.live_window)
    )
    total_requests = F.sum("live_request_count")
    peak_ratio = F.max("demand_ratio")
    episodes = (
        _with_game_count(_filter_surges(demand), games, catchment)
        .groupBy(session_window, "pickup_location_id", "pickup_borough", "pickup_zone")
        .agg(
            F.count("*").alias("window_count"),
            total_requests.alias("request_count"),
            rounded(total_requests - F.sum("baseline_avg_trip_count")).alias(
                "extra_requests"
            ),
            peak_ratio.alias("peak_demand_ratio"),
            LIVE_RATIO_BANDS.label(peak_ratio).alias("peak_band"),
            F.count_if(F.col("related_event_count") > 0).alias("windows_near_event"),
        )
    )
    return episodes.selectExpr(
        "session_window.start AS episode_start_ts",
        "session_window.end AS episode_end_ts",
        "* EXCEPT (session_window)",
    )


def find_current_surges(
    demand: DataFrame, games: DataFrame, catchment: DataFrame, settings: Settings
) -> DataFrame:
    """Return zones surging in the last complete window, with surge start and nearby game count.

    Uses gaps and islands: with a zone's surges numbered from 0, newest first, surge n belongs to
    the current episode if and only if it is n windows before the last complete window.
    """
    window_start = F.col("window_start_ts")
    latest_start = timestamp_ntz_literal(settings.last_complete_window())
    zone_window = Window.partitionBy("pickup_location_id")
    window_offset = (
        seconds_between(window_start, latest_start)
        / settings.live_window.total_seconds()
    )
    active_surges = (
        _filter_surges(demand)
        .filter(window_start <= latest_start)
        .withColumn(
            "in_run",
            F.row_number().over(zone_window.orderBy(window_start.desc())) - 1
            == window_offset,
        )
        .withColumn(
            "surge_since_ts",
            F.min(F.when(F.col("in_run"), window_start)).over(zone_window),
        )
        .filter(window_start == latest_start)
        .drop("in_run", "demand_lift_pct")
    )
    return _with_game_count(active_surges, games, catchment).drop(
        "window_start_ts", "window_end_ts"
    )


def _filter_surges(demand: DataFrame) -> DataFrame:
    return drop_metadata_columns(demand).filter(
        F.col("anomaly_band").isin(*SURGE_BANDS)
    )


def _with_related_games(
    windows: DataFrame, games: DataFrame, catchment: DataFrame
) -> DataFrame:
    """Left join each zone's window to nearby games whose analysis window fully contains it."""
    start_col = "analysis_window_start_ts"
    end_col = "analysis_window_end_ts"
    games_by_zone = games.select(
        *_RELATED_GAME_COLUMNS, START, END, start_col, end_col
    ).join(
        catchment.select(
            "venue_name", F.col("location_id").alias("pickup_location_id")
        ),
        "venue_name",
    )
    return range_join(
        windows,
        games_by_zone,
        on=["pickup_location_id"],
        at="window_start_ts",
        between=(start_col, end_col),
        where=F.col("window_end_ts") <= F.col(end_col),
        how="left",
        bucket=DAY,
    )


def _with_game_count(
    windows: DataFrame, games: DataFrame, catchment: DataFrame
) -> DataFrame:
    joined = _with_related_games(windows, games, catchment)
    return joined.groupBy(windows.columns).agg(
        F.count("event_id").alias("related_event_count")
    )


def _alert_reason() -> Column:
    """Build the alert message for operations staff. It is null for an unnamed game on a dry day."""
    condition = F.col("weather_condition")
    is_near_game = F.col("related_event_id").isNotNull()
    is_wet = condition.isin(*WET_CONDITIONS)
    venue_prefix = F.format_string("Surge near %s ", "related_venue_name")
    phase = F.format_string("(%s)", "event_phase")
    details = F.when(
        is_wet, F.format_string("%s + %s weather", phase, condition)
    ).otherwise(F.concat(F.lit("— "), "related_event_name", F.lit(" "), phase))
    return (
        F.when(is_near_game, F.concat(venue_prefix, details))
        .when(is_wet, F.format_string("%s day demand surge", condition))
        .otherwise("Unexplained demand anomaly")
    )
