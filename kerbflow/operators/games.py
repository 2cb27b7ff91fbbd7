"""Game schedule cleaning, conversion to local time and hourly bucketing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.bookkeeping import get_lineage_columns, drop_metadata_columns
from kerbflow.functions.clock import (
    parse_date,
    parse_to_utc,
    seconds_between,
    utc_to_local,
)
from kerbflow.functions.labels import event_phase
from kerbflow.settings import HOUR, Settings

START = "event_start_ts_local"
END = "estimated_event_end_ts_local"

# Game attributes denormalized into every game-related table.
GAME_COLUMNS = (
    "event_id",
    "league",
    "team_name",
    "opponent_name",
    "event_name",
    "venue_name",
    "venue_borough",
    START,
    END,
)


def clean_games(schedule: DataFrame, settings: Settings) -> DataFrame:
    """Filter to included home games with parseable start and end times, and add analysis windows.

    Schedule timestamps have UTC offsets, while trips use local wall-clock time. Converting once
    here lets downstream joins compare the two directly.
    """

    def parse_to_local(column: str) -> Column:
        return utc_to_local(parse_to_utc(F.col(column)), settings.city.time_zone)

    return (
        drop_metadata_columns(schedule, keep=get_lineage_columns(schedule))
        .filter(F.col("is_home_event") & F.col("include_in_taxi_analysis"))
        .withColumns(
            {
                START: parse_to_local(START),
                END: parse_to_local(END),
                "event_start_ts_utc": parse_to_utc(F.col("event_start_ts_utc")),
                "event_date_local": parse_date(F.col("event_date_local")),
            }
        )
        .dropna(subset=[START, END])
        .withColumns(
            {
                "event_start_date_local": F.to_date(START),
                "event_start_hour_local": F.hour(START),
                "estimated_event_end_hour_local": F.hour(END),
                "analysis_window_start_ts": F.col(START) - settings.before_game,
                "analysis_window_end_ts": F.col(END) + settings.after_game,
            }
        )
    )


def build_hourly_buckets(games: DataFrame) -> DataFrame:
    """Split each analysis window into hourly buckets from its start, dropping any partial last hour."""
    window_start = F.col("analysis_window_start_ts")
    bucket_start = F.col("bucket_start_ts")
    last_start = F.col("analysis_window_end_ts") - HOUR
    bucket_starts = F.when(
        window_start <= last_start, F.sequence(window_start, last_start, F.lit(HOUR))
    )
    return (
        games.select(*GAME_COLUMNS, F.explode(bucket_starts).alias("bucket_start_ts"))
        .withColumn("bucket_end_ts", bucket_start + HOUR)
        .withColumns(
            {
                "relative_hour_from_start": F.floor(
                    seconds_between(START, bucket_start) / 3600
                ),
                "event_phase": event_phase("bucket_start_ts", "bucket_end_ts"),
                "bucket_date": F.to_date(bucket_start),
                "bucket_month": F.month(bucket_start),
                "bucket_day_of_week": F.dayofweek(bucket_start),
                "bucket_hour": F.hour(bucket_start),
            }
        )
    )
