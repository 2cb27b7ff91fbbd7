"""Parse responses from the two schedule feeds into one curated schedule of home games.

The feeds use different nested schemas. A per-feed adapter normalises each response to a common
array of game structs, so all downstream logic is shared.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions import clock
from kerbflow.functions.evaluation import with_pushdown_barrier
from kerbflow.functions.json_text import parse_field
from kerbflow.operators.games import END, START
from kerbflow.session import checkpoint_dataframe
from kerbflow.settings import HOUR, Settings

ARENA, BALLPARK = "arena", "ballpark"

_RESPONSE_COLUMNS = (
    "fetch_id",
    "feed",
    "league",
    "season",
    "team_ref",
    "team_name",
    "home_venue",
)
_VENUE_COLUMNS = (
    "venue_borough",
    "venue_taxi_zone_hint",
    "venue_latitude",
    "venue_longitude",
)

_ARENA_EVENTS_SCHEMA = """array<struct<id: string, date: string, competitions: array<struct<
    date: string,
    venue: struct<fullName: string>,
    competitors: array<struct<homeAway: string, team: struct<displayName: string>>>>>>>"""

_BALLPARK_DATES_SCHEMA = """array<struct<games: array<struct<
    gamePk: string,
    gameDate: string,
    venue: struct<name: string>,
    teams: struct<home: struct<team: struct<id: string>>,
                  away: struct<team: struct<name: string>>>>>>>"""


def _build_game_struct(
    game_id: Column, start: Column, is_home: Column, opponent: Column, venue: Column
) -> Column:
    return F.struct(
        F.nullif(game_id, F.lit("")).alias("id"),
        start.alias("start"),
        is_home.alias("is_home"),
        opponent.alias("opponent"),
        F.nullif(venue, F.lit("")).alias("venue"),
    )


def _parse_arena_games(body: Column) -> Column:
    def to_game_struct(event: Column) -> Column:
        competition = F.get(event["competitions"], 0)

        def get_team_name(side: str) -> Column:
            teams = F.filter(
                competition["competitors"], lambda team: team["homeAway"] == side
            )
            return F.try_element_at(teams, F.lit(-1))["team"]["displayName"]

        return _build_game_struct(
            game_id=event["id"],
            start=F.coalesce(F.nullif(event["date"], F.lit("")), competition["date"]),
            is_home=get_team_name("home") == F.col("team_name"),
            opponent=get_team_name("away"),
            venue=competition["venue"]["fullName"],
        )

    return F.transform(
        parse_field(body, "events", _ARENA_EVENTS_SCHEMA), to_game_struct
    )


def _parse_ballpark_games(body: Column) -> Column:
    def to_game_struct(game: Column) -> Column:
        return _build_game_struct(
            game_id=game["gamePk"],
            start=game["gameDate"],
            is_home=game["teams"]["home"]["team"]["id"] == F.col("team_ref"),
            opponent=game["teams"]["away"]["team"]["name"],
            venue=game["venue"]["name"],
        )

    games_per_date = parse_field(body, "dates", _BALLPARK_DATES_SCHEMA)["games"]
    return F.transform(F.flatten(F.array_compact(games_per_date)), to_game_struct)


@dataclass(frozen=True)
class _Adapter:
    """A feed's response parser and typical game duration in hours."""

    games: Callable[[Column], Column]
    game_hours: float


_ADAPTERS = {
    ARENA: _Adapter(_parse_arena_games, 2.5),
    BALLPARK: _Adapter(_parse_ballpark_games, 3.0),
}


def _dispatch_by_feed(get_value: Callable[[_Adapter], Column | float]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("feed") == feed, get_value(adapter))
            for feed, adapter in _ADAPTERS.items()
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a ``games`` array, which is null for malformed responses.

    Malformed responses do not fail the job. The result is checkpointed so bodies are parsed once.
    """
    games = _dispatch_by_feed(lambda adapter: adapter.games(F.col("body")))
    return checkpoint_dataframe(
        responses.select(*_RESPONSE_COLUMNS, games.alias("games"))
    )


def get_malformed_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the fetch, feed, team and season of responses `parse_responses` could not parse."""
    return parsed_df.filter(F.col("games").isNull()).select(*_RESPONSE_COLUMNS)


def extract_home_games(parsed_df: DataFrame, settings: Settings) -> DataFrame:
    """Extract all home game listings for the requested team through the end of the current year.

    Sponsored or upper-case home venue names are normalised to the canonical name. Games without
    an ID get a surrogate key hashed from their teams and start time, which is stable across fetches.
    """
    start_utc = F.col("event_start_ts_utc")
    start_local = F.col(START)
    # One feed omits seconds from its timestamps.
    start_with_seconds = F.regexp_replace(
        "game.start", r"(T\d\d:\d\d)(?=[Z+-])", "$1:00"
    )
    home_games = (
        parsed_df.select(
            *_RESPONSE_COLUMNS, F.posexplode("games").alias("position", "game")
        )
        .filter("game.is_home")
        .withColumn(
            "event_start_ts_utc",
            with_pushdown_barrier(clock.parse_to_utc(start_with_seconds)),
        )
        .withColumn(START, clock.utc_to_local(start_utc, settings.city.time_zone))
        .filter(F.to_date(start_local) >= settings.history_start)
        .filter(F.year(start_local) <= settings.now().year)
    )
    start_str = clock.format_with_offset(start_local, start_utc, separator=" ")
    surrogate_id = F.sha2(
        F.concat_ws("||", "league", "team_name", "game.opponent", start_str), 256
    )
    is_other_venue = ~F.lower("game.venue").contains(F.lower("home_venue"))
    return home_games.select(
        "fetch_id",
        (F.col("position") + 1).alias("game_no"),
        F.concat_ws("_", F.lower("league"), F.coalesce("game.id", surrogate_id)).alias(
            "event_id"
        ),
        "league",
        "season",
        "team_name",
        F.col("game.opponent").alias("opponent_name"),
        F.when(is_other_venue, F.col("game.venue"))
        .otherwise(F.col("home_venue"))
        .alias("venue_name"),
        start_utc,
        start_local,
        "feed",
        "home_venue",
    )


def curate_schedule(
    games: DataFrame, venues: DataFrame, settings: Settings
) -> DataFrame:
    """Deduplicate to the latest record per game and add venue details and an estimated end time.

    Venues missing from the lookup table fall back to the details of the team's home venue.
    """
    latest_record = F.max_by(F.struct(*games.columns), F.struct("fetch_id", "game_no"))
    schedule = (
        games.groupBy("event_id").agg(latest_record.alias("game")).select("game.*")
    )
    venue_details = F.struct(*_VENUE_COLUMNS, "include_in_taxi_analysis")
    for join_key in ("venue_name", "home_venue"):
        lookup = venues.select(
            F.col("venue_name").alias(join_key), venue_details.alias(f"by_{join_key}")
        )
        schedule = schedule.join(lookup, join_key, "left")
    venue = F.coalesce("by_venue_name", "by_home_venue")
    duration_hours = _dispatch_by_feed(lambda adapter: adapter.game_hours)
    return schedule.select(
        "event_id",
        F.col("feed").alias("event_source"),
        "league",
        "season",
        "team_name",
        "opponent_name",
        F.lit(True).alias("is_home_event"),
        F.concat("team_name", F.lit(" vs "), "opponent_name").alias("event_name"),
        F.lit("Sports").alias("event_type"),
        "venue_name",
        *(venue[name].alias(name) for name in _VENUE_COLUMNS),
        "event_start_ts_utc",
        START,
        F.to_date(START).alias("event_date_local"),
        F.hour(START).alias("event_hour_local"),
        (F.col(START) + F.lit(HOUR) * duration_hours).alias(END),
        duration_hours.alias("event_duration_hours"),
        F.lit(settings.before_game // HOUR).alias("analysis_before_hours"),
        F.lit(settings.after_game // HOUR).alias("analysis_after_hours"),
        F.ifnull(venue["include_in_taxi_analysis"], F.lit(True)).alias(
            "include_in_taxi_analysis"
        ),
    )


def format_schedule_times(schedule: DataFrame, time_zone: str) -> DataFrame:
    """Format the schedule's timestamps as strings with UTC offsets for publishing."""
    start_utc = F.col("event_start_ts_utc")
    start_local = F.col(START)
    end_local = F.col(END)
    return schedule.withColumns(
        {
            "event_start_ts_utc": clock.format_with_offset(start_utc, start_utc),
            START: clock.format_with_offset(start_local, start_utc),
            END: clock.format_with_offset(
                end_local, clock.local_to_utc(end_local, time_zone)
            ),
            "event_date_local": F.col("event_date_local").cast("string"),
        }
    )


def parse_schedule_times(schedule: DataFrame) -> DataFrame:
    """Reverse `format_schedule_times`, dropping UTC offsets without converting the times."""
    timestamp_cols = {
        name: clock.parse_local_time(F.regexp_replace(name, r"[+-]\d\d:\d\d$", ""))
        for name in ("event_start_ts_utc", START, END)
    }
    event_date = clock.parse_date(F.col("event_date_local"))
    return schedule.withColumns({**timestamp_cols, "event_date_local": event_date})
