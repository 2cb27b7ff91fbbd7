"""Feed health and change reports built from the stored schedule fetches.

Both reports take the parsed responses (``games`` is null for a failed fetch) and the home games
listed in those responses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.games import START

_TEAM_KEY = ("feed", "league", "team_ref", "team_name")
_COUNT_COLUMNS = ("home_game_count", "published_game_count")


def build_fetch_report(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Count fetches, failures, listed home games and published games per team and season."""
    latest_listings = games.groupBy("event_id").agg(F.max("fetch_id").alias("fetch_id"))
    fetches = responses.select(
        *_TEAM_KEY, "season", "fetch_id", F.isnull("games").alias("failed")
    )
    for name, listings in zip(_COUNT_COLUMNS, (games, latest_listings), strict=True):
        counts = listings.groupBy("fetch_id").agg(F.count("*").alias(name))
        fetches = fetches.join(counts, "fetch_id", "left").fillna({name: 0})
    season_totals = fetches.groupBy(*_TEAM_KEY, "season").agg(
        F.count("*").alias("fetch_count"),
        F.count_if("failed").alias("failed_fetch_count"),
        F.max_by("failed", "fetch_id").alias("last_fetch_failed"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    team_window = Window.partitionBy(*_TEAM_KEY)
    return season_totals.withColumns(
        {f"team_{name}": F.sum(name).over(team_window) for name in _COUNT_COLUMNS}
    )


def build_change_log(responses: DataFrame, games: DataFrame) -> DataFrame:
    """List games added, dropped, rescheduled or relocated between fetches of a team's season.

    Failed responses are skipped, so they never mark a game as dropped. If a response lists a
    game more than once, the last listing is used.
    """
    fetch_window = Window.partitionBy("feed", "league", "team_ref", "season").orderBy(
        "fetch_id"
    )
    previous_fetch_id = F.lag("fetch_id").over(fetch_window).alias("previous_fetch_id")
    fetches = responses.filter(F.col("games").isNotNull())
    fetches = fetches.select(
        "fetch_id", previous_fetch_id, "league", "team_name", "season"
    )
    exploded_pairs = fetches.filter(F.col("previous_fetch_id").isNotNull()).withColumn(
        "listed_in", F.explode(F.array("previous_fetch_id", "fetch_id"))
    )

    listing = F.struct("game_no", "event_start_ts_utc", START, "venue_name").alias(
        "listing"
    )
    listings = games.select(F.col("fetch_id").alias("listed_in"), "event_id", listing)
    compared = (
        exploded_pairs.join(listings, "listed_in")
        .groupBy(*fetches.columns, "event_id")
        .agg(
            F.expr("max(listing) FILTER (WHERE listed_in = previous_fetch_id) AS old"),
            F.expr("max(listing) FILTER (WHERE listed_in = fetch_id) AS new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old["event_start_ts_utc"] != new["event_start_ts_utc"], "rescheduled")
        .when(~old["venue_name"].eqNullSafe(new["venue_name"]), "relocated")
    )
    return compared.filter(change_type.isNotNull()).select(
        "fetch_id",
        "previous_fetch_id",
        "event_id",
        "league",
        "team_name",
        "season",
        change_type.alias("change_type"),
        old[START].alias("old_start_ts_local"),
        new[START].alias("new_start_ts_local"),
        old["venue_name"].alias("old_venue_name"),
        new["venue_name"].alias("new_venue_name"),
    )
