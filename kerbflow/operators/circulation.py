"""Steady-state vehicle distribution, assuming each trip starts in the previous drop-off zone.

This is personalised PageRank over zones (Page et al., 1999). With probability ``damping``, a
vehicle takes a random trip from its current zone. Otherwise, and always in zones without pickups
(dangling nodes), it relocates empty (teleports) to a zone chosen in proportion to its pickup share.

Trips are aggregated into routes once, so the power iteration only joins route-level data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.session import checkpoint_dataframe, settled

# Convergence threshold: an upper bound on the L1 error of the steady-state shares.
TOLERANCE = 1e-9


def compute_steady_state(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each zone's share of pickups and its steady-state share of vehicles.

    ``damping`` is the follow probability: the chance of taking a trip rather than relocating.
    """
    if not 0 <= damping < 1:
        raise ValueError("follow must be at least 0 and less than 1")
    routes = checkpoint_dataframe(
        trips.groupBy(
            F.col("pickup_location_id").alias("origin"),
            F.col("dropoff_location_id").alias("destination"),
        ).agg(F.count("*").alias("trips"))
    )
    zones = routes.select(
        F.explode(F.array("origin", "destination")).alias("location_id")
    )
    return _run_power_iteration(routes, zones.distinct(), damping)


def _run_power_iteration(
    routes: DataFrame, zones: DataFrame, damping: float
) -> DataFrame:
    pickups = routes.groupBy("origin").agg(F.sum("trips").alias("pickups"))
    transitions = checkpoint_dataframe(
        routes.join(pickups, "origin").select(
            F.col("origin").alias("location_id"),
            "destination",
            (damping * F.col("trips") / F.col("pickups")).alias("chance"),
        )
    )
    share = F.coalesce("pickups", F.lit(0)) / routes.select(F.sum("trips")).scalar()
    state = zones.join(pickups, F.col("location_id") == F.col("origin"), "left").select(
        "location_id", share.alias("pickup_share"), share.alias("steady_share")
    )
    state, l1_delta = checkpoint_dataframe(state), 1.0
    # Each iteration shrinks the error by a factor of `damping`, which bounds the remaining error.
    while l1_delta * damping / (1 - damping) > TOLERANCE:
        state = settled(_apply_transitions(state, transitions))
        l1_delta = state.agg(F.sum("change")).first()[0] or 0.0
    return state.drop("change")


def _apply_transitions(state: DataFrame, transitions: DataFrame) -> DataFrame:
    arrivals = (
        state.join(transitions, "location_id")
        .groupBy(F.col("destination").alias("location_id"))
        .agg(F.sum(F.col("steady_share") * F.col("chance")).alias("with_fare"))
    )
    teleport_mass = 1 - arrivals.select(F.sum("with_fare")).scalar()
    share = F.coalesce("with_fare", F.lit(0.0)) + teleport_mass * F.col("pickup_share")
    return state.join(arrivals, "location_id", "left").select(
        "location_id",
        "pickup_share",
        share.alias("steady_share"),
        F.abs(share - F.col("steady_share")).alias("change"),
    )
