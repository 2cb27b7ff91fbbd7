"""Tests for demand baselines, event trends and venue flows against hand-computed results."""

import random
from collections import Counter
from datetime import timedelta
from math import ceil

import pytest

from kerbflow.operators import demand
from kerbflow.operators.joins import range_join
from kerbflow.queries import gold, studies, views
from tests.compare import row_multiset, collect_by_key
from tests.rows import parse_ts, make_df, game, make_readings, make_trip

# Zone 1 pickups in the 18:00 hour on January Fridays. One extra Friday has only a zone 2 trip.
FRIDAY_TRIP_COUNTS = {
    "2023-01-06": 1,
    "2024-01-05": 2,
    "2024-01-12": 3,
    "2024-01-19": 10,
}
DEMAND_TRIPS = [
    *(
        make_trip(f"{day} 18:{minute:02}", total_amount=10.0 * count)
        for day, count in FRIDAY_TRIP_COUNTS.items()
        for minute in range(count)
    ),
    make_trip("2024-01-26 09:00", origin=2, fare_amount=None),
]


def test_trip_counts_and_averages_include_duplicates(spark, extracts):
    rows = [
        make_trip(),
        make_trip(fare_amount=None),
        make_trip(fare_amount=40.0),
        make_trip(total_amount=32.0),
    ]
    (row,) = gold.gold_zone_hour_demand(spark, extracts(taxi_trips=rows)).collect()
    assert (row.trip_count, row.distinct_trip_count) == (4, 2)
    assert (row.avg_fare_amount, row.avg_total_amount, row.total_revenue_amount) == (
        20,
        17,
        68,
    )


def test_baseline_weights_observed_hours_equally(spark, extracts):
    baseline_df = gold.gold_demand_baseline(spark, extracts(taxi_trips=DEMAND_TRIPS))
    count_columns = (
        "observed_days",
        "avg_trip_count",
        "median_trip_count",
        "p90_trip_count",
    )
    assert collect_by_key(
        baseline_df,
        "pickup_location_id",
        *count_columns,
        "avg_total_amount",
        "avg_fare_amount",
    ) == {
        1: (4, 4, 2, 10, 40, 10),
        2: (1, 1, 1, 1, 12, None),
    }


def test_slot_percentiles_are_exact_across_sample_sizes_and_ties(spark):
    rng = random.Random(5)
    counts_by_slot = {
        days: sorted(rng.choices(range(1, 2 * days), k=days)) for days in range(1, 61)
    }
    rows = [
        dict.fromkeys(demand.SLOT_KEY, days) | {"trip_count": count}
        for days, counts in counts_by_slot.items()
        for count in counts
    ]
    hourly_df = make_df(spark, ", ".join(f"{name} int" for name in rows[0]), rows)
    quantiles = demand.slot_quantile(0.5).alias("p50"), demand.slot_quantile(0.9).alias(
        "p90"
    )
    result_df = (
        demand.with_slot_cume_dist(hourly_df).groupBy("pickup_hour").agg(*quantiles)
    )
    assert collect_by_key(result_df, "pickup_hour", "p50", "p90") == {
        days: (counts[ceil(days / 2) - 1], counts[ceil(9 * days / 10) - 1])
        for days, counts in counts_by_slot.items()
    }


def test_zero_filled_baseline_includes_days_with_trips_in_other_zones(spark, extracts):
    baseline_df = studies.demand_baseline_zero_filled(
        spark, extracts(taxi_trips=DEMAND_TRIPS)
    )
    assert collect_by_key(
        baseline_df, "pickup_location_id", *baseline_df.columns[4:]
    ) == {
        1: (5, 4, 3.2, 2, 10),
        2: (5, 1, 0.2, 0, 1),
    }


def test_weather_join_yields_one_row_per_station_and_keeps_unmatched_hours(
    spark, extracts
):
    readings = make_readings(station="A", SNOW=5.0) + make_readings(
        station="B", PRCP=5.0
    )
    impact_df = gold.gold_weather_impact(
        spark, extracts(taxi_trips=DEMAND_TRIPS, weather_readings=readings)
    )
    columns = ("weather_condition", "demand_lift_pct", "demand_lift_band")
    assert row_multiset(impact_df.filter("trip_count > 1"), *columns) == {
        ("Snow", 150, "High Increase"): 1,
        ("Rain", 150, "High Increase"): 1,
        (None, -25, "Normal"): 1,
        (None, -50, "Large Decrease"): 1,
    }


def test_event_bucket_joins_on_start_time_truncated_to_hour(spark, extracts):
    schedule = [
        game("busy", "2024-01-19T19:05:00-05:00"),
        game("idle", "2025-01-10T19:00:00-05:00"),
    ]
    extracts_dir = extracts(taxi_trips=DEMAND_TRIPS, sports_events=schedule)
    prior_hour_filter = (
        "venue_catchment_location_id = 1 AND relative_hour_from_start = -1"
    )

    trend_df = gold.gold_event_trend(spark, extracts_dir)
    assert trend_df.count() == 2 * 2 * 10
    columns = ("pickup_trip_count", "demand_lift_pct", "event_day_lift_vs_avg_hour_pct")
    assert collect_by_key(trend_df.filter(prior_hour_filter), "event_id", *columns) == {
        "busy": (10, 150, 900),
        "idle": (0, -100, None),
    }

    diff_df = studies.event_trend_exact_buckets(spark, extracts_dir).filter(
        "count_difference <> 0"
    )
    columns = ("exact_trip_count", "clock_hour_trip_count")
    assert collect_by_key(diff_df, "relative_hour_from_start", *columns) == {
        -2: (5, 0),
        -1: (5, 10),
    }


def test_game_free_lift_excludes_all_game_hours_from_baseline(spark, extracts):
    schedule = [
        game(day, f"{day}T19:00:00-05:00") for day in ("2024-01-12", "2024-01-19")
    ]
    trip_without_baseline = make_trip("2024-01-19 22:00")
    extracts_dir = extracts(
        taxi_trips=[*DEMAND_TRIPS, trip_without_baseline], sports_events=schedule
    )
    (row,) = studies.event_lift_game_free(spark, extracts_dir).collect()
    assert tuple(row) == ("Lantern Hall", "primary", "Pre-event", 2, 13, 62.5, 333.33)


def test_flow_windows_are_start_inclusive_and_end_exclusive(spark, extracts):
    inbound_times = ["14:59:59", "15:00:00", "18:59:59", "19:00:00"]
    outbound_times = ["19 21:29:59", "19 21:30:00", "20 01:29:59", "20 01:30:00"]
    rows = [
        *(
            make_trip(f"2024-01-19 {time}", 30, 10 + n, 1)
            for n, time in enumerate(inbound_times)
        ),
        *(
            make_trip(f"2024-01-{time}", 30, 99, 20 + n)
            for n, time in enumerate(outbound_times)
        ),
        make_trip("2024-01-19 17:00", origin=1, destination=2),
        make_trip("2024-01-19 22:00", origin=2, destination=1),
    ]
    flows_df = gold.gold_event_od_flows(
        spark, extracts(taxi_trips=rows, sports_events=[game()])
    )
    assert row_multiset(
        flows_df, "flow_direction", "origin_location_id", "destination_location_id"
    ) == {
        ("Inbound to venue", 11, 1): 1,
        ("Inbound to venue", 12, 1): 1,
        ("Outbound from venue", 99, 21): 1,
        ("Outbound from venue", 99, 22): 1,
    }


def test_duplicate_trip_counts_once_per_matching_game(spark, extracts):
    rows = [make_trip(destination=1, vendorid=None)] * 3 + [
        make_trip(destination=1, total_amount=32.0)
    ]
    schedule = [
        game("a"),
        game("same time"),
        game("later", "2024-01-19T21:00:00-05:00"),
    ]
    schedule.append(game("unknown venue", venue_name="LANTERN HALL"))
    flows_df = gold.gold_event_od_flows(
        spark, extracts(taxi_trips=rows, sports_events=schedule)
    )
    expected = dict.fromkeys(["a", "same time", "later"], (2, 17))
    assert (
        collect_by_key(flows_df, "event_id", "trip_count", "avg_total_amount")
        == expected
    )


def test_flow_revenue_is_per_venue_and_ops_priority_is_per_team(spark, extracts):
    post_event_trips = [
        make_trip("2024-01-19 22:45", total_amount=float(amount))
        for amount in range(100)
    ]
    schedule = [game(), game("g2", "2024-01-26T19:00:00-05:00", team_name="Wardens")]
    extracts_dir = extracts(
        taxi_trips=[*post_event_trips, make_trip("2024-01-12 22:45")],
        sports_events=schedule,
    )
    opportunity_df = views.view_event_ops_opportunity(spark, extracts_dir)
    columns = ("post_event_pickups", "estimated_post_event_revenue", "ops_priority")
    assert collect_by_key(opportunity_df, "team_name", *columns) == {
        "Aldermoor Comets": (100, 4950, "High Priority"),
        "Wardens": (0, 4950, "Medium Priority"),
    }


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("minutes_per_bucket", [7, 60, 1440])
def test_range_join_matches_nested_loop_join(spark, how, minutes_per_bucket):
    rng = random.Random(2)

    def random_timestamp():
        ts = parse_ts("1969-12-31") + timedelta(minutes=30 * rng.randrange(100))
        return ts if rng.random() < 0.95 else None

    def random_join_key():
        return rng.choice([1, 1, 1, 2, None])

    points = [
        {"p": n, "k": random_join_key(), "t": random_timestamp()} for n in range(200)
    ]
    intervals = [
        {
            "s": n,
            "k": random_join_key(),
            "a": random_timestamp(),
            "b": random_timestamp(),
        }
        for n in range(40)
    ]
    expected = Counter()
    for point in points:
        matched_ids = [
            interval["s"]
            for interval in intervals
            if None not in (*point.values(), *interval.values())
            and interval["k"] == point["k"]
            and interval["a"] <= point["t"] < interval["b"]
        ]
        expected.update(
            (point["p"], s) for s in matched_ids or [None] * (how == "left")
        )
    joined_df = range_join(
        make_df(spark, "p int, k int, t timestamp_ntz", points),
        make_df(spark, "s int, k int, a timestamp_ntz, b timestamp_ntz", intervals),
        on=["k"],
        at="t",
        between=("a", "b"),
        how=how,
        bucket=timedelta(minutes=minutes_per_bucket),
    )
    assert row_multiset(joined_df, "p", "s") == expected
