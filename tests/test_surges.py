"""Tests for live demand, surge alerts and alert reasons against hand-computed results."""

from dataclasses import replace
from datetime import timedelta

import pytest

from kerbflow import Sandbox
from kerbflow.plans import tables
from kerbflow.queries import quality, questions, studies
from tests.compare import row_multiset, collect_by_key
from tests.rows import SETTINGS, parse_ts, game, make_readings, request, make_trip

# Four trips per afternoon hour on a January Saturday give a baseline of one request per window.
BASELINE_TRIPS = [
    make_trip(f"2024-01-20 {hour}:0{minute}", origin=zone)
    for zone in (1, 2)
    for hour in range(14, 19)
    for minute in range(4)
]


def make_requests(zone=1, **counts):
    """Build ride requests on the as-of date. ``at_1745=2`` creates two at 17:45."""
    return [
        request(f"2025-01-18T{time_key[3:5]}:{time_key[5:]}:00", zone)
        for time_key, count in counts.items()
        for _ in range(count)
    ]


def test_anomaly_band_uses_rounded_demand_ratio(spark, extracts):
    historical_trips = [make_trip("2024-01-20 17:00")] * 800
    requests = [
        *make_requests(at_1700=399, at_1715=100),
        *make_requests(None, at_1700=1),
    ]
    sandbox = Sandbox(
        spark, extracts(taxi_trips=historical_trips, ride_requests=requests), SETTINGS
    )
    columns = ("demand_ratio", "demand_lift_pct", "anomaly_band")
    assert collect_by_key(
        sandbox.read(tables.live_demand_vs_baseline), "live_request_count", *columns
    ) == {
        399: (2.0, 99.5, "Critical"),
        100: (0.5, -50, "Low"),
        1: (None, None, "No Baseline"),
    }


@pytest.mark.parametrize(("now", "in_first_window"), [("18:00:00", 3), ("18:07:30", 2)])
def test_lookback_starts_exactly_one_day_before_as_of(
    spark, extracts, now, in_first_window
):
    times = ["17T17:59:59", "17T18:00:00", "17T18:07:30", "17T18:14:59", "19T09:00:00"]
    requests = [request(f"2025-01-{time}") for time in times] + [
        request(None),
        request("pending"),
    ]
    settings = replace(SETTINGS, as_of=parse_ts(f"2025-01-18 {now}"))
    sandbox = Sandbox(spark, extracts(ride_requests=requests), settings)
    demand_df = sandbox.read(tables.live_demand_vs_baseline)
    assert collect_by_key(demand_df, "window_start_ts", "live_request_count") == {
        parse_ts("2025-01-17 18:00"): in_first_window,
        parse_ts("2025-01-19 09:00"): 1,
    }


def test_baseline_is_scaled_to_window_duration(spark, extracts):
    extracts_dir = extracts(
        taxi_trips=BASELINE_TRIPS, ride_requests=make_requests(at_1700=1, at_1720=2)
    )
    sandbox = Sandbox(
        spark, extracts_dir, replace(SETTINGS, live_window=timedelta(minutes=30))
    )
    demand_df = sandbox.read(tables.live_demand_vs_baseline)
    assert row_multiset(demand_df, "baseline_avg_trip_count", "demand_ratio") == {
        (2, 1.5): 1
    }


@pytest.mark.parametrize(
    ("weather", "name", "near_game", "elsewhere"),
    [
        (
            {},
            "Cup",
            "Surge near Lantern Hall — Cup (Pre-event)",
            "Unexplained demand anomaly",
        ),
        ({"PRCP": 0.0}, None, None, "Unexplained demand anomaly"),
        (
            {"SNOW": 1.0},
            None,
            "Surge near Lantern Hall (Pre-event) + Snow weather",
            "Snow day demand surge",
        ),
    ],
)
def test_alert_reason_reports_likely_cause(
    spark, extracts, weather, name, near_game, elsewhere
):
    extracts_dir = extracts(
        taxi_trips=BASELINE_TRIPS,
        ride_requests=make_requests(1, at_1700=2, at_1715=1)
        + make_requests(2, at_1700=2),
        sports_events=[game(start="2025-01-18T19:00:00-05:00", event_name=name)],
        weather_readings=make_readings("2025-01-18", **weather),
    )
    alerts_df = Sandbox(spark, extracts_dir, SETTINGS).read(tables.live_surge_alerts)
    assert collect_by_key(alerts_df, "pickup_location_id", "alert_reason") == {
        1: near_game,
        2: elsewhere,
    }


def test_event_matches_only_if_its_window_fully_contains_alert_window(spark, extracts):
    extracts_dir = extracts(
        taxi_trips=BASELINE_TRIPS,
        ride_requests=make_requests(at_1445=2, at_1500=2, at_1515=2, at_1530=2),
        sports_events=[
            game("until 15:40", "2025-01-18T09:10:00-05:00"),
            game("from 15:05", "2025-01-18T19:05:00-05:00"),
        ],
        weather_readings=[
            *make_readings("2025-01-18", "A", PRCP=1.0),
            *make_readings("2025-01-18", "B", PRCP=0.0),
        ],
    )
    alerts_df = Sandbox(spark, extracts_dir, SETTINGS).read(tables.live_surge_alerts)
    assert row_multiset(
        alerts_df, "window_start_ts", "related_event_id", "event_phase"
    ) == {
        (parse_ts("2025-01-18 14:45"), "until 15:40", "Post-event"): 2,
        (parse_ts("2025-01-18 15:00"), "until 15:40", "Post-event"): 2,
        (parse_ts("2025-01-18 15:15"), "until 15:40", "Post-event"): 2,
        (parse_ts("2025-01-18 15:15"), "from 15:05", "Pre-event"): 2,
        (parse_ts("2025-01-18 15:30"), "from 15:05", "Pre-event"): 2,
    }
    history_df = studies.surge_alert_history(spark, extracts_dir)
    assert row_multiset(history_df, *history_df.columns[1:]) == {
        ("Critical", 4, 8, 4, 4, 0): 1
    }


def test_surge_start_resets_after_normal_or_empty_window(spark, extracts):
    requests = [
        *make_requests(
            1, at_1645=3, at_1700=1, at_1715=2, at_1730=2, at_1745=2, at_1800=2
        ),
        *make_requests(2, at_1700=2, at_1715=2, at_1745=2),
    ]
    surges_df = questions.ask_current_surges(
        spark, extracts(taxi_trips=BASELINE_TRIPS, ride_requests=requests)
    )
    assert collect_by_key(
        surges_df, "pickup_location_id", "surge_since_ts", "related_event_count"
    ) == {
        1: (parse_ts("2025-01-18 17:15"), 0),
        2: (parse_ts("2025-01-18 17:45"), 0),
    }


def test_episodes_merge_adjacent_surge_windows_and_split_on_gaps(spark, extracts):
    requests = [
        *make_requests(1, at_1445=2, at_1500=5, at_1515=1, at_1530=2),
        *make_requests(2, at_1500=2, at_1530=3),
    ]
    events = [game(start="2025-01-18T19:00:00-05:00")]
    extracts_dir = extracts(
        taxi_trips=BASELINE_TRIPS, ride_requests=requests, sports_events=events
    )
    episodes = {
        (
            row.pickup_location_id,
            f"{row.episode_start_ts:%H%M}-{row.episode_end_ts:%H%M}",
        ): row[5:]
        for row in studies.surge_episodes(spark, extracts_dir).collect()
    }
    assert episodes == {
        (1, "1445-1515"): (2, 7, 5, 5, "Critical", 1),
        (1, "1530-1545"): (1, 2, 1, 2, "Critical", 1),
        (2, "1500-1515"): (1, 2, 1, 2, "Critical", 0),
        (2, "1530-1545"): (1, 3, 2, 3, "Critical", 0),
    }


def test_request_is_late_only_beyond_allowed_lateness(spark, extracts):
    times = ["18T18:00:01", "18T18:00:00", "18T17:50:00", "18T17:49:59", "17T17:59:59"]
    requests = [request(f"2025-01-{time}") for time in times] + [request("pending")]
    (daily_stats,) = quality.dq_request_lateness(
        spark, extracts(ride_requests=requests)
    ).collect()
    assert daily_stats[1:] == (6, 1, 1, 2, 1, 17520.2, 86401)
