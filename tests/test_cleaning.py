"""Edge-case tests for the silver layer's cleaning and validation rules."""

from datetime import date
from hashlib import sha256

import pytest

from kerbflow import City
from kerbflow.operators import games, profiles, trips, weather, zones
from kerbflow.sources import feeds
from tests.compare import row_multiset, collect_by_key
from tests.rows import (
    SETTINGS,
    ZONES,
    parse_ts,
    make_df,
    game,
    make_readings,
    make_trip,
)

# Pairs of (trip, expected rejection reasons). None means the trip is valid.
CASES = [
    (make_trip(), None),
    (make_trip(minutes=1), None),
    (make_trip(minutes=240), None),
    (make_trip(total_amount=0.0, origin=999, vendorid=None, fare_amount=-5.0), None),
    (make_trip("2020-01-01 00:00:00"), None),
    (make_trip("2025-01-31 23:59:59"), None),
    (make_trip("2024-03-10 01:30:00", minutes=45), None),
    (make_trip("2019-12-31 23:59:59"), "pickup_too_early"),
    (make_trip("2025-02-01 00:00:00"), "pickup_too_late"),
    (make_trip(minutes=59 / 60), "duration_out_of_range"),
    (make_trip("2024-03-10 01:00:00", minutes=241), "duration_out_of_range"),
    (make_trip(minutes=0), "dropoff_not_after_pickup,duration_out_of_range"),
    (make_trip(tpep_pickup_datetime=None), "pickup_missing"),
    (
        make_trip(tpep_dropoff_datetime=None, total_amount=None),
        "dropoff_missing,total_invalid",
    ),
    (
        make_trip(origin=None, destination=None),
        "pickup_zone_missing,dropoff_zone_missing",
    ),
    (make_trip(trip_distance=0.0), "distance_not_positive"),
    (
        make_trip(trip_distance=None, total_amount=-0.01),
        "distance_not_positive,total_invalid",
    ),
]


@pytest.fixture
def raw(spark):
    indexed_rows = [
        row | {"passenger_count": case_id} for case_id, (row, _) in enumerate(CASES)
    ]
    return make_df(spark, feeds.TRIPS.schema, indexed_rows)


def clean_trip_rows(spark, rows):
    return trips.clean_trips(make_df(spark, feeds.TRIPS.schema, rows), SETTINGS)


def test_each_trip_is_valid_or_rejected_with_all_reasons(raw):
    expected = dict(enumerate(reasons for _, reasons in CASES))
    valid = row_multiset(trips.clean_trips(raw, SETTINGS), "passenger_count")
    rejected = collect_by_key(
        trips.get_rejected_trips(raw, SETTINGS), "passenger_count", "reasons"
    )
    assert valid == {case_id: 1 for case_id, reasons in expected.items() if not reasons}
    assert rejected == {
        case_id: reasons for case_id, reasons in expected.items() if reasons
    }


def test_rule_funnel_counts_match_rejection_reasons(raw):
    violations = [reasons.split(",") for _, reasons in CASES if reasons]
    remaining = len(CASES)
    for step in trips.build_rule_funnel(raw, SETTINGS).orderBy("rule_no").collect():
        remaining -= step.first_failing_rows
        assert step.failing_rows == sum(step.rule_name in rules for rules in violations)
        assert step.first_failing_rows == sum(
            step.rule_name == rules[0] for rules in violations
        )
        assert (step.raw_rows, step.remaining_rows) == (len(CASES), remaining)
    assert remaining == len(CASES) - len(violations)


def test_delivery_audit_groups_by_file_month_not_pickup_month(spark):
    pickups = [
        "2023-12-31 23:59",
        "2024-01-19 18:00",
        "2024-02-01 00:00",
        "2009-01-01 00:00",
    ]
    rows = [make_trip(pickup, file_year=2024, file_month=1) for pickup in pickups]
    rows.append(make_trip(file_month=2, tpep_pickup_datetime=None))
    audit_df = trips.audit_deliveries(
        make_df(spark, feeds.TRIPS.schema, rows), SETTINGS
    )
    assert collect_by_key(audit_df, "file_month", *audit_df.columns[2:]) == {
        1: (4, 3, 75, 1, 1, date(2023, 12, 31), date(2024, 2, 1)),
        2: (1, 0, 0, 0, 0, None, None),
    }


def test_refund_cancels_one_matching_trip_row(spark):
    def make_transactions(num_charges, num_refunds, **overrides):
        return [make_trip(**overrides)] * num_charges + [
            make_trip(total_amount=-12.0, **overrides)
        ] * num_refunds

    rows = [
        *make_transactions(3, 1),
        *make_transactions(1, 2, vendorid=None),
        *make_transactions(1, 0, origin=7),
        *make_transactions(0, 1, pickup="2024-02-01 10:00"),
        *make_transactions(1, 1, trip_distance=0.0),
        make_trip(total_amount=-5.0),
        make_trip(total_amount=None),
    ]
    summary_df = trips.summarise_refunds(
        make_df(spark, feeds.TRIPS.schema, rows), SETTINGS
    )
    assert row_multiset(summary_df) == {
        ("2024-01", 4, 2, 24): 1,
        ("2024-02", 1, 0, 0): 1,
    }


def test_trip_id_hashes_key_columns_and_skips_null_vendor(spark):
    rows = [
        make_trip(),
        make_trip(payment_type=2),
        make_trip("2024-01-19 18:10:00.250", vendorid=None),
    ]
    key_counts = {
        "1||2024-01-19 18:10:00||2024-01-19 18:20:00||1||2||2.0||12.0": 2,
        "2024-01-19 18:10:00.25||2024-01-19 18:20:00.25||1||2||2.0||12.0": 1,
    }
    expected = {
        sha256(key.encode()).hexdigest(): count for key, count in key_counts.items()
    }
    assert (
        row_multiset(clean_trip_rows(spark, rows).select(trips.trip_id())) == expected
    )


def test_duplicate_profile_handles_many_source_months(spark):
    months = [(year, month) for year in range(2010, 2022) for month in range(1, 13)]
    duplicates = [
        make_trip(file_year=year, file_month=month) for year, month in months * 2
    ]
    rows = [
        *duplicates,
        make_trip(origin=2),
        make_trip(origin=2, payment_type=2),
        make_trip(origin=3),
    ]
    profile_df = profiles.profile_duplicate_trips(clean_trip_rows(spark, rows))
    columns = ("row_count", "source_month_count", "excess_revenue")
    assert collect_by_key(profile_df, "pickup_location_id", *columns) == {
        1: (288, 144, 3444),
        2: (2, 1, 12),
    }


def test_clean_zones_trims_only_spaces_and_sets_flags_from_city_config(spark):
    edge_cases = [
        {"locationid": 4},
        {"locationid": 5, "borough": "\tBrackwell", "zone_name": "docks"},
    ]
    city = City(core_borough="Brackwell", airports=("Docks",))
    cleaned_df = zones.clean_zones(
        make_df(spark, feeds.ZONES.schema, ZONES[:2] + edge_cases), city
    )
    assert collect_by_key(
        cleaned_df, "location_id", "borough", "zone_name", "is_core", "is_airport"
    ) == {
        1: ("Aldermoor", "Highmarket", False, False),
        2: ("Brackwell", "Docks", True, True),
        4: (None, None, None, None),
        5: ("\tBrackwell", "docks", False, False),
    }


def test_classifies_daily_weather_condition(spark):
    rows = [
        *make_readings(station="snow", SNOW=0.1, PRCP=5.0, TMAX=40.0, TMIN=30.0),
        *make_readings(station="revised", PRCP=0.0, TMAX=-9.0, TMIN=-9.0),
        *make_readings(station="revised", PRCP=25.4, TMAX=None),
        *make_readings(station="freezing point", TMAX=3.3, TMIN=-3.3),
        *make_readings(station="cold", TMAX=3.2, TMIN=-3.3),
        *make_readings(station="hot", TMAX=35.0, TMIN=23.9),
        *make_readings(station="no minimum", TMAX=45.0),
        *make_readings(station="other types", WIND=9.0, snow=3.0),
    ]
    daily_df = weather.aggregate_daily_weather(
        make_df(spark, feeds.WEATHER.schema, rows)
    )
    assert collect_by_key(
        daily_df, "station_id", "weather_condition", "precipitation_inches"
    ) == {
        "snow": ("Snow", 5 / 25.4),
        "revised": ("Rain", 1),
        "freezing point": ("Clear/Other", 0),
        "cold": ("Cold", 0),
        "hot": ("Hot", 0),
        "no minimum": ("Clear/Other", 0),
        "other types": ("Clear/Other", 0),
    }


def test_keeps_only_included_home_games_with_valid_timestamps(spark):
    rows = [
        game("in utc", "2024-03-10T09:00:00Z", event_date_local="10 March"),
        game("away", is_home_event=False),
        game("undecided", include_in_taxi_analysis=None),
        game("no start", event_start_ts_local="TBD"),
        game("no end", estimated_event_end_ts_local=None),
    ]
    (valid_game,) = games.clean_games(
        make_df(spark, feeds.SCHEDULE.schema, rows), SETTINGS
    ).collect()
    assert valid_game.event_start_ts_local == parse_ts("2024-03-10 05:00")
    assert valid_game.analysis_window_start_ts == parse_ts("2024-03-10 01:00")
    assert valid_game.analysis_window_end_ts == parse_ts("2024-03-10 11:30")
    assert (valid_game.event_date_local, valid_game.event_start_date_local) == (
        None,
        date(2024, 3, 10),
    )


def test_splits_analysis_window_into_full_hour_buckets(spark):
    rows = [game(str(hours), hours=hours) for hours in (2.5, 3, -1, -7, -7.5, -20)]
    cleaned_df = games.clean_games(
        make_df(spark, feeds.SCHEDULE.schema, rows), SETTINGS
    )
    buckets_df = games.build_hourly_buckets(cleaned_df)
    assert row_multiset(buckets_df, "event_id") == {
        "2.5": 10,
        "3": 11,
        "-1": 7,
        "-7": 1,
    }
    phases = ["Pre-event"] * 4 + ["During-event"] * 3 + ["Post-event"] * 3
    actual = collect_by_key(
        buckets_df.filter("event_id = '2.5'"), "relative_hour_from_start", "event_phase"
    )
    assert actual == dict(enumerate(phases, start=-4))
