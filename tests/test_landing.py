"""Tests for landing trips, requests, weather and schedules. All API responses are synthetic."""

import json
from datetime import date
from hashlib import sha256

import pytest

from kerbflow import Sandbox
from kerbflow.plans import backfill, tables
from kerbflow.plans.bootstrap import Deliveries, bootstrap
from kerbflow.queries import landing, live, quality
from kerbflow.queries.crosscheck import build_duckdb_sql
from kerbflow.sources import feeds, request_files, trip_files, weather_files
from kerbflow.sources.extracts import Extracts
from kerbflow.sources.landing import EmptyDeliveryError
from kerbflow.storage.folders import Folder
from tests.compare import row_multiset, connect_duckdb, collect_by_key
from tests.faults import reopen_lakehouse, stopped_at
from tests.rows import (
    SETTINGS,
    ZONES,
    parse_ts,
    make_df,
    local_path,
    request,
    make_trip,
)


def land_trips(lake, *months):
    rows = [make_trip(file_year=year, file_month=month) for year, month in months]
    folder = lake.landing.folder_of(feeds.TRIPS)
    return trip_files.land_months(make_df(lake.spark, feeds.TRIPS.schema, rows), folder)


def make_weather_page(page_id, year, fetch_day, *values, station="A", **overrides):
    results = [
        {
            "date": f"{year}-01-02T00:00:00",
            "station": station,
            "datatype": "SNOW",
            "value": value,
        }
        for value in values
    ]
    return {
        "page_id": page_id,
        "station": station,
        "request_year": year,
        "fetched_at": parse_ts(f"2025-01-{fetch_day}"),
        "body": json.dumps({"results": results}),
    } | overrides


def make_arena_event(
    event_id="1", date="2024-01-20T00:30Z", venue="Lantern Hall", sides=None
):
    competitors = [
        {"homeAway": side, "team": {"displayName": name}}
        for side, name in sides or [("home", "Comets"), ("away", "Voles")]
    ]
    competition = {"date": "2024-07-01T23:00Z", "venue": {"fullName": venue}}
    competition["competitors"] = competitors
    return {"id": event_id, "date": date, "competitions": [competition]}


def make_schedule_response(fetch_id, body, feed="arena"):
    return {
        "fetch_id": fetch_id,
        "feed": feed,
        "league": "HOOP" if feed == "arena" else "BALL",
        "team_ref": "7",
        "team_name": "Comets",
        "home_venue": "Lantern Hall",
        "season": 2024,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


VENUES = [
    {
        "venue_name": "Lantern Hall",
        "venue_borough": "Aldermoor",
        "include_in_taxi_analysis": True,
    },
    {"venue_name": "Far Dome", "include_in_taxi_analysis": False},
]


def test_month_landing_is_idempotent_and_inventory_matches_files(lake):
    assert land_trips(lake, (2023, 1), (2023, 1)) == [(2023, 1)]
    assert len(land_trips(lake, (2023, 1), (2023, 12), (2024, 2))) == 2
    assert land_trips(lake, (2023, 12), (2024, 2)) == []
    folder = lake.landing.folder_of(feeds.TRIPS)
    assert (folder / "year=2023/month=01").exists()
    inventory_df = trip_files.build_inventory(folder)
    counts_by_year = collect_by_key(
        inventory_df, "file_year", "month_count", "row_count"
    )
    assert counts_by_year == {2023: (2, 3), 2024: (1, 1)}
    for row in inventory_df.collect():
        files = list(local_path(folder).glob(f"year={row.file_year}/*/*.parquet"))
        assert row.file_count == len(files)
        assert row.size_mb == sum(file.stat().st_size for file in files) / 2**20


def test_interrupted_landing_resumes_on_next_run(lake):
    months = [(2023, 1), (2023, 2), (2023, 3)]
    with stopped_at(Folder, "move_to", call=2):
        land_trips(lake, *months)
    assert len(land_trips(lake, *months)) == 2
    assert row_multiset(
        trip_files.build_inventory(lake.landing.folder_of(feeds.TRIPS)), "row_count"
    ) == {3: 1}


def test_lands_all_sample_trips(spark, samples):
    expected = connect_duckdb(samples / "sf0.001").sql(
        "SELECT file_year, count(DISTINCT file_month), count(*) FROM taxi_trips GROUP BY ALL"
    )
    inventory_df = landing.land_trip_months(spark, str(samples / "sf0.001"))
    assert set(
        row_multiset(inventory_df, "file_year", "month_count", "row_count")
    ) == set(expected.fetchall())


def test_weather_uses_latest_fetch_for_current_year_and_first_for_past_years(
    spark, extracts
):
    pages = [
        make_weather_page(1, 2024, 10),
        make_weather_page(2, 2024, 11, body='{"results": [{"value": 1}], "cut": '),
        make_weather_page(3, 2024, 12, 3.0, None),
        make_weather_page(4, 2024, 12, 4.0),
        make_weather_page(5, 2024, 13, 5.0),
        make_weather_page(6, 2025, 12, 6.0),
        make_weather_page(7, 2025, 13, 7.0),
        make_weather_page(8, 2025, 14, body="<html>busy</html>"),
        make_weather_page(9, 2025, 15, body=None),
        make_weather_page(10, 2024, 15, 10.0, station="B"),
    ]
    landed_df = landing.land_weather_pages(spark, extracts(weather_pages=pages))
    expected = [(3, 1, 3.0), (3, 2, None), (4, 1, 4.0), (7, 1, 7.0), (10, 1, 10.0)]
    assert row_multiset(
        landed_df, "page_id", "result_no", "obs_value"
    ) == dict.fromkeys(expected, 1)


def test_malformed_weather_result_does_not_affect_other_results(spark, extracts):
    results = [
        {"value": 1},
        {"value": "2.5"},
        {"value": "trace", "station": "A"},
        17,
        None,
    ]
    page = make_weather_page(1, 2024, 10, body=json.dumps({"results": results}))
    landed_df = landing.land_weather_pages(spark, extracts(weather_pages=[page]))
    assert collect_by_key(landed_df, "result_no", "station", "obs_value") == {
        1: (None, 1),
        2: (None, 2.5),
        3: ("A", None),
        4: (None, None),
        5: (None, None),
    }


def test_weather_fetch_is_complete_only_with_all_expected_results(spark, extracts):
    def make_page(fetch_day, offset, size):
        body = {"metadata": {"resultset": {"count": 4}}, "results": [{}] * size}
        return make_weather_page(
            0, 2024, fetch_day, page_offset=offset, body=json.dumps(body)
        )

    truncated_body = '{"metadata": {"resultset": {"count": 9}}, "results": ['
    pages = [
        make_page(10, 1, 2),
        make_page(10, 3, 2),
        make_page(11, 1, 2),
        make_page(11, 3, 0) | {"body": truncated_body},
    ]
    pages += [
        make_page(12, 1, 0) | {"body": None},
        *[make_page(13, 1, 2)] * 2,
        make_page(14, 1, 2),
        make_page(14, 2, 2),
    ]
    audit_df = quality.dq_weather_fetches(spark, extracts(weather_pages=pages))
    assert collect_by_key(audit_df, "fetched_at", *audit_df.columns[3:]) == {
        parse_ts("2025-01-10"): (2, 0, 4, 4, 0, True),
        parse_ts("2025-01-11"): (2, 1, 4, 2, 2, False),
        parse_ts("2025-01-12"): (1, 1, None, 0, None, False),
        parse_ts("2025-01-13"): (2, 0, 4, 2, 2, False),
        parse_ts("2025-01-14"): (2, 0, 4, 4, 1, False),
    }


def test_request_landing_round_trips_and_is_idempotent(
    spark, samples, lake, monkeypatch
):
    monkeypatch.setattr(request_files, "LINES_PER_FILE", 100)
    sample = Extracts(spark, samples / "sf0.001")
    requests_df = sample.read(feeds.REQUESTS)
    for extract_df in (
        requests_df.filter("landed_at < '2025-01-18'"),
        requests_df,
        requests_df,
    ):
        backfill.land(lake, feeds.REQUESTS, extract_df)
    landed_df = lake.landing.ride_requests()
    expected_df = sample.ride_requests()
    columns = expected_df.drop("_source_file", "_ingest_ts").columns
    assert row_multiset(landed_df, *columns) == row_multiset(expected_df, *columns)
    lake.catch_up(tables.bronze_ride_requests)
    for query in (quality.dq_request_lateness, live.stream_request_dedup):
        assert row_multiset(query(spark, lake)) == row_multiset(
            query(spark, sample.folder)
        )
    assert len(lake.landing.folder_of(feeds.REQUEST_FILES).names()) == 2

    record_counts = row_multiset(
        landing.land_request_files(spark, sample.folder), "record_count"
    )
    assert (max(record_counts), sum(record_counts.elements())) == (
        100,
        requests_df.count(),
    )


def test_lands_tied_out_of_order_and_replayed_requests_once_and_finds_latest_file(
    spark, lake
):
    def make_request(request_id, minute):
        return request(
            request_id=request_id,
            landed_at=parse_ts(f"2025-01-18 17:{minute}:00.000001"),
        )

    first_batch = [make_request("old", 10), make_request("last", 30)]
    second_batch = [
        *first_batch,
        first_batch[1],
        make_request("tied", 30),
        make_request("earlier", 20),
        make_request("later", 40),
    ]
    for batch in (
        first_batch,
        second_batch,
        second_batch,
        [make_request("earliest", "05")],
    ):
        backfill.land(
            lake, feeds.REQUESTS, make_df(spark, feeds.REQUESTS.schema, batch)
        )
    expected_counts = dict.fromkeys(["earliest", "old", "earlier", "tied", "later"], 1)
    assert row_multiset(
        lake.landing.ride_requests(), "request_id"
    ) == expected_counts | {"last": 2}
    assert "later" in row_multiset(
        quality.dq_latest_request_file(spark, lake), "request_id"
    )


@pytest.mark.parametrize("runs", ["first load", "ordinary run", "full refresh"])
def test_overwriting_weather_year_removes_stale_readings(spark, lake, runs):
    for day, snowfall in ((10, 50.0), (11, 0.0)):
        pages_df = make_df(
            spark,
            feeds.WEATHER_PAGES.schema,
            [make_weather_page(day, 2025, day, snowfall)],
        )
        backfill.land_weather_pages(lake, pages_df)
        if day == 11 or runs != "first load":
            bronze_df = lake.ingest(
                tables.bronze_weather, full_refresh=runs == "full refresh"
            )
    assert row_multiset(bronze_df, "obs_value") == {0: 1}
    assert row_multiset(
        lake.rebuild(tables.silver_weather), "snowfall_mm", "has_snow"
    ) == {(0, False): 1}


def test_incremental_bootstrap_matches_full_load_after_interruption(
    spark, lake, extracts
):
    initial_data = {
        "taxi_trips": [make_trip("2023-12-01 10:00")],
        "weather_pages": [
            make_weather_page(1, 2024, 10, 1.0),
            make_weather_page(2, 2025, 10, 1.0, 2.0),
        ],
        "schedule_payloads": [
            make_schedule_response(1, {"events": [make_arena_event("1")]})
        ],
    }
    new_data = {
        "taxi_trips": [make_trip(), make_trip(minutes=0)],
        "weather_pages": [
            make_weather_page(3, 2024, 17, 1, 2),
            make_weather_page(4, 2025, 17, 3),
            make_weather_page(5, 2024, 17, 4, station="B"),
        ],
        "schedule_payloads": [
            make_schedule_response(
                2, {"events": [make_arena_event("1", "2024-03-02T00:30Z")]}
            )
        ],
    }
    all_data = {name: initial_data[name] + new_data[name] for name in initial_data} | {
        "taxi_zones": ZONES[:1]
    }

    def run_bootstrap(rows_by_feed):
        summary_df = bootstrap(
            reopen_lakehouse(lake),
            Deliveries.of(Extracts(spark, extracts(**rows_by_feed))),
        )
        return collect_by_key(summary_df, *summary_df.columns)

    assert run_bootstrap(initial_data)["weather"] == (
        3,
        3,
        2,
        date(2024, 1, 2),
        date(2025, 1, 2),
    )
    with stopped_at(Folder, "move_to", call=3):
        run_bootstrap(all_data)
    assert run_bootstrap(all_data) == {
        "trips": (3, 3, 2, date(2023, 12, 1), date(2024, 1, 19)),
        "zones": (3, 3, 3, None, None),
        "weather": (3, 3, 3, date(2024, 1, 2), date(2025, 1, 2)),
        "schedule": (1, 1, 1, date(2024, 3, 1), date(2024, 3, 1)),
    }


def test_rerun_overwrites_current_year_and_preserves_past_years(spark, lake):
    def land_pages(*pages, **options):
        pages_df = make_df(spark, feeds.WEATHER_PAGES.schema, pages)
        return backfill.land_weather_pages(lake, pages_df, **options)

    def read_landed_values():
        folder = lake.landing.folder_of(feeds.WEATHER)
        return row_multiset(
            weather_files.read_years(folder, feeds.WEATHER.schema), "obs_value"
        )

    assert land_pages(
        make_weather_page(1, 2024, 10, 1.0), make_weather_page(2, 2025, 10, 2.0)
    ) == {2024: 1, 2025: 1}
    rerun_counts = land_pages(
        make_weather_page(3, 2024, 11, 3.0),
        make_weather_page(4, 2025, 11, 4.0, 4.0),
        make_weather_page(5, 2023, 11, 5.0),
    )
    assert rerun_counts == {2023: 1, 2025: 2}
    assert read_landed_values() == {1.0: 1, 4.0: 2, 5.0: 1}

    assert land_pages(
        make_weather_page(1, 2024, 10, 1.0),
        make_weather_page(3, 2024, 11, 3.0),
        reopen=[2024],
    ) == {2024: 1}
    assert read_landed_values() == {3.0: 1, 4.0: 2, 5.0: 1}
    inventory_df = weather_files.inventory(lake.landing.folder_of(feeds.WEATHER))
    assert collect_by_key(inventory_df, "file_year", "row_count") == {
        2023: 1,
        2024: 1,
        2025: 2,
    }


def test_weather_inventory_counts_all_landed_readings(spark, samples):
    expected_readings = connect_duckdb(samples / "sf0.01").sql(
        build_duckdb_sql("land_weather_pages")
    )
    inventory_df = landing.land_weather_inventory(spark, str(samples / "sf0.01"))
    expected = dict(expected_readings.aggregate("request_year, count(*)").fetchall())
    assert collect_by_key(inventory_df, "file_year", "row_count") == expected


def test_parse_arena_schedules_extracts_home_games(spark, extracts, caplog):
    events = [
        make_arena_event("away", sides=[("home", "Voles"), ("away", "Comets")]),
        make_arena_event("plain", venue="LANTERN HALL by Sponsor"),
        make_arena_event("undated", date=None, venue=""),
        make_arena_event(
            "moved",
            venue="Far Dome",
            sides=[("away", "A"), ("home", "Comets"), ("away", "B")],
        ),
        make_arena_event("", sides=[("home", "Comets")]),
        make_arena_event("still 2019", date="2020-01-01T04:59Z"),
        make_arena_event("still 2025", date="2026-01-01T04:59Z"),
        {"id": "no competition", "date": "2024-01-20T00:30Z", "competitions": []},
        17,
    ]
    bodies = [
        {"events": events},
        '{"events": [',
        {"error": "rate limit"},
        None,
        {"events": []},
    ]
    folder = extracts(
        schedule_payloads=[
            make_schedule_response(n, body) for n, body in enumerate(bodies)
        ]
    )
    fallback_id = sha256(b"HOOP||Comets||2024-01-19 19:30:00-05:00").hexdigest()
    columns = ("event_id", "opponent_name", "venue_name", "event_start_ts_local")
    assert collect_by_key(
        landing.parse_arena_schedules(spark, folder), "game_no", *columns
    ) == {
        2: ("hoop_plain", "Voles", "Lantern Hall", parse_ts("2024-01-19 19:30")),
        3: ("hoop_undated", "Voles", "Lantern Hall", parse_ts("2024-07-01 19:00")),
        4: ("hoop_moved", "B", "Far Dome", parse_ts("2024-01-19 19:30")),
        5: (f"hoop_{fallback_id}", None, "Lantern Hall", parse_ts("2024-01-19 19:30")),
        7: ("hoop_still 2025", "Voles", "Lantern Hall", parse_ts("2025-12-31 23:59")),
    }
    assert "Skipped 3 unreadable schedule responses" in caplog.text


def test_ballpark_games_are_numbered_across_dates(spark, extracts):
    def make_game(game_pk, home_team_id):
        teams = {"home": {"team": {"id": home_team_id}}}
        return {"gamePk": game_pk, "gameDate": "2024-07-12T23:05:00Z", "teams": teams}

    dates = [
        {"games": [make_game(1, 70), make_game(2, 7)]},
        {},
        {"games": [make_game(0, 7)]},
    ]
    folder = extracts(
        schedule_payloads=[make_schedule_response(1, {"dates": dates}, "ballpark")]
    )
    games_df = landing.parse_ballpark_schedules(spark, folder)
    assert collect_by_key(games_df, "game_no", "event_id") == {2: "ball_2", 3: "ball_0"}


def test_schedule_keeps_latest_record_per_event_and_joins_one_venue(spark, extracts):
    latest_events = [
        make_arena_event("1"),
        make_arena_event("1", "2024-03-10T05:00Z", venue="Unlisted Barn"),
        make_arena_event("2", venue="Far Dome"),
    ]
    responses = [
        make_schedule_response(2, {"events": latest_events}),
        make_schedule_response(1, {"events": [make_arena_event("1")] * 3}),
    ]
    folder = extracts(schedule_payloads=responses, venues=VENUES)
    columns = (
        "venue_borough",
        "include_in_taxi_analysis",
        "estimated_event_end_ts_local",
    )
    assert collect_by_key(
        landing.land_sports_schedule(spark, folder), "venue_name", *columns
    ) == {
        "Unlisted Barn": ("Aldermoor", True, parse_ts("2024-03-10 02:30")),
        "Far Dome": (None, False, parse_ts("2024-01-19 22:00")),
    }


def test_published_schedule_has_utc_offsets_and_is_preserved_on_empty_delivery(
    spark, lake
):
    def land_response(body):
        responses_df = make_df(
            spark, feeds.SCHEDULE_RESPONSES.schema, [make_schedule_response(1, body)]
        )
        return backfill.land_schedule(
            lake, responses_df, make_df(spark, feeds.VENUES.schema, VENUES)
        )

    assert (
        land_response({"events": [make_arena_event("old"), make_arena_event("older")]})
        == 2
    )
    assert land_response({"events": [make_arena_event("new")]}) == 1
    with pytest.raises(EmptyDeliveryError):
        land_response({"error": "rate limit"})
    published_df = lake.landing.read(feeds.SCHEDULE)
    assert collect_by_key(
        published_df, "event_id", "event_start_ts_utc", "event_start_ts_local"
    ) == {"hoop_new": ("2024-01-20T00:30:00+00:00", "2024-01-19T19:30:00-05:00")}


def test_each_unparseable_response_is_quarantined_once(spark, extracts):
    failed_responses = [
        make_schedule_response(fetch_id, None, ("arena", "ballpark")[fetch_id % 2])
        for fetch_id in range(60)
    ]
    lake = Sandbox(spark, extracts(schedule_payloads=failed_responses), SETTINGS)
    for query in (landing.parse_arena_schedules, landing.parse_ballpark_schedules) * 2:
        query(spark, lake)
    quarantine_df = spark.table(lake.sql_name(tables.quarantine_schedule_responses))
    expected = {
        (row["fetch_id"], row["feed"], "Comets", 2024): 1 for row in failed_responses
    }
    assert (
        row_multiset(quarantine_df, "fetch_id", "feed", "team_name", "season")
        == expected
    )


def test_reports_changes_and_failures_across_schedule_fetches(spark, extracts):
    old_events = [
        make_arena_event(event_id)
        for event_id in ("same", "dropped", "postponed", "moved")
    ]
    new_events = [
        make_arena_event("same", venue="Far Dome"),
        make_arena_event("same"),
        make_arena_event("added"),
    ]
    new_events += [
        make_arena_event("postponed", "2024-02-20T00:30Z", "Far Dome"),
        make_arena_event("moved", venue="Far Dome"),
    ]
    bodies = [
        {"events": old_events},
        {"error": "rate limit"},
        {"events": new_events},
        None,
    ]
    responses = [
        make_schedule_response(fetch_id, body) for fetch_id, body in enumerate(bodies)
    ]
    folder = extracts(
        schedule_payloads=[
            *responses,
            make_schedule_response(9, {"events": []}) | {"season": 2025},
        ]
    )

    changes_df = quality.schedule_change_log(spark, folder)
    assert row_multiset(changes_df, "fetch_id", "previous_fetch_id") == {(2, 0): 4}
    assert collect_by_key(
        changes_df, "event_id", "change_type", "old_venue_name", "new_venue_name"
    ) == {
        "hoop_added": ("added", None, "Lantern Hall"),
        "hoop_dropped": ("dropped", "Lantern Hall", None),
        "hoop_postponed": ("rescheduled", "Lantern Hall", "Far Dome"),
        "hoop_moved": ("relocated", "Lantern Hall", "Far Dome"),
    }
    fetches_df = quality.dq_schedule_fetches(spark, folder)
    assert collect_by_key(fetches_df, *fetches_df.columns[4:]) == {
        2024: (4, 2, True, 9, 5, 9, 5),
        2025: (1, 0, False, 0, 0, 9, 5),
    }
