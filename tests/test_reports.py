"""Tests for reports, dashboard tiles and views against hand-calculated results."""

from datetime import date

import pytest

from kerbflow.operators import answers, charts, profiles
from kerbflow.operators.zones import search_zones
from kerbflow.plans import tables
from kerbflow.plans.serving import publish_view
from tests.compare import row_multiset, collect_by_key
from tests.rows import SETTINGS


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from space-separated column names and rows.

    Keyword arguments add columns defined by SQL expressions.
    """

    def build_df(column_names, *rows, **extra_columns):
        extra_exprs = (f"{expr} AS {name}" for name, expr in extra_columns.items())
        return spark.createDataFrame(rows, column_names.split()).selectExpr(
            "*", *extra_exprs
        )

    return build_df


@pytest.fixture
def view(lake):
    """Return a function that overwrites source tables with test data and publishes a view."""

    def publish(view_name, **source_tables):
        for table_name, df in source_tables.items():
            lake.storage(tables.TABLES_BY_NAME[table_name]).replace(df)
        return publish_view(lake, view_name)

    return publish


def collect_tuples(df, *columns):
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def test_top_n_breaks_ties_by_key_with_nulls_last(table):
    df = table("name trips", (None, 5), ("b", 5), ("a", 5), ("z", 9), ("c", 1))
    assert collect_tuples(profiles.get_top_n(df, 3, "trips", "name")) == [
        ("z", 9),
        ("a", 5),
        ("b", 5),
    ]


def test_top_pickup_zones_groups_by_name_and_borough_before_ranking(table):
    routes_df = table(
        "pickup_location_id trips", (1, 2), (2, 2), (3, 3), (4, 4), (99, 4)
    )
    zones_df = table(
        "location_id borough zone_name",
        (1, "A", "Docks"),
        (2, "A", "Docks"),
        (3, "B", "Docks"),
        (4, "A", "Mill"),
    )
    assert collect_tuples(profiles.top_pickup_zones(routes_df, zones_df, 2)) == [
        ("Docks", "A", 4),
        ("Mill", "A", 4),
    ]
    assert row_multiset(profiles.trips_by_borough(routes_df, zones_df)) == {
        ("A", 8): 1,
        ("B", 3): 1,
        (None, 4): 1,
    }


def test_busiest_zones_are_ranked_by_rounded_mean_then_id(table):
    baseline_df = table(
        "pickup_location_id pickup_day_of_week time_of_day avg_trip_count",
        (7, 6, "Evening", 4.004),
        (5, 6, "Evening", 3.0),
        (5, 6, "Evening", 5.0),
        (9, 6, "Evening", 4.005),
        (1, 6, "Morning", 50.0),
        (2, 5, "Evening", 50.0),
        pickup_borough="'A'",
        pickup_zone="'Z'",
    )
    ranked_df = answers.rank_busiest_zones(baseline_df, 6, "Evening", 2)
    columns = ("demand_rank", "pickup_location_id", "avg_hourly_demand")
    assert collect_tuples(ranked_df, *columns) == [(1, 9, 4.01), (2, 5, 4.0)]


def test_top_routes_aggregate_across_team_games_and_preserve_direction(table):
    flows_df = table(
        "team_name event_id origin_location_id destination_location_id trip_count",
        ("Comets", "a", 2, 1, 3),
        ("Comets", "a", 1, 2, 1),
        ("Comets", "b", 1, 2, 2),
        ("Voles", "c", 3, 3, 9),
        origin_zone="'O'",
        destination_zone="'D'",
    )
    routes_df = answers.get_top_routes(flows_df, "Comets", 5)
    assert collect_tuples(
        routes_df, "origin_location_id", "total_trips", "event_count"
    ) == [(1, 3, 2), (2, 3, 1)]


def test_snow_comparison_excludes_unknown_weather_and_includes_all_requested_boroughs(
    table,
):
    impact_df = table(
        "weather_condition trip_count demand_lift_pct",
        ("Snow", 1, -75.0),
        ("Snow", 2, -50.0),
        ("Rain", 5, 25.0),
        (None, 40, 900.0),
        pickup_borough="'A'",
        baseline_avg_trip_count="4d",
    )
    assert row_multiset(answers.compare_snow_demand(impact_df, ["A", "B"])) == {
        ("A", 2, 1.5, 4, -62.5, 25): 1,
        ("B", 0, None, None, None, None): 1,
    }


def test_revenue_by_weather_counts_each_day_once_per_condition(table):
    trips_df = table("pickup_date total_amount", (1, 10.0), (1, 20.0), (2, 40.0))
    weather_df = table(
        "weather_date weather_condition",
        (1, "Rain"),
        (1, "Rain"),
        (2, "Rain"),
        (2, "Dry"),
    )
    assert row_multiset(
        answers.revenue_by_weather(trips_df, weather_df, ["Rain", "Dry"])
    ) == {
        ("Rain", 2, 3, 23.33, 35): 1,
        ("Dry", 1, 1, 40, 40): 1,
    }


def test_district_demand_reports_zero_requests_for_idle_zone(table):
    demand_df = table(
        "pickup_location_id minute live_request_count",
        (1, 45, 6),
        (2, 30, 9),
        window_start_ts="make_timestamp_ntz(2025, 1, 18, 17, minute, 0)",
        baseline_avg_trip_count="3d",
        demand_ratio="2d",
        anomaly_band="'Critical'",
    )
    zones_df = table(
        "location_id zone_name",
        (1, "Old Mill"),
        (2, "MILL End"),
        (3, "Docks"),
        borough="'A'",
    )
    result_df = answers.district_demand(demand_df, zones_df, "Mill", SETTINGS)
    assert collect_by_key(
        result_df, "pickup_location_id", "live_request_count", "anomaly_band"
    ) == {
        1: (6, "Critical"),
        2: (0, None),
    }


def test_tied_demand_ratios_share_rank_with_gaps(table):
    summary_df = table(
        "pickup_location_id demand_ratio",
        *enumerate([3.0, 1.5, 1.5, 1.0, None]),
        **dict.fromkeys(
            (
                "pickup_borough",
                "pickup_zone",
                "live_request_count",
                "baseline_avg_trip_count",
            ),
            1,
        ),
    )
    ranks = collect_by_key(
        charts.rank_by_demand_ratio(summary_df), "pickup_location_id", "ratio_rank"
    )
    assert ranks == {0: 1, 1: 2, 2: 2, 3: 4}


def test_borough_matrix_groups_unknown_destinations_as_other(table):
    flows_df = table(
        "origin_borough destination_borough trip_count",
        ("A", "New B", 1),
        ("A", None, 2),
        ("A", "Elsewhere", 4),
        (None, "A", 8),
    )
    matrix_df = charts.borough_matrix(flows_df, ["A", "New B"])
    assert matrix_df.columns[1:] == ["to_a", "to_new_b", "to_other", "total_trips"]
    assert row_multiset(matrix_df) == {("A", 0, 1, 6, 7): 1, (None, 8, 0, 0, 8): 1}


def test_live_tiles_include_requests_from_unknown_zones(table):
    counts_df = table(
        "window_start_ts pickup_location_id request_count estimated_fare_total",
        (1, 1, 2, 20.0),
        (1, None, 3, None),
        (2, 1, 4, 5.555),
    )
    zones_df = table("location_id borough zone_name", (1, "A", "Mill"))
    assert collect_tuples(charts.live_volume(counts_df)) == [(9, 25.56, 1, 2)]
    expected = [(1, "A", 2, 5, 9), (1, None, 3, 5, 9), (2, "A", 4, 4, 9)]
    assert row_multiset(charts.live_progression(counts_df, zones_df)) == dict.fromkeys(
        expected, 1
    )


def test_search_zones_matches_case_insensitive_literal_substring_or_exact_borough(
    table,
):
    zones_df = table(
        "location_id borough zone_name",
        (1, None, "Old ROPE Walk"),
        (2, "A", None),
        (3, "a", "Docks"),
        (4, "B", "100 x"),
        service_zone="'S'",
    )
    result_df = search_zones(zones_df, ["Rope", "10%"], ["A"])
    assert collect_by_key(
        result_df, "location_id", "name_matches", "in_venue_borough"
    ) == {
        1: (True, False),
        2: (False, True),
    }


def test_zone_anomaly_band_uses_unrounded_ratio(table, view):
    demand_df = table(
        "pickup_location_id live_request_count baseline_avg_trip_count",
        (1, 1299, 1000.0),
        (2, 13, 10.0),
        (3, 1999, 1000.0),
        (4, 1, 1.0),
        (4, 1, None),
        (5, 9, None),
        pickup_borough="'A'",
        pickup_zone="'Z'",
        demand_ratio="1d",
    )
    result_df = view("view_live_zone_summary", live_demand_vs_baseline=demand_df)
    assert collect_by_key(
        result_df, "pickup_location_id", "demand_ratio", "anomaly_band"
    ) == {
        1: (1.3, "Normal"),
        2: (1.3, "Medium"),
        3: (2.0, "Medium"),
        4: (2.0, "High"),
        5: (None, "Normal"),
    }


def test_weather_sensitivity_excludes_hours_with_baseline_below_20(table, view):
    impact_df = table(
        "pickup_zone baseline_avg_trip_count trip_count demand_lift_pct",
        ("Mill", 20.0, 30, 50.0),
        ("Mill", 40.0, 30, -25.0),
        ("Mill", 19.99, 90, 350.0),
        ("Docks", 5.0, 10, 100.0),
        weather_condition="'Rain'",
        pickup_borough="'A'",
    )
    result_df = view("view_weather_sensitive_zones", gold_weather_impact=impact_df)
    assert collect_tuples(result_df) == [("Rain", "A", "Mill", 2, 12.5, 30, 30)]


def test_zone_mean_amount_averages_rounded_hourly_amounts(table, view):
    # The amounts round to 10.00, 10.01, 10.01, averaging 10.01. The raw mean rounds to 10.00.
    hourly_df = table(
        "trip_count avg_total_amount",
        (1, 9.996),
        (2, 10.005),
        (7, 10.005),
        pickup_date="DATE '2024-01-19'",
        pickup_location_id=1,
        pickup_borough="'A'",
        pickup_zone="'Z'",
    )
    result_df = view("view_top_demand_zones", gold_zone_hour_rollup=hourly_df)
    assert collect_tuples(result_df) == [("2024-01", "A", "Z", 1, 3.33, 7, 10.01)]


def test_venue_priority_uses_lift_and_trip_count_thresholds(table, view):
    cases = {
        "both": (50.0, 100),
        "lift": (50.0, 99),
        "trips": (0.0, 100),
        "some lift": (20.0, 1),
    }
    cases |= {"neither": (19.99, 99)}
    trend_df = table(
        "venue_name demand_lift_pct",
        *((venue, lift) for venue, (lift, _) in cases.items()),
        event_phase="'Post-event'",
        catchment_type="'primary'",
        **dict.fromkeys(
            (
                "league",
                "team_name",
                "pickup_trip_count",
                "event_day_lift_vs_avg_hour_pct",
            ),
            1,
        ),
    )
    flows_df = table(
        "venue_name trip_count",
        *((venue, trip_count) for venue, (_, trip_count) in cases.items()),
        flow_window="'Post-event outbound'",
        catchment_type="'primary'",
        avg_total_amount="2d",
        avg_trip_duration_minutes="5d",
    )
    result_df = view(
        "view_event_ops_opportunity",
        gold_event_trend=trend_df,
        gold_event_od_flows=flows_df,
    )
    assert collect_by_key(
        result_df, "venue_name", "ops_priority", "estimated_post_event_revenue"
    ) == {
        "both": ("High Priority", 200),
        "lift": ("Medium Priority", 198),
        "trips": ("Medium Priority", 200),
        "some lift": ("Medium Priority", 2),
        "neither": ("Monitor", 198),
    }


def test_executive_views_weight_by_trip_count_and_start_week_on_monday(table, view):
    daily_df = table(
        "pickup_date pickup_borough trip_count total_revenue_amount",
        (date(2024, 1, 7), "A", 1, 30.0),
        (date(2024, 1, 14), "A", 4, 40.0),
        (date(2024, 1, 14), None, 1, 10.0),
        (date(2024, 2, 5), "A", 2, 20.0),
        total_distance_miles="4d",
        total_duration_minutes="20d",
    )

    def build_view(name):
        return view(name, gold_borough_day_rollup=daily_df)

    assert collect_tuples(build_view("view_executive_kpis")) == [
        ("Historical sample", 8, 3, 100, 12.5, 10, 2)
    ]
    assert collect_tuples(build_view("view_dim_borough")) == [("A",)]
    assert row_multiset(build_view("view_dim_month"), "month_label") == {
        "Jan 2024": 1,
        "Feb 2024": 1,
    }
    for weekday_df in (
        build_view("view_dow_borough_demand").drop("year_month"),
        charts.weekday_demand(daily_df),
    ):
        assert row_multiset(weekday_df.filter("pickup_borough = 'A'")) == {
            ("A", 1, "Sunday", 7, 5, 2, 2.5, 35, 14): 1,
            ("A", 2, "Monday", 1, 2, 1, 2, 20, 10): 1,
        }
