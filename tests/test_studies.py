"""Tests that validate estimates and models against brute-force results and held-out data."""

import random
import shutil
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow import Sandbox
from kerbflow.operators import circulation, demand, forecast, games, regression
from kerbflow.plans import tables
from kerbflow.queries import studies
from kerbflow.queries.crosscheck import build_duckdb_sql
from kerbflow.sources import feeds
from tests.compare import row_multiset, connect_duckdb, collect_by_key
from tests.rows import SETTINGS, add_to_extract, make_df, game, make_readings, make_trip


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def clean_trips(sample):
    return connect_duckdb(sample).sql(build_duckdb_sql("silver_trips")).df()


def test_approx_percentiles_are_within_rank_tolerance(spark, sample, clean_trips):
    trips_by_zone = dict(iter(clean_trips.groupby("pickup_location_id")))
    results = studies.approx_trip_percentiles(spark, sample).collect()
    assert {row.pickup_location_id for row in results} == set(trips_by_zone)
    metric_columns = {
        "total_amount": "total_amount",
        "duration_minutes": "trip_duration_minutes",
    }
    for row in results:
        trips = trips_by_zone[row.pickup_location_id]
        trip_count = len(trips)
        tolerance = 1 + len(trips) / 1000
        assert row.trip_count == trip_count
        for name, column in metric_columns.items():
            for prefix, quantile in (("median", 0.5), ("p90", 0.9)):
                value = row[f"{prefix}_{name}"]
                min_rank = (trips[column] < value).sum() + 1
                max_rank = (trips[column] <= value).sum()
                assert min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= quantile * trip_count
                    <= max_rank + tolerance
                )


def test_approx_distinct_counts_are_within_five_percent(spark, sample, clean_trips):
    month = clean_trips.pickup_date.dt.strftime("%Y-%m")
    groups = dict(
        iter(clean_trips.groupby([month, clean_trips.pickup_borough.fillna("")]))
    )
    results = studies.approx_distinct_trips(spark, sample).collect()
    assert len(results) == len(groups)
    for row in results:
        trips = groups[row.year_month, row.pickup_borough or ""]
        route_count = len(
            set(zip(trips.pickup_location_id, trips.dropoff_location_id, strict=True))
        )
        assert row.trip_rows == len(trips)
        assert row.approx_distinct_trips == pytest.approx(
            trips.trip_id.nunique(), 0.05, 3
        )
        assert row.approx_distinct_routes == pytest.approx(route_count, 0.05, 3)


def test_steady_state_is_stationary_under_transition_matrix(spark):
    rng = random.Random(4)
    routes = [(rng.randrange(6), rng.randrange(2, 9)) for _ in range(200)] + [
        (3, 3)
    ] * 30
    rows = [
        {"pickup_location_id": pickup, "dropoff_location_id": dropoff}
        for pickup, dropoff in routes
    ]
    trips_df = make_df(
        spark, "pickup_location_id bigint, dropoff_location_id bigint", rows
    )
    steady_state_df = circulation.compute_steady_state(trips_df)
    shares = steady_state_df.orderBy("location_id").toPandas()

    counts = np.zeros((9, 9))
    np.add.at(counts, tuple(zip(*routes, strict=True)), 1)
    pickup_shares = counts.sum(axis=1) / len(routes)
    transition_matrix = np.array(
        [
            (
                0.85 * row / row.sum() + 0.15 * pickup_shares
                if row.any()
                else pickup_shares
            )
            for row in counts
        ]
    )
    np.testing.assert_allclose(shares.pickup_share, pickup_shares)
    np.testing.assert_allclose(
        shares.steady_share @ transition_matrix, shares.steady_share, atol=1e-9
    )
    assert shares.steady_share.sum() == pytest.approx(1)


def test_steady_state_covers_every_sample_zone(spark, sample, clean_trips):
    shares = collect_by_key(
        studies.zone_flow_steady_state(spark, sample), "location_id", "steady_share"
    )
    assert set(shares) == {
        *clean_trips.pickup_location_id,
        *clean_trips.dropoff_location_id,
    }
    assert min(shares.values()) > 0 and sum(shares.values()) == pytest.approx(1)


def test_regression_matches_numpy_least_squares(spark, sample):
    impact = connect_duckdb(sample).sql(build_duckdb_sql("gold_weather_impact")).df()
    impact = (
        impact.dropna(subset="temp_avg_f")
        .fillna({"pickup_borough": ""})
        .assign(one=1.0)
    )
    results = studies.weather_lift_regression(spark, sample).collect()
    assert len(results) == impact.pickup_borough.nunique()
    assert any(row.intercept is not None for row in results)
    for row in results:
        borough_rows = impact[impact.pickup_borough == (row.pickup_borough or "")]
        coefficients, _, rank, _ = np.linalg.lstsq(
            borough_rows[["one", *regression.SLOPE_COLUMNS]],
            borough_rows.demand_lift_pct,
        )
        assert (row.row_count, row.day_count) == (
            len(borough_rows),
            borough_rows.pickup_date.nunique(),
        )
        is_estimable = rank == 4 and row.day_count >= 10
        assert list(row[3:]) == (
            pytest.approx(list(coefficients)) if is_estimable else [None] * 4
        )


def test_regression_is_null_when_rank_deficient_or_too_few_days(spark):
    snowfall_scenarios = {
        "sound": lambda day, rain: day % 3 / 10,
        "nine days": lambda day, rain: day % 3 / 10,
        "no snow": lambda day, rain: 0.0,
        "always the same": lambda day, rain: 0.1,
        "follows the rain": lambda day, rain: 0.7 * rain + 0.1,
    }
    rows = [
        {
            "pickup_borough": borough,
            "pickup_date": date(2024, 1, day),
            "precipitation_inches": (rain := day % 4 / 7),
            "snowfall_inches": snowfall_fn(day, rain),
            "temp_avg_f": 30.0 + day,
            "demand_lift_pct": 5
            + 2 * rain
            - 30 * snowfall_fn(day, rain)
            + 0.5 * (30 + day),
        }
        for borough, snowfall_fn in snowfall_scenarios.items()
        for day in range(1, 10 if borough == "nine days" else 11)
    ]
    double_columns_ddl = ", ".join(
        f"{name} double"
        for name in (*regression.SLOPE_COLUMNS, regression.TARGET_COLUMN)
    )
    impact_df = make_df(
        spark, f"pickup_borough string, pickup_date date, {double_columns_ddl}", rows
    )
    fits_df = regression.fit_weather_regression(impact_df)
    expected = dict.fromkeys(snowfall_scenarios, (None,) * 4) | {
        "sound": pytest.approx((5, 2, -30, 0.5))
    }
    assert collect_by_key(fits_df, "pickup_borough", *fits_df.columns[3:]) == expected


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.001", 1.1), ("sf0.01", 1.0)])
def test_forecast_rmse_is_within_allowed_ratio_of_baseline(
    spark, samples, scale, allowed
):
    forecast_df = studies.demand_forecast(spark, str(samples / scale))
    zone_hours = (
        connect_duckdb(samples / scale)
        .sql(build_duckdb_sql("gold_zone_hour_demand"))
        .df()
    )
    baseline_keys = [
        "pickup_month",
        "pickup_day_of_week",
        "pickup_hour",
        "pickup_location_id",
    ]
    train, holdout = (
        split for _, split in zone_hours.groupby(zone_hours.pickup_date >= "2024-01-01")
    )
    baseline_means = holdout.join(
        train.groupby(baseline_keys).trip_count.mean().rename("usual"), on=baseline_keys
    ).usual
    baseline_error = baseline_means.fillna(train.trip_count.mean()) - holdout.trip_count

    errors = forecast.compute_forecast_errors(forecast_df).first()
    assert (
        errors.zone_hours
        == forecast_df.where("predicted_trip_count >= 1").count()
        == len(holdout)
    )
    assert errors.baseline_rmse == pytest.approx(np.sqrt((baseline_error**2).mean()))
    assert errors.model_rmse < allowed * errors.baseline_rmse


@pytest.mark.parametrize("zone", [140, 33], ids=["busy zone", "quiet zone"])
def test_forecast_is_robust_to_heavily_duplicated_trip(spark, sample, tmp_path, zone):
    for name in ("weather_readings", "sports_events", "venue_catchment"):
        shutil.copy(f"{sample}/{name}.parquet", tmp_path)
    add_to_extract(
        tmp_path, feeds.TRIPS, [make_trip("2023-06-14 04:10", origin=zone)] * 25_000
    )
    shutil.copy(f"{sample}/taxi_trips.parquet", tmp_path / "taxi_trips.parquet")
    errors = forecast.compute_forecast_errors(
        studies.demand_forecast(spark, str(tmp_path))
    ).first()
    assert errors.model_rmse < errors.baseline_rmse


def test_forecast_learns_weather_and_game_effects_without_data_leakage(spark, extracts):
    days = [date(2023, 1, 1) + timedelta(days=n) for n in range(500)]
    rainy_days = set(days[::3])
    game_days = set(days[::5])
    lake = Sandbox(
        spark,
        extracts(
            taxi_trips=[
                make_trip(f"{day} 22:{minute:02}")
                for day in days
                for minute in range(
                    10 * (1 + (day in rainy_days)) * (1 + (day in game_days))
                )
            ],
            weather_readings=[make_readings(day, PRCP=5.0)[0] for day in rainy_days],
            sports_events=[
                game(str(day), f"{day}T18:00:00-05:00") for day in game_days
            ],
        ),
        SETTINGS,
    )
    zone_hours_df = forecast.with_conditions(
        demand.zone_hour_demand_with_distinct_count(lake.read(tables.silver_trips)),
        lake.read(tables.silver_weather),
        games.build_hourly_buckets(lake.read(tables.silver_sports_events)),
        lake.read(tables.silver_venue_catchment),
    )
    cutoff_date = date(2024, 1, 1)
    forecast_df = forecast.backtest(zone_hours_df, cutoff_date)
    errors = forecast.compute_forecast_errors(forecast_df).first()
    assert errors.model_rmse < 0.7 * errors.baseline_rmse

    perturbed_count = F.when(
        F.col("pickup_date") < cutoff_date, F.col("trip_count")
    ).otherwise(1000)
    count_overrides = {
        "trip_count": perturbed_count,
        "distinct_trip_count": perturbed_count,
    }
    perturbed_forecast_df = forecast.backtest(
        zone_hours_df.withColumns(count_overrides), cutoff_date
    )
    expected = collect_by_key(forecast_df, "pickup_date", "predicted_trip_count")
    assert collect_by_key(
        perturbed_forecast_df, "pickup_date", "predicted_trip_count"
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("history", "expected"), [(0, (None, 1)), (1, (1, 1)), (3, (3, 3))]
)
def test_forecast_handles_empty_or_minimal_history(spark, extracts, history, expected):
    rows = [make_trip("2023-05-01 10:00")] * history + [make_trip(origin=999)]
    forecast_df = studies.demand_forecast(spark, extracts(taxi_trips=rows))
    (estimates,) = row_multiset(
        forecast_df, "baseline_trip_count", "predicted_trip_count"
    )
    assert estimates == pytest.approx(expected)


def test_model_does_not_underestimate_high_volume_zone(spark):
    zone_hours_df = spark.range(600).selectExpr(
        "date_add(DATE '2023-05-01', int(id % 3)) AS pickup_date",
        "5 AS pickup_month",
        "dayofweek(pickup_date) AS pickup_day_of_week",
        "18 AS pickup_hour",
        "id DIV 3 AS pickup_location_id",
        "if(id < 3, 1001, 1) AS trip_count",
        "trip_count AS distinct_trip_count",
        "'Rain' AS weather",
        "'none' AS game",
    )
    model = forecast.DemandModel.fit(
        zone_hours_df, forecast.ModelConfig(("zone_factor",), prior_days=1)
    )
    factors = collect_by_key(
        model.factors["zone_factor"], "pickup_location_id", "zone_factor"
    )
    assert model.mean_further_trips * factors[0] == pytest.approx(1000, rel=1e-3)


def test_catchment_discovery_reports_post_game_lift_outside_catchment(spark, extracts):
    # The post-game hours are 22:00, 23:00 and 00:00; the last falls on a day with no trip data.
    game_night = "2024-01-19 22:00"
    baseline_friday = "2024-01-26 22:00"
    trips = [make_trip(game_night, origin=2)] * 3 + [
        make_trip(baseline_friday, origin=2)
    ] * 2
    trips += [make_trip(game_night, origin=1), make_trip(baseline_friday, origin=3)]
    games_played = [
        game(),
        game("same night"),
        game("no service", "2024-01-05T19:00:00-05:00"),
    ]
    result_df = studies.venue_catchment_discovery(
        spark, extracts(taxi_trips=trips, sports_events=games_played)
    )
    assert collect_by_key(result_df, "zone_name", *result_df.columns[4:]) == {
        "Highmarket": ("primary", 2, 1, 0.5, 2, "Very High Increase"),
        "Docks": (None, 2, 3, 2.5, 1.2, "Moderate Increase"),
    }
