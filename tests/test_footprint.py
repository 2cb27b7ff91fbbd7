"""Tests for shuffle and storage size per row. All data is synthetic."""

from datetime import timedelta
from random import Random

import pyarrow.parquet as pq

from kerbflow import Sandbox
from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.plans import backfill, tables
from kerbflow.sources import feeds, trip_files
from tests.compare import assert_same_rows, row_multiset
from tests.rows import SETTINGS, parse_ts, make_df, local_path, make_trip
from tests.traffic import measured


def generate_varied_trips(count):
    rng, rows = Random(1), []
    for _ in range(count):
        pickup_ts = parse_ts("2024-01-01 00:00") + timedelta(
            seconds=rng.randrange(30 * 86_400)
        )
        fare = rng.randrange(6, 120) / 2
        tip = rng.randrange(900) / 100
        overrides = {
            "tpep_pickup_datetime": pickup_ts,
            "tpep_dropoff_datetime": pickup_ts
            + timedelta(seconds=rng.randrange(120, 3_000)),
            "trip_distance": rng.randrange(1, 1_500) / 100,
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": round(fare + tip, 2),
        }
        rows.append(make_trip(origin=rng.randrange(1, 200)) | overrides)
    return rows


def get_total_file_size(folder, pattern):
    return sum(file.stat().st_size for file in local_path(folder).rglob(pattern))


def test_clustered_write_limits_shuffle_bytes_and_preserves_rows(spark, extracts):
    lake = Sandbox(spark, extracts(taxi_trips=generate_varied_trips(20_000)), SETTINGS)
    expected = drop_metadata_columns(lake.read(tables.silver_trips)).toArrow()
    with measured(spark) as metrics:
        stored_df = lake.rebuild(tables.silver_trips)
    assert_same_rows(drop_metadata_columns(stored_df).toArrow(), expected)
    assert metrics.shuffled_bytes < 35 * 20_000


def test_trip_id_compresses_close_to_32_byte_digest_size(spark, extracts):
    lake = Sandbox(spark, extracts(taxi_trips=generate_varied_trips(5_000)), SETTINGS)
    assert lake.rebuild(tables.silver_trips).count() == 5_000
    files = local_path(lake.storage(tables.silver_trips).folder).rglob("*.parquet")
    column_chunks = [pq.read_metadata(file).row_group(0).column(0) for file in files]
    assert {chunk.path_in_schema for chunk in column_chunks} == {"trip_id"}
    assert sum(chunk.total_compressed_size for chunk in column_chunks) < 40 * 5_000


def test_landing_shuffles_only_fragmented_months(spark, lake, monkeypatch):
    monkeypatch.setattr(trip_files, "MIN_FILE_ROWS", 50)
    months = [*[1] * 50, *[2] * 60, 3, *[2] * 79, 3, 3]
    rows = make_df(
        spark, feeds.TRIPS.schema, [make_trip(file_month=month) for month in months]
    ).collect()
    trips_rdd = spark.sparkContext.parallelize([rows[:111], rows[111:]], 2).flatMap(
        list
    )
    trips_df = spark.createDataFrame(trips_rdd, feeds.TRIPS.schema)
    with measured(spark) as metrics:
        backfill.land(lake, feeds.TRIPS, trips_df)
    rows_per_file = row_multiset(
        lake.landing.records(feeds.TRIPS).selectExpr("month", "input_file_name()")
    )
    row_counts = sorted((month, count) for (month, _), count in rows_per_file.items())
    assert row_counts == [(1, 50), (2, 60), (2, 79), (3, 3)]
    assert metrics.shuffled_rows < 20


def test_clustered_write_computes_trip_ids_after_sort(spark, extracts):
    lake = Sandbox(spark, extracts(taxi_trips=[make_trip()]), SETTINGS)
    plan = (
        tables.silver_trips.clustered(lake)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    post_sort_plan, _, pre_sort_plan = plan.partition("Sort [")
    assert "sha2" in post_sort_plan and pre_sort_plan and "sha2" not in pre_sort_plan


def test_landed_weather_avoids_per_row_field_name_overhead(spark, lake):
    base_reading = {"obs_date": "2024-01-19T00:00:00", "datatype": "TMAX"}
    rows = [
        base_reading | {"station": f"S{n}", "obs_value": float(n % 40)}
        for n in range(5_000)
    ]
    backfill.land(lake, feeds.WEATHER, make_df(spark, feeds.WEATHER.schema, rows))
    assert (
        get_total_file_size(lake.landing.folder_of(feeds.WEATHER), "part-*")
        < 15 * 5_000
    )
    assert row_multiset(
        lake.ingest(tables.bronze_weather), "obs_value"
    ) == dict.fromkeys(range(40), 125)
