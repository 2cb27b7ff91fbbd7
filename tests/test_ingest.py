"""Tests for exactly-once file ingestion across schema changes and interrupted runs."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.plans import backfill, tables
from kerbflow.plans.monthly import merge_new_deliveries
from kerbflow.sources import feeds
from kerbflow.storage.catalog import CatalogEntry
from kerbflow.storage.folders import Folder
from tests.compare import row_multiset, collect_by_key
from tests.faults import reopen_lakehouse, stopped_at
from tests.rows import (
    make_arrow_table,
    deliver_file,
    make_df,
    game,
    local_path,
    make_readings,
    make_trip,
)

# Inject failures just before and just after a table version is published.
FAILURE_POINTS = [(Folder, "move_to"), (CatalogEntry, "point_at")]


def write_trip_file(lake, month, rows, name="trips.parquet"):
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(feeds.TRIPS.schema, rows)
    )
    path = (
        local_path(lake.landing.folder_of(feeds.TRIPS))
        / f"year=2024/month={month:02}"
        / name
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.select([c for c in table.column_names if not c.startswith("file_")]), path
    )
    return path


def test_appends_only_new_files_and_records_source_metadata(lake):
    first_file = write_trip_file(lake, 1, [make_trip(), make_trip()])
    (ingested_at,) = row_multiset(lake.ingest(tables.bronze_trips), "_ingest_ts")
    assert reopen_lakehouse(lake).ingest(tables.bronze_trips).count() == 2

    late_file = write_trip_file(lake, 2, [make_trip()], name="part [1] of {2}.parquet")
    os.utime(late_file, (1e9, 1e9))
    bronze_df = reopen_lakehouse(lake).ingest(tables.bronze_trips)
    assert row_multiset(bronze_df, "file_year", "file_month") == {
        (2024, 1): 2,
        (2024, 2): 1,
    }
    for row in bronze_df.filter("file_month = 1").collect():
        assert (
            row._source_file.endswith(str(first_file)) and row._ingest_ts == ingested_at
        )


@pytest.mark.parametrize("table", [tables.bronze_trips, tables.bronze_weather])
def test_backfill_can_be_ingested_one_year_at_a_time(spark, lake, table):
    days = ["2022-05-01", "2022-11-01", "2023-01-01", "2024-01-01"]
    rows = [make_trip(day) | make_readings(day, PRCP=1.0)[0] for day in days]
    counts = []

    def ingest():
        counts.append(lake.ingest(table).count())

    backfill.land(
        lake, table.feed, make_df(spark, table.feed.schema, rows), between_years=ingest
    )
    ingest()
    assert counts == [2, 3, 4]


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_ingestion_resumes_without_data_loss_or_duplicates(
    spark, lake, stop
):
    for month in (1, 2):
        write_trip_file(lake, month, [make_trip()])
        with stopped_at(*stop):
            reopen_lakehouse(lake).ingest(tables.bronze_trips)
        write_trip_file(lake, month + 10, [make_trip()])
        reopen_lakehouse(lake).ingest(tables.bronze_trips)
    catalog_df = spark.table(lake.sql_name(tables.bronze_trips))
    assert row_multiset(catalog_df, "file_month") == {1: 1, 2: 1, 11: 1, 12: 1}


@pytest.mark.parametrize("in_one_run", [False, True])
def test_handles_added_dropped_and_retyped_columns(spark, lake, in_one_run):
    batches = [
        {"VendorID": pa.array([1], pa.int32()), "passenger_count": [2.0]},
        {"vendorid": [2], "passenger_count": [3], "Airport_fee": [1.75]},
        {"vendorid": [3], "passenger_count": [1.5]},
        {"vendorid": [4], "passenger_count": ["two"], "airport_fee": [2]},
    ]
    for month, columns in enumerate(batches, start=1):
        write_trip_file(lake, month, pa.table(columns))
        if not in_one_run or month == len(batches):
            lake.ingest(tables.bronze_trips)
    catalog_df = spark.table(lake.sql_name(tables.bronze_trips))
    assert collect_by_key(
        catalog_df, "vendorid", "passenger_count", "airport_fee", "_rescued"
    ) == {
        1: (2, None, None),
        2: (3, 1.75, None),
        3: (1, None, '{"passenger_count":1.5}'),
        4: (None, 2.0, '{"passenger_count":"two"}'),
    }


def test_reads_conflicting_column_types_within_partition(lake):
    write_trip_file(lake, 1, pa.table({"passenger_count": [2.0]}), "a.parquet")
    write_trip_file(lake, 1, pa.table({"passenger_count": [3]}), "b.parquet")
    write_trip_file(lake, 2, pa.table({"passenger_count": [4]}))
    trips_df = lake.landing.trips_of(lake.landing.trip_months())
    assert row_multiset(trips_df, "file_month", "passenger_count") == {
        (1, 2): 1,
        (1, 3): 1,
        (2, 4): 1,
    }


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_new_json_fields_become_typed_columns(spark, lake, stop):
    records = [
        {"station": "A"},
        {
            "station": "B",
            "wind m.s": 2.5,
            "checked": True,
            "site": {"floor": 2},
            "later": None,
        },
        {"station": "C", "later": 7},
    ]
    for index, record in enumerate(records):
        deliver_file(lake, feeds.WEATHER, f"{index}.json", [record])
        with stopped_at(*stop):
            reopen_lakehouse(lake).ingest(tables.bronze_weather)
        reopen_lakehouse(lake).ingest(tables.bronze_weather)
    catalog_df = spark.table(lake.sql_name(tables.bronze_weather))
    assert collect_by_key(
        catalog_df, "station", "`wind m.s`", "checked", "site", "later", "_ingest_batch"
    ) == {
        "A": (None, None, None, None, 0),
        "B": (2.5, True, '{"floor": 2}', None, 1),
        "C": (None, None, None, 7, 2),
    }


@pytest.mark.parametrize("in_one_run", [False, True])
def test_csv_columns_are_matched_by_header(lake, in_one_run):
    batches = [
        ["locationid,borough,zone_name,service_zone", "1,A,One,Core"],
        ["LocationID,area,borough,label", '2,1.5,B," a, ""b"""', "two,2,C,"],
        [],
    ]
    for index, lines in enumerate(batches):
        deliver_file(lake, feeds.ZONES, f"list {index}.csv", lines)
        if not in_one_run:
            lake.ingest(tables.bronze_zones)
    bronze_df = lake.ingest(tables.bronze_zones)
    assert collect_by_key(
        bronze_df, "borough", "locationid", "zone_name", "area", "label", "_rescued"
    ) == {
        "A": (1, "One", None, None, None),
        "B": (2, None, 1.5, ' a, "b"', None),
        "C": (None, None, 2, None, "two,2,C,"),
    }


def test_csv_round_trip_preserves_strings(spark, lake):
    texts = [
        None,
        "",
        " padded ",
        "N/A",
        "null",
        'a, "b"',
        "back\\slash\\",
        "two\nlines",
        "#É",
    ]
    texts += ["two\r\nlines", "\0", "\ufeff", "long" * 20_000]
    zones = [
        {"locationid": n, "borough": text, "service_zone": text}
        for n, text in enumerate(texts)
    ]
    source_df = make_df(spark, feeds.ZONES.schema, zones)
    backfill.land(lake, feeds.ZONES, source_df)
    lake.ingest(tables.bronze_zones)
    assert row_multiset(
        drop_metadata_columns(lake.ingest(tables.bronze_zones))
    ) == row_multiset(source_df)


def test_malformed_record_is_stored_in_rescued_column(lake):
    # The truncated JSON line is synthetic test data.
    deliver_file(
        lake, feeds.WEATHER, "2024.json", [*make_readings(PRCP=1.0), '{"station": "B']
    )
    bronze_df = lake.ingest(tables.bronze_weather)
    assert row_multiset(bronze_df, "station", "_rescued") == {
        ("A", None): 1,
        (None, '{"station": "B'): 1,
    }


def test_overwritten_file_requires_full_refresh(lake):
    def ingest_event_ids(**options):
        return row_multiset(
            reopen_lakehouse(lake).ingest(tables.bronze_sports_events, **options),
            "event_id",
        )

    deliver_file(lake, feeds.SCHEDULE, "schedule.json", [game("old")])
    assert ingest_event_ids() == {"old": 1}
    deliver_file(lake, feeds.SCHEDULE, "schedule.json", [game("new")])
    with stopped_at(Folder, "move_to"):
        ingest_event_ids(full_refresh=True)
    assert ingest_event_ids() == {"old": 1}
    assert ingest_event_ids(full_refresh=True) == {"new": 1}
    assert ingest_event_ids() == {"new": 1}


def test_new_snapshot_replaces_bronze_table(spark, lake):
    assert lake.ingest(tables.bronze_sports_events).count() == 0
    for ids in (["a", "b"], ["b", "c"]):
        backfill.land(
            lake,
            feeds.SCHEDULE,
            make_df(spark, feeds.SCHEDULE.schema, [*map(game, ids)]),
        )
        assert row_multiset(
            lake.ingest(tables.bronze_sports_events), "event_id"
        ) == dict.fromkeys(ids, 1)


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_monthly_merges_count_each_delivery_once(spark, lake, stop):
    december_trip = make_trip("2023-12-31 23:00")
    first_file = write_trip_file(lake, 1, [make_trip(minutes=10), december_trip])
    assert merge_new_deliveries(lake) == [(2024, 1)]

    first_file.write_text("A merged delivery is not read again, so this does no harm.")
    write_trip_file(
        lake, 1, [make_trip(minutes=10), december_trip], name="sent again.parquet"
    )
    write_trip_file(
        lake,
        2,
        [make_trip(minutes=20), make_trip(minutes=30), make_trip("2024-02-01 07:00")],
    )
    with stopped_at(*stop):
        merge_new_deliveries(reopen_lakehouse(lake))
    merge_new_deliveries(reopen_lakehouse(lake))
    assert merge_new_deliveries(reopen_lakehouse(lake)) == []

    catalog_df = spark.table(lake.sql_name(tables.gold_zone_hour_merged))
    columns = (
        "trip_count",
        "total_revenue_amount",
        "avg_trip_duration_minutes",
        "delivery_count",
    )
    assert collect_by_key(catalog_df, "pickup_hour", *columns) == {
        23: (1, 12, 10, 1),
        18: (3, 36, 20, 2),
        7: (1, 12, 10, 1),
    }
    assert (
        lake.storage(tables.gold_zone_hour_merged).manifest().partitions["2023-12-01"]
        == 1
    )
