"""Tests for ride request streams across micro-batches, late data, failures and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest

from kerbflow import Sandbox
from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.plans import backfill, tables
from kerbflow.plans.daily import run_daily
from kerbflow.plans.live import LiveJob, compute_request_totals
from kerbflow.plans.notices import start_notice_stream
from kerbflow.plans.serving import publish_view
from kerbflow.queries.crosscheck import build_duckdb_sql
from kerbflow.sources import feeds
from kerbflow.sources.extracts import Extracts
from kerbflow.storage.folders import Folder, Versions
from kerbflow.streaming.sinks import await_termination
from tests.compare import assert_same_rows, row_multiset, connect_duckdb, collect_by_key
from tests.faults import reopen_lakehouse, stopped_at
from tests.rows import (
    SETTINGS,
    add_to_extract,
    parse_ts,
    deliver_file,
    make_df,
    request,
    make_trip,
)


def read_sample_rows(samples, name):
    return pq.read_table(samples / "sf0.001" / f"{name}.parquet").to_pylist()


def split_into_shuffled_batches(samples):
    rows = read_sample_rows(samples, "ride_requests")
    rows += [
        row | {"landed_at": row["landed_at"] - timedelta(days=3)} for row in rows[::5]
    ]
    random.Random(3).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def assert_matches_sql(lake, table, query_name):
    expected = (
        connect_duckdb(lake.inputs.folder)
        .sql(build_duckdb_sql(query_name))
        .to_arrow_table()
    )
    catalog_df = lake.spark.table(lake.sql_name(table)).select(expected.schema.names)
    assert_same_rows(drop_metadata_columns(lake.read(table)).toArrow(), expected)
    assert_same_rows(catalog_df.toArrow(), expected)


def wait_until(condition, job):
    deadline = time.monotonic() + 120
    while not condition():
        assert not job.done(), job.exception()
        assert time.monotonic() < deadline
        time.sleep(0.3)


@pytest.mark.parametrize(
    ("table", "name"),
    [
        (tables.live_window_counts, "stream_window_counts"),
        (tables.live_unique_requests, "stream_request_dedup"),
    ],
)
def test_merge_output_is_independent_of_order_batching_and_restarts(
    spark, samples, extracts, table, name
):
    folder = extracts()
    lake = Sandbox(spark, folder, SETTINGS)
    first_batch, second_batch, third_batch = split_into_shuffled_batches(samples)
    add_to_extract(folder, feeds.REQUESTS, first_batch)
    lake.catch_up(table)
    add_to_extract(folder, feeds.REQUESTS, second_batch)
    with stopped_at(Folder, "move_to"):
        lake.catch_up(table)
    with stopped_at(Versions, "remove_own"):
        lake.catch_up(table)
    add_to_extract(folder, feeds.REQUESTS, third_batch)
    lake.catch_up(table)
    assert_matches_sql(lake, table, name)


def test_live_job_output_is_independent_of_order_batching_and_restarts(
    spark, samples, extracts
):
    history = {
        feed.name: read_sample_rows(samples, feed.name) for feed in backfill.DAILY_FEEDS
    }
    folder = extracts(**history)
    lake = Sandbox(spark, folder, SETTINGS)
    for batch_index, rows in enumerate(split_into_shuffled_batches(samples)):
        add_to_extract(folder, feeds.REQUESTS, rows)
        if batch_index:
            with stopped_at(Sandbox, "rebuild", call=batch_index):
                LiveJob(lake).catch_up()
        LiveJob(lake).catch_up()
        assert_matches_sql(lake, tables.silver_ride_requests, "silver_ride_requests")
    for name in (
        "bronze_ride_requests",
        "live_demand_vs_baseline",
        "live_surge_alerts",
    ):
        assert_matches_sql(lake, tables.TABLES_BY_NAME[name], name)


def test_live_job_reads_trip_extract_only_in_first_batch(spark, extracts):
    folder = extracts(taxi_trips=[make_trip("2024-01-20 17:00")] * 4)
    lake = Sandbox(spark, folder, SETTINGS)
    for request_count in (1, 2, 3):
        add_to_extract(folder, feeds.REQUESTS, [request()])
        LiveJob(lake).catch_up()
        assert row_multiset(
            lake.read(tables.live_demand_vs_baseline), "demand_ratio"
        ) == {request_count: 1}
        Path(folder, "taxi_trips.parquet/0.parquet").write_text(
            "Made unreadable for the test."
        )


def test_emits_closed_windows_for_pre_epoch_requests(spark, extracts):
    event_times = ["0001-01-01T00:01:00", "1969-07-20T20:17:00", "2025-01-18T17:50:00"]
    lake = Sandbox(
        spark, extracts(ride_requests=[*map(request, event_times)]), SETTINGS
    )
    closed_windows = row_multiset(
        lake.catch_up(tables.live_closed_windows).selectExpr("string(window_start_ts)")
    )
    assert closed_windows == {"0001-01-01 00:00:00": 1, "1969-07-20 20:15:00": 1}


@pytest.mark.parametrize("stop_before_write", [None, 1, 2])
def test_emits_surge_notice_exactly_once_per_band_across_restarts(
    spark, extracts, stop_before_write
):
    lake = Sandbox(
        spark, extracts(taxi_trips=[make_trip("2024-01-20 17:00")] * 10), SETTINGS
    )
    await_termination(start_notice_stream(lake))
    batches = [["17:50", "17:51", "17:52"], ["18:00", "18:00"], ["18:30"]]
    for batch_index, arrival_times in enumerate(batches):
        lines = [
            request(landed_at=parse_ts(f"2025-01-18 {arrival_time}"))
            for arrival_time in arrival_times
        ]
        deliver_file(
            lake,
            feeds.REQUEST_FILES,
            f"{batch_index}.json",
            [*lines, request(zone=2), request(None)],
        )
        if stop_before_write:
            with stopped_at(Folder, "move_to", call=stop_before_write):
                await_termination(start_notice_stream(lake))
        await_termination(start_notice_stream(lake))
    notices_df = spark.table(lake.sql_name(tables.live_surge_notices))
    value_columns = (
        "raised_at",
        "live_request_count",
        "demand_ratio",
        "is_after_window",
    )
    assert collect_by_key(notices_df, "anomaly_band", *value_columns) == {
        "Elevated": (parse_ts("2025-01-18 17:52"), 3, 1.2, False),
        "Critical": (parse_ts("2025-01-18 18:00"), 5, 2.0, True),
    }


def test_late_request_updates_only_its_date_partition_without_streaming_state(
    spark, extracts
):
    folder = extracts(ride_requests=[request(), request("2024-06-01T08:00:00")])
    lake = Sandbox(spark, folder, SETTINGS)
    lake.catch_up(tables.live_window_counts)
    add_to_extract(folder, feeds.REQUESTS, [request("2024-06-01T08:14:59")])
    stream = lake.start(tables.live_window_counts)
    stream.awaitTermination()
    assert stream.lastProgress.stateOperators == []
    counts_table = lake.storage(tables.live_window_counts)
    assert row_multiset(
        counts_table.read(), "request_count", "estimated_fare_total"
    ) == {(1, 10): 1, (2, 20): 1}
    assert counts_table.manifest().partitions == {"2025-01-18": 2, "2024-06-01": 3}
    assert len(counts_table.read().inputFiles()) == 2


def test_dedup_keeps_earliest_delivery_when_processed_out_of_order(spark, extracts):
    folder = extracts(ride_requests=[request(), request(), request(request_id=None)])
    lake = Sandbox(spark, folder, SETTINGS)
    lake.catch_up(tables.live_unique_requests)
    earlier_ts = parse_ts("2024-06-01")
    earlier_deliveries = [
        request(None, 5, landed_at=earlier_ts),
        request(zone=7, landed_at=earlier_ts),
    ]
    add_to_extract(folder, feeds.REQUESTS, earlier_deliveries)
    deduplicated_df = lake.catch_up(tables.live_unique_requests)
    assert row_multiset(
        deduplicated_df, "landed_at", "pickup_location_id", "delivery_count"
    ) == {(earlier_ts, 7, 4): 1}


def test_window_is_emitted_once_when_ten_minute_watermark_reaches_its_end(
    spark, extracts
):
    folder = extracts()
    lake = Sandbox(spark, folder, SETTINGS)

    def process_batch(*event_times):
        add_to_extract(
            folder,
            feeds.REQUESTS,
            [request(f"2024-03-10T{event_time}") for event_time in event_times],
        )
        stream = lake.start(tables.live_closed_windows)
        stream.awaitTermination()
        counts = collect_by_key(
            lake.read(tables.live_closed_windows), "window_start_ts", "request_count"
        )
        open_window_count = stream.lastProgress.stateOperators[0].numRowsTotal
        return {
            f"{start:%H:%M}": count for start, count in counts.items()
        }, open_window_count

    assert process_batch("02:00:00", "02:24:59") == ({}, 2)
    assert process_batch("02:14:59", "02:25:00") == ({"02:00": 2}, 1)
    assert process_batch("02:01:00", "02:29:00", "03:00:00") == (
        {"02:00": 2, "02:15": 3},
        1,
    )


@pytest.fixture
def built_lake(spark, lake, extracts):
    history = [make_trip(f"2024-01-20 17:0{minute}") for minute in range(4)]
    backfill.land_extracts(lake, Extracts(spark, extracts(taxi_trips=history)))
    run_daily(lake)
    return lake


def test_continuous_job_processes_files_as_they_land(spark, built_lake):
    lake, stop_event = built_lake, Event()

    def get_request_counts(view):
        return row_multiset(
            spark.table(f"{lake.namespaces.serving}.{view}"), "live_request_count"
        )

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            LiveJob(lake).run_continuously, timedelta(seconds=1), stop_event
        )
        try:
            wait_until(lake.storage(tables.live_surge_alerts).entry.exists, job)
            publish_view(lake, "view_live_demand")
            publish_view(lake, "view_live_surge_alerts")
            deliver_file(
                lake, feeds.REQUEST_FILES, "1.json", [request(), "not a request"]
            )
            wait_until(lambda: get_request_counts("view_live_demand") == {1: 1}, job)
            deliver_file(lake, feeds.REQUEST_FILES, "2.json", [request(), request()])
            wait_until(
                lambda: get_request_counts("view_live_surge_alerts") == {3: 1}, job
            )
        finally:
            stop_event.set()
    job.result()
    assert spark.streams.active == []
    enriched_df = spark.table(lake.sql_name(tables.silver_ride_requests))
    assert row_multiset(enriched_df, "event_date", "pickup_zone") == {
        (date(2025, 1, 18), "Highmarket"): 3
    }
    assert row_multiset(lake.read(tables.bronze_ride_requests), "_rescued") == {
        None: 3,
        "not a request": 1,
    }

    lake_two_days_later = reopen_lakehouse(
        lake, settings=replace(SETTINGS, as_of=parse_ts("2025-01-20 18:00"))
    )
    LiveJob(lake_two_days_later).catch_up()
    assert collect_by_key(
        compute_request_totals(lake_two_days_later), "table_name", "request_count"
    ) == {
        "bronze_ride_requests": 3,
        "silver_ride_requests": 3,
        "live_demand_vs_baseline": 0,
        "live_surge_alerts": 0,
    }


def test_continuous_job_reloads_rebuilt_zone_table(spark, built_lake):
    lake, stop_event = built_lake, Event()
    enriched_table = lake.storage(tables.silver_ride_requests)

    def get_active_run_ids():
        return {query.runId for query in spark.streams.active}

    def get_zone_counts():
        return enriched_table.exists() and row_multiset(
            enriched_table.read(), "pickup_zone"
        )

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            LiveJob(lake).run_continuously, timedelta(seconds=1), stop_event
        )
        try:
            deliver_file(lake, feeds.REQUEST_FILES, "1.json", [request()])
            wait_until(
                lambda: get_zone_counts() == {"Highmarket": 1}
                and len(get_active_run_ids()) == 3,
                job,
            )
            initial_run_ids = get_active_run_ids()
            daily_lake = reopen_lakehouse(lake)
            renamed_zones = [{"locationid": 1, "zone_name": "Newmarket"}]
            backfill.land(
                daily_lake,
                feeds.ZONES,
                make_df(spark, feeds.ZONES.schema, renamed_zones),
            )
            daily_lake.ingest(tables.bronze_zones)
            daily_lake.rebuild(tables.silver_zones)
            wait_until(lambda: len(get_active_run_ids() - initial_run_ids) == 3, job)
            deliver_file(lake, feeds.REQUEST_FILES, "2.json", [request()])
            wait_until(
                lambda: get_zone_counts() == {"Highmarket": 1, "Newmarket": 1}, job
            )
        finally:
            stop_event.set()
    job.result()
    LiveJob(lake).catch_up()
    demand_df = lake.read(tables.live_demand_vs_baseline)
    assert row_multiset(demand_df, "pickup_zone", "live_request_count") == {
        ("Newmarket", 2): 1
    }


def test_stream_failure_terminates_continuous_job(spark, extracts):
    lake = Sandbox(spark, extracts(ride_requests=[request()]), SETTINGS)
    with stopped_at(type(lake.storage(tables.live_window_counts)), "merge"):
        LiveJob(lake, boards=[]).run_continuously(timedelta(seconds=1))
    assert spark.streams.active == []
