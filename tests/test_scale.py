"""Tests for query plan and file layout properties that only matter at scale."""

import re
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from kerbflow import Sandbox
from kerbflow.functions.bookkeeping import drop_metadata_columns
from kerbflow.functions.json_text import infer_field_types
from kerbflow.operators import layout
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.plans import backfill, tables
from kerbflow.queries import bronze, gold, live, quality, silver, studies
from kerbflow.queries.crosscheck import build_duckdb_sql
from kerbflow.session import get_shared_folder
from kerbflow.sources import feeds, request_files, weather_files
from tests.compare import assert_same_rows, row_multiset, connect_duckdb
from tests.rows import (
    SETTINGS,
    add_to_extract,
    parse_ts,
    make_df,
    local_path,
    request,
    make_trip,
)
from tests.settings import configured

TRIP_DERIVED_TABLES = [
    tables.silver_trips,
    tables.gold_demand_baseline,
    tables.gold_weather_impact,
    tables.gold_event_trend,
    tables.gold_event_od_flows,
    tables.live_surge_alerts,
]


@pytest.fixture
def sandbox(spark, samples):
    return Sandbox(spark, str(samples / "sf0.001"), SETTINGS)


def get_executed_plan(df) -> list[str]:
    """Execute ``df`` and return the lines of its final physical plan, after AQE."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0].splitlines()


def find_trip_scans(plan):
    return [line for line in plan if "FileScan" in line and "taxi_trips" in line]


def find_trip_scan_paths(node) -> list[list[str]]:
    """Return the operator names on the path from each trip scan up to ``node``."""
    children = [node.children().apply(n) for n in range(node.children().size())]
    if not children:
        return [[node.nodeName()]] if "taxi_trips" in node.toString() else []
    return [
        [*path, node.nodeName()]
        for child in children
        for path in find_trip_scan_paths(child)
    ]


@pytest.mark.parametrize("table", TRIP_DERIVED_TABLES, ids=lambda table: table.name)
def test_trip_plans_use_single_scan_predicate_pushdown_and_equi_joins(sandbox, table):
    plan = get_executed_plan(sandbox.read(table))
    (scan,) = find_trip_scans(plan)
    assert "GreaterThan(trip_distance,0.0)" in scan
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython", "".join(plan)
    )
    if table != tables.silver_trips:
        assert "tip_amount" not in scan and "sha2" not in "".join(plan)


@pytest.mark.parametrize(
    "query",
    [
        quality.dq_trip_funnel,
        quality.dq_trip_deliveries,
        quality.dq_baseline_by_daypart,
        quality.dq_weather_impact_by_condition,
        quality.dq_event_trend_by_phase,
        quality.dq_od_by_window,
        studies.demand_baseline_zero_filled,
        studies.event_trend_exact_buckets,
    ],
)
def test_report_scans_trips_once_and_skips_unused_zone_join(spark, sandbox, query):
    plan = get_executed_plan(query(spark, sandbox))
    assert len(find_trip_scans(plan)) == 1
    assert "taxi_zones" not in "".join(plan)


def test_cleaning_does_not_shuffle_trips(sandbox):
    plan = get_executed_plan(sandbox.read(tables.silver_trips))
    downstream_operators = plan[: plan.index(find_trip_scans(plan)[0])]
    assert "Exchange" not in "".join(downstream_operators)


@pytest.mark.parametrize(
    "query",
    [
        quality.dq_od_top_flows,
        quality.dq_event_trend_by_phase,
        quality.dq_weather_impact_by_condition,
        quality.dq_clean_trip_profile,
        quality.dq_repeated_trip_ids,
        quality.dq_reversed_charges,
        studies.event_lift_game_free,
        studies.event_trend_exact_buckets,
        studies.approx_distinct_trips,
        studies.surge_episodes,
    ],
)
def test_trips_are_partially_aggregated_before_first_shuffle(spark, samples, query):
    """Check the initial plan, because AQE cannot undo a shuffle that has already started."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        adaptive_plan = (
            query(spark, str(samples / "sf0.1"))._jdf.queryExecution().executedPlan()
        )
    (path,) = find_trip_scan_paths(adaptive_plan.initialPlan())
    assert path[path.index("Exchange") - 1].endswith("Aggregate"), path


@pytest.mark.parametrize("table", TRIP_DERIVED_TABLES, ids=lambda table: table.name)
def test_lookup_joins_do_not_require_broadcast(spark, sandbox, table):
    expected = (
        connect_duckdb(sandbox.inputs.folder)
        .sql(build_duckdb_sql(table.name))
        .to_arrow_table()
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = sandbox.read(table)
        assert "Broadcast" not in "".join(get_executed_plan(result_df))
        assert_same_rows(result_df.toArrow(), expected)


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(spark, max_bytes, is_broadcast):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = spark.range(1000).join(
            broadcast_if_small(spark.range(100), max_bytes), "id"
        )
        assert ("Broadcast" in "".join(get_executed_plan(joined_df))) == is_broadcast
        assert joined_df.count() == 100


def test_json_and_timestamps_are_parsed_once_per_plan(sandbox):
    files_df = sandbox.inputs.request_files()
    pages_df = sandbox.inputs.read(feeds.WEATHER_PAGES)
    for df in (
        request_files.parse_request_fields(
            request_files.explode_lines(files_df)
        ).filter("_rescued IS NULL"),
        request_files.parse_lines(files_df).filter("NOT is_malformed"),
        infer_field_types(request_files.explode_lines(files_df)),
    ):
        plan = "".join(get_executed_plan(df))
        assert plan.count("from_json(") == plan.count("FileScan") == 1

    plan = "".join(get_executed_plan(weather_files.extract_readings(pages_df, [2025])))
    _, typed_parse, fallback_parse = plan.split("from_json(")
    assert "coalesce(transform(array(from_json(" in plan
    assert "VariantType" not in typed_parse and "VariantType" in fallback_parse

    assert (
        "".join(get_executed_plan(tables.counts_in_horizon(sandbox))).count("RLIKE(")
        == 1
    )


def test_large_request_file_is_parsed_in_parallel(spark, extracts, monkeypatch):
    monkeypatch.setattr(request_files, "LINES_PER_RUN", 20)
    line_counts = {"small": 10, "large": 2_000}
    files = [
        {
            "file_name": name,
            "body": "".join(f'{{"passenger_count": {n}}}\n' for n in range(line_count)),
        }
        for name, line_count in line_counts.items()
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        lines_df = bronze.bronze_request_files(spark, extracts(request_files=files))
    assert (
        row_multiset(lines_df.filter("line_no = passenger_count + 1"), "file_name")
        == line_counts
    )
    output_files_df = lines_df.selectExpr("file_name", "input_file_name()").distinct()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert row_multiset(output_files_df, "file_name") == {
        "small": 1,
        "large": shuffle_partitions,
    }


def test_clustering_preserves_rows_and_keeps_each_group_in_one_file(spark, sandbox):
    groups_df = silver.trips_clustered_layout(spark, sandbox)
    stored_df = sandbox.read(tables.silver_trips)
    expected_trips = connect_duckdb(sandbox.inputs.folder).sql(
        build_duckdb_sql("silver_trips")
    )
    assert_same_rows(
        drop_metadata_columns(stored_df).toArrow(), expected_trips.to_arrow_table()
    )
    agg_exprs = "count(*) AS trip_count, sum(total_amount) AS total_revenue, 1::BIGINT AS file_count"
    expected_groups = expected_trips.aggregate(
        f"pickup_date, pickup_borough, {agg_exprs}"
    )
    assert_same_rows(groups_df.toArrow(), expected_groups.to_arrow_table())


@pytest.mark.parametrize(
    "table",
    [tables.silver_trips, tables.gold_zone_hour_rollup, tables.gold_weather_impact],
    ids=lambda table: table.name,
)
def test_date_and_borough_filter_uses_data_skipping_on_daily_tables(
    spark, sandbox, table
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sandbox.rebuild(table)
    catalog_df = spark.table(sandbox.sql_name(table))
    filtered_df = catalog_df.filter(
        "pickup_date = '2024-01-19' AND pickup_borough = 'Aldermoor'"
    )
    assert "EqualTo(pickup_borough,Aldermoor)" in "".join(
        get_executed_plan(filtered_df)
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()

    keys_per_file = [
        pq.ParquetFile(file).read(layout.CLUSTER_KEY)
        for file in local_path(sandbox.storage(table).folder).glob("*/*.parquet")
    ]
    sort_order = [(name, "ascending") for name in layout.CLUSTER_KEY]
    assert all(
        keys.equals(keys.sort_by(sort_order, null_placement="at_start"))
        for keys in keys_per_file
    )
    matching_files = [
        keys
        for keys in keys_per_file
        if date(2024, 1, 19) in keys["pickup_date"].to_pylist()
    ]
    assert len(matching_files) <= len(keys_per_file) / 2
    assert (
        0
        < scan.metrics().apply("numOutputRows").value()
        <= sum(map(len, matching_files))
    )


def test_zone_hour_distinct_count_scans_trips_once(spark, sandbox):
    assert (
        len(
            find_trip_scans(
                get_executed_plan(gold.gold_zone_hour_demand(spark, sandbox))
            )
        )
        == 1
    )


def test_reversed_charges_shuffles_only_refund_candidates(spark, sandbox):
    adaptive_plan = (
        quality.dq_reversed_charges(spark, sandbox)._jdf.queryExecution().executedPlan()
    )
    (path,) = find_trip_scan_paths(adaptive_plan.initialPlan())
    assert "BroadcastHashJoin" in path[: path.index("Exchange")]


def test_landing_unsorted_trips_writes_one_file_per_small_month(spark, lake):
    trips_df = make_df(
        spark, feeds.TRIPS.schema, [make_trip(file_month=1 + n % 3) for n in range(90)]
    )
    backfill.land(lake, feeds.TRIPS, trips_df.repartition(8))
    assert len(list(local_path(lake.landing.folder).rglob("*.parquet"))) == 3


def test_clustering_spreads_skewed_duplicate_trips_across_partitions(spark, extracts):
    low_volume_trips = [
        make_trip("2024-01-01 10:00", origin=zone) for zone in (1, 2, 999)
    ]
    folder = extracts(taxi_trips=low_volume_trips)
    for _ in range(8):
        add_to_extract(folder, feeds.TRIPS, [make_trip()] * 5_000)
    with configured(spark, {"spark.sql.files.minPartitionNum": 16}):
        trips_df = Sandbox(spark, folder, SETTINGS).read(tables.silver_trips)
        clustered_df = layout.cluster_trips(trips_df, rows_per_file=10_000)
        partition_counts = row_multiset(
            clustered_df.selectExpr("pickup_date", "spark_partition_id()")
        )
    assert Counter(
        (day, row_count) for (day, _), row_count in partition_counts.items()
    ) == {
        (date(2024, 1, 1), 3): 1,
        (date(2024, 1, 19), 10_000): 4,
    }


def test_request_dedup_writes_one_file_for_low_volume_day(spark, extracts):
    folder = extracts(ride_requests=[request(request_id=str(n)) for n in range(100)])
    assert len(live.stream_request_dedup(spark, folder).inputFiles()) == 1


def test_request_dedup_uses_rocksdb_state_and_rewrites_only_affected_hour(
    spark, extracts
):
    hourly_requests = [
        request(request_id=str(hour), landed_at=parse_ts(f"2025-01-18 {hour:02}:30"))
        for hour in range(9)
    ]
    lake = Sandbox(spark, extracts(ride_requests=hourly_requests), SETTINGS)
    files_before = set(lake.catch_up(tables.live_unique_requests).inputFiles())
    add_to_extract(
        lake.inputs.folder,
        feeds.REQUESTS,
        [hourly_requests[-1] | {"request_id": "new"}],
    )
    stream = lake.start(tables.live_unique_requests)
    stream.awaitTermination()
    assert "rocksdbSstFileSize" in stream.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert (
        len(files_before & set(lake.read(tables.live_unique_requests).inputFiles()))
        == 8
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
