"""Tests for the daily batch, serving views and CLI, using an isolated lakehouse."""

import json
import logging
from uuid import uuid4

import pytest

from kerbflow import Namespaces, cli
from kerbflow.plans import backfill, tables
from kerbflow.plans.daily import run_daily
from kerbflow.plans.glossary import COLUMN_COMMENTS
from kerbflow.plans.inventory import describe_storage
from kerbflow.plans.live import OPTIONAL_STREAMS
from kerbflow.plans.reconciliation import reconcile_trips
from kerbflow.plans.serving import VIEWS, publish_view
from kerbflow.sources import feeds
from kerbflow.sources.extracts import Extracts
from kerbflow.storage.folders import Folder
from tests.compare import row_multiset
from tests.faults import reopen_lakehouse, stopped_at
from tests.rows import (
    ZONES,
    add_to_extract,
    parse_ts,
    deliver_file,
    make_df,
    game,
    local_path,
    make_readings,
    request,
    make_trip,
)

EXPECTED_ROW_COUNTS = {
    "bronze_trips": 3,
    "bronze_zones": 3,
    "bronze_weather": 2,
    "bronze_sports_events": 1,
    "silver_zones": 3,
    "silver_trips": 2,
    "quarantine_trips": 1,
    "silver_weather": 1,
    "silver_sports_events": 1,
    "silver_venue_catchment": 2,
    "gold_zone_hour_rollup": 2,
    "gold_borough_day_rollup": 1,
    "gold_demand_baseline": 2,
    "gold_weather_impact": 2,
    "gold_event_trend": 20,
    "gold_event_od_flows": 1,
}


@pytest.fixture
def inputs(extracts):
    return extracts(
        taxi_trips=[make_trip(), make_trip("2024-01-19 22:00"), make_trip(minutes=0)],
        weather_readings=make_readings(PRCP=1.0, SNOW=0.0),
        sports_events=[game()],
        ride_requests=[request(request_id="extracted")],
    )


@pytest.fixture
def landed(spark, lake, inputs):
    backfill.land_extracts(lake, Extracts(spark, inputs))
    return lake


def get_row_counts(reports):
    return {report.table.name: report.row_count for report in reports}


def test_daily_run_writes_registers_and_reports_all_tables(spark, landed, caplog):
    with caplog.at_level(logging.INFO, "kerbflow"):
        assert get_row_counts(run_daily(landed)) == EXPECTED_ROW_COUNTS
    assert "Kept 2 of 3 raw trips" in caplog.text
    assert "{'pickup_borough': 'Aldermoor', 'trip_count': 2}" in caplog.text

    rerun_reports = run_daily(reopen_lakehouse(landed))
    assert get_row_counts(rerun_reports) == EXPECTED_ROW_COUNTS
    for details in describe_storage(
        landed, (report.table for report in rerun_reports)
    ).collect():
        table = tables.TABLES_BY_NAME[details.table_name]
        df = spark.table(f"{landed.namespace(table.layer)}.{table.name}")
        files = list(local_path(Folder(spark, details.location)).rglob("*.parquet"))
        assert df.count() == EXPECTED_ROW_COUNTS[table.name]
        assert ("_ingest_ts" if table.feed else "_updated_ts") in df.columns
        assert (details.format, details.comment) == ("parquet", table.comment)
        assert (details.column_count, details.file_count) == (
            len(df.columns),
            len(files),
        )
        assert details.size_bytes == sum(file.stat().st_size for file in files)
        assert details.superseded_versions == (0 if table.feed else 1)


def test_daily_run_recovers_from_interruption_in_each_layer(landed):
    for published_count in (1, 4, 8):
        with stopped_at(Folder, "move_to", call=published_count + 1):
            run_daily(reopen_lakehouse(landed))
    assert get_row_counts(run_daily(reopen_lakehouse(landed))) == EXPECTED_ROW_COUNTS


def test_failed_audit_blocks_downstream_layers(spark, landed):
    backfill.land(landed, feeds.ZONES, make_df(spark, feeds.ZONES.schema, ZONES * 2))
    with pytest.raises(tables.AuditFailed, match="6 rows but 3"):
        run_daily(landed)
    for table in (
        tables.silver_zones,
        tables.silver_trips,
        tables.gold_zone_hour_rollup,
    ):
        assert not landed.storage(table).exists()


def test_layers_run_separately_and_views_update_without_republishing(spark, landed):
    with pytest.raises(FileNotFoundError):
        run_daily(landed, ["gold"])
    for layer in ("bronze", "silver", "gold"):
        fresh_catalog_lake = reopen_lakehouse(
            landed, namespaces=Namespaces.prefixed(f"t{uuid4().hex}")
        )
        reports = run_daily(fresh_catalog_lake, [layer])
        assert {report.table.layer for report in reports} == {layer}
    assert row_multiset(publish_view(landed, "view_executive_kpis"), "total_trips") == {
        2: 1
    }

    backfill.land(
        landed,
        feeds.TRIPS,
        make_df(spark, feeds.TRIPS.schema, [make_trip("2024-02-01 08:00")]),
    )
    run_daily(landed, ["bronze"])
    with pytest.raises(tables.AuditFailed, match="2 kept and 1 rejected"):
        landed.rebuild(tables.quarantine_trips)
    run_daily(landed)
    kpis_df = spark.table(f"{landed.namespaces.serving}.view_executive_kpis")
    assert row_multiset(kpis_df, "total_trips") == {3: 1}
    assert [landed.rebuild(tables.quarantine_trips).count() for _ in range(2)] == [1, 1]


def test_long_summary_is_not_truncated(spark, lake, extracts):
    schedule = [game(str(i), team_name=f"Team {i}") for i in range(60)]
    backfill.land_extracts(lake, Extracts(spark, extracts(sports_events=schedule)))
    (report,) = (
        r for r in run_daily(lake, ["bronze"]) if r.table == tables.bronze_sports_events
    )
    assert len(report.summaries["landed_games"]) == 60


def test_reconciliation_covers_all_raw_trips_and_logs_mismatches(spark, landed, caplog):
    deliver_file(
        landed,
        feeds.WEATHER,
        "second station.json",
        make_readings(station="B", PRCP=0.0),
    )
    run_daily(landed, summarise=False)
    assert row_multiset(reconcile_trips(landed)) == {
        ("2024-01", "Aldermoor", 3, 2, 1, 2, 1, 1): 1
    }
    assert "disagree" not in caplog.text

    late_trips = [
        make_trip(origin=99, file_month=2),
        make_trip(tpep_pickup_datetime=None, file_month=2),
    ]
    backfill.land(landed, feeds.TRIPS, make_df(spark, feeds.TRIPS.schema, late_trips))
    run_daily(landed, ["bronze"], summarise=False)
    reconcile_trips(landed)
    assert caplog.text.count("disagree") == 2

    run_daily(landed, summarise=False)
    assert row_multiset(reconcile_trips(landed).filter("raw_rows = 1")) == {
        ("2024-01", None, 1, 1, 0, 1, 1, 1): 1,
        (None, "Aldermoor", 1, 0, 1, 0, 0, 0): 1,
    }
    assert caplog.text.count("disagree") == 2


def test_rejects_unsupported_refresh_mode_for_table(lake):
    with pytest.raises(ValueError, match="can only be"):
        lake.rebuild(tables.bronze_trips)
    with pytest.raises(ValueError, match="can only be"):
        lake.start(tables.silver_trips)


def test_cli_end_to_end_from_extracts_to_reports(spark, lake, inputs, tmp_path, capsys):
    city_config = tmp_path / "city.toml"
    city_config.write_text('core_borough = "Brackwell"\nboroughs = ["Brackwell"]')
    prefix = lake.namespaces.gold.removesuffix("_gold")
    common_args = f"--root {lake.root.path} --prefix {prefix} --as-of 2025-01-18T18:00 --city {city_config}"

    def run_cli(command):
        cli.main(f"{common_args} {command}".split())
        return capsys.readouterr().out

    run_cli(f"land {inputs}")
    reading = {
        "date": "2025-01-18T00:00:00",
        "station": "A",
        "datatype": "SNOW",
        "value": 9,
    }
    page = {"station": "A", "request_year": 2025, "fetched_at": parse_ts("2025-01-18")}
    page["body"] = json.dumps({"results": [reading]})
    add_to_extract(tmp_path, feeds.WEATHER_PAGES, [page])
    (tmp_path / "weather_pages.parquet").rename(
        local_path(lake.landing.folder) / "weather_pages"
    )
    run_cli("land-weather")
    run_cli("daily")
    fresh_catalog_args = ["--root", lake.root.path, "--prefix", f"{prefix}2", "sql"]
    from_clause = f"FROM {prefix}2_serving.view_dim_month NATURAL JOIN {prefix}2_silver.silver_trips"
    cli.main(
        [*fresh_catalog_args, f"SELECT month_label || ' ' || pickup_zone {from_clause}"]
    )
    assert "Jan 2024 Highmarket" in capsys.readouterr().out
    run_cli("daily --layers bronze --full-refresh bronze_zones")
    run_cli("rebuild silver_trips quarantine_trips")
    assert "Aldermoor" in run_cli("reconcile")
    run_cli("merge-months")
    deliver_file(
        lake, feeds.REQUEST_FILES, "1.json", [request("2025-01-17T18:05:00")] * 2
    )
    run_cli(f"land-requests {inputs}")
    run_cli(f"live --also {' '.join(table.name for table in OPTIONAL_STREAMS)}")
    backfill.parse_schedules(
        lake, make_df(spark, feeds.SCHEDULE_RESPONSES.schema, [{"fetch_id": 1}])
    )

    views_output = run_cli("views")
    describe_output = run_cli("describe")
    assert [view for view in VIEWS if view not in views_output] == []
    assert [name for name in tables.TABLES_BY_NAME if name not in describe_output] == []
    assert "bronze_zones/version=1" in run_cli("superseded")
    assert COLUMN_COMMENTS == {
        column.name: column.metadata["comment"]
        for table in tables.TABLES_BY_NAME.values()
        for column in spark.table(lake.sql_name(table)).schema
        if "comment" in column.metadata
    }
    deduped_df = lake.read(tables.live_unique_requests)
    assert row_multiset(deduped_df, "request_id", "delivery_count") == {
        ("r1", 2): 1,
        ("extracted", 1): 1,
    }
    assert "Historical sample" in run_cli("report view_executive_kpis")
    assert "Snow" in run_cli("report dq_weather_by_condition")
    assert "1.json" in run_cli("report dq_request_file_audit")
    assert "Highmarket" in run_cli("report dash_demand_ratio_rank")
    run_cli(f"report dash_od_borough_matrix --output {tmp_path}/matrix")
    assert row_multiset(spark.read.parquet(f"{tmp_path}/matrix")) == {
        ("Aldermoor", 1, 0, 1): 1
    }
