"""Test data builders. Each row builder returns valid defaults that tests can override.

All places, teams and requests are synthetic.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow import Lakehouse, Settings
from kerbflow.sources import feeds
from kerbflow.storage.folders import Folder

parse_ts = datetime.fromisoformat

SETTINGS = Settings(as_of=parse_ts("2025-01-18 18:00"))
ALL_FEEDS = [feed for feed in vars(feeds).values() if isinstance(feed, feeds.Feed)]

ZONES = [
    {
        "locationid": 1,
        "borough": " Aldermoor",
        "zone_name": "Highmarket ",
        "service_zone": "Core",
    },
    {
        "locationid": 2,
        "borough": "Brackwell",
        "zone_name": "Docks",
        "service_zone": "Outer",
    },
    {"locationid": 3, "borough": "Quillhaven", "zone_name": "Kestrow Airport"},
]
CATCHMENT = [
    {"venue_name": "Lantern Hall", "location_id": 1, "catchment_type": "primary"},
    {"venue_name": "Lantern Hall", "location_id": 99, "catchment_type": "nearby"},
]


def make_trip(
    pickup="2024-01-19 18:10:00", minutes=10, origin=1, destination=2, **changes
) -> dict:
    start = parse_ts(pickup)
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(minutes=minutes),
        "pulocationid": origin,
        "dolocationid": destination,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "payment_type": 1,
        "fare_amount": 10.0,
        "improvement_surcharge": 1.0,
        "total_amount": 12.0,
        "file_year": start.year,
        "file_month": start.month,
    } | changes


def game(
    event_id="g1", start="2024-01-19T19:00:00-05:00", hours=2.5, **changes
) -> dict:
    return {
        "event_id": event_id,
        "event_source": "arena",
        "league": "HOOP",
        "season": 2024,
        "team_name": "Aldermoor Comets",
        "event_name": "Comets vs Voles",
        "venue_name": "Lantern Hall",
        "is_home_event": True,
        "include_in_taxi_analysis": True,
        "event_start_ts_local": start,
        "estimated_event_end_ts_local": (
            parse_ts(start) + timedelta(hours=hours)
        ).isoformat(),
    } | changes


def make_readings(day="2024-01-19", station="A", **values) -> list[dict]:
    return [
        {
            "obs_date": f"{day}T00:00:00",
            "station": station,
            "datatype": datatype,
            "obs_value": value,
        }
        for datatype, value in values.items()
    ]


def request(time="2025-01-18T17:50:00", zone=1, **changes) -> dict:
    return {
        "request_id": "r1",
        "event_ts": time,
        "pickup_location_id": zone,
        "dropoff_location_id": 2,
        "estimated_fare_amount": 10.0,
        "landed_at": parse_ts("2025-01-18 18:00"),
    } | changes


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate_column_function(
    spark: SparkSession, data_type: str, values: list, column_fn
) -> list:
    """Apply a Column-to-Column function to the values and return the results as a list."""
    df = make_df(spark, f"x {data_type}", [{"x": value} for value in values])
    return [result for (result,) in df.select(column_fn(df.x)).collect()]


def write_extracts(extracts_dir: Path, **rows: list[dict]) -> str:
    """Write an extract per feed. Omitted feeds are empty, except zones and venue catchment."""
    rows = {"taxi_zones": ZONES, "venue_catchment": CATCHMENT} | rows
    for feed in ALL_FEEDS:
        add_to_extract(extracts_dir, feed, rows.pop(feed.name, []))
    assert not rows, f"unknown feeds: {list(rows)}"
    return str(extracts_dir)


def add_to_extract(
    extracts_dir: Path | str, feed: feeds.Feed, rows: list[dict]
) -> None:
    table_dir = Path(extracts_dir) / f"{feed.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(feed.schema, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def local_path(folder: Folder) -> Path:
    return Path(urlparse(folder.path).path)


def deliver_file(
    lake: Lakehouse, feed: feeds.Feed, filename: str, records: list[dict | str]
) -> Path:
    """Land a text file atomically, as a producer would: write a hidden file, then rename it."""
    landing_dir = local_path(lake.landing.folder_of(feed).make())
    lines = (
        record if isinstance(record, str) else json.dumps(record, default=str)
        for record in records
    )
    (landing_dir / ".incoming").write_text(
        "".join(f"{line}\n" for line in lines), "utf-8"
    )
    return (landing_dir / ".incoming").replace(landing_dir / filename)
