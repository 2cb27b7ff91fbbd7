"""Feed definitions: the file format and schema of each source."""

from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class Feed:
    """An input feed. ``name`` identifies both its landing directory and its extract.

    A ``republished`` feed is delivered as a full snapshot that replaces the previous one.
    All other feeds are append-only.
    """

    name: str
    format: str
    schema: str
    republished: bool = False


class Month(NamedTuple):
    """The file month of a batch of trips, which may differ from when the trips took place."""

    year: int
    month: int


TRIPS = Feed(
    "taxi_trips",
    "parquet",
    """vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    pulocationid bigint, dolocationid bigint, passenger_count int, trip_distance double,
    ratecodeid bigint, payment_type int, fare_amount double, extra double, mta_tax double,
    tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double,
    file_year int, file_month int""",
)

ZONES = Feed(
    "taxi_zones",
    "csv",
    "locationid bigint, borough string, zone_name string, service_zone string",
    republished=True,
)

WEATHER = Feed(
    "weather_readings",
    "json",
    "obs_date string, station string, datatype string, obs_value double, obs_flag string",
)

SCHEDULE = Feed(
    "sports_events",
    "json",
    """event_id string, event_source string, league string, season int, team_name string,
    opponent_name string, is_home_event boolean, event_name string, event_type string,
    venue_name string, venue_borough string, venue_taxi_zone_hint string,
    venue_pickup_location_id bigint, venue_latitude double, venue_longitude double,
    event_start_ts_utc string, event_start_ts_local string, event_date_local string,
    event_hour_local int, estimated_event_end_ts_local string, event_duration_hours double,
    analysis_before_hours int, analysis_after_hours int, include_in_taxi_analysis boolean,
    source_url string""",
    republished=True,
)

VENUES = Feed(
    "venues",
    "csv",
    """venue_name string, venue_borough string, venue_taxi_zone_hint string,
    venue_latitude double, venue_longitude double, include_in_taxi_analysis boolean""",
    republished=True,
)

CATCHMENT = Feed(
    "venue_catchment",
    "csv",
    "venue_name string, location_id bigint, catchment_type string",
    republished=True,
)

# Raw responses from the weather and schedule APIs, stored one per row.
WEATHER_PAGES = Feed(
    "weather_pages",
    "parquet",
    """page_id bigint, station string, request_year int, fetched_at timestamp_ntz,
    page_offset int, body string""",
)

SCHEDULE_RESPONSES = Feed(
    "schedule_payloads",
    "parquet",
    """fetch_id bigint, feed string, league string, team_ref string, team_name string,
    home_venue string, season int, body string""",
)

# Ride requests land as JSON Lines files. Their extracts hold one file or one request per row.
REQUEST_FILES = Feed(
    "request_files", "text", "file_name string, landed_at timestamp_ntz, body string"
)

REQUESTS = Feed(
    "ride_requests",
    "parquet",
    """request_id string, event_ts string, pickup_location_id bigint, dropoff_location_id bigint,
    passenger_count int, requested_vehicle_type string, estimated_distance_miles double,
    estimated_fare_amount double, request_status string, schema_version string, scenario string,
    landed_at timestamp_ntz""",
)
