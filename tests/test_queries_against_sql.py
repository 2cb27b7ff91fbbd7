"""Tests that queries expressible in plain SQL exactly match their reference SQL results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.queries import landing
from kerbflow.queries.index import QUERIES
from kerbflow.sources.landing import EmptyDeliveryError
from tests.compare import connect_duckdb
from tests.rows import ALL_FEEDS, write_extracts

# Synthetic rows appended to the sample: copies with injected nulls, plus data skew from one trip
# and one request duplicated until they make up about a third of their tables.
EDGE_CASE_QUERIES = {
    "taxi_trips": """
        SELECT if(hash(t, COLUMNS(* EXCLUDE (file_year, file_month))) % 12 = 0, NULL,
                  COLUMNS(* EXCLUDE (file_year, file_month))), file_year, file_month
        FROM taxi_trips t WHERE hash(t) % 10 = 0
        UNION ALL SELECT t.* FROM range(27000), (
            FROM taxi_trips WHERE pulocationid = 140 AND tpep_pickup_datetime >= '2024-01-19 23:00'
            ORDER BY tpep_pickup_datetime LIMIT 1) t""",
    "ride_requests": """
        SELECT if(hash(r, COLUMNS(* EXCLUDE landed_at)) % 6 = 0, NULL,
                  COLUMNS(* EXCLUDE landed_at)), landed_at
        FROM ride_requests r WHERE hash(r) % 5 = 0
        UNION ALL SELECT r.* FROM range(2400), (
            FROM ride_requests WHERE pickup_location_id = 140 AND event_ts >= '2025-01-18T17:50'
            ORDER BY event_ts LIMIT 1) r""",
    "weather_readings": """
        SELECT * REPLACE (if(hash(w) % 2 = 0, NULL, obs_value + 1) AS obs_value)
        FROM weather_readings w WHERE hash(obs_date) % 7 = 0
        UNION ALL SELECT 'soon', 'WX:CITY0001', 'PRCP', 4, NULL""",
}


@pytest.fixture(scope="module")
def rough_extracts(samples, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    connection = connect_duckdb(samples / "sf0.01")
    for feed in ALL_FEEDS:
        query = " UNION ALL ".join(
            filter(None, [f"FROM {feed.name}", EDGE_CASE_QUERIES.get(feed.name)])
        )
        connection.execute(f"COPY ({query}) TO '{folder / feed.name}.parquet'")
    return str(folder)


@pytest.fixture(scope="module")
def empty_extracts(spark, tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("empty"), taxi_zones=[], venue_catchment=[]
    )


def prefetch_query_results(request, spark, folder):
    """Submit queries to a thread pool for all selected tests that use the requesting fixture."""
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in items]

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    with ThreadPoolExecutor(4) as executor:
        yield {name: executor.submit(run_query, name) for name in query_names}
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def rough_results(request, spark, rough_extracts):
    yield from prefetch_query_results(request, spark, rough_extracts)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_extracts):
    yield from prefetch_query_results(request, spark, empty_extracts)


def test_rejects_empty_schedule(spark, empty_extracts):
    with pytest.raises(EmptyDeliveryError):
        landing.land_sports_schedule(spark, empty_extracts)
