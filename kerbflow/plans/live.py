"""Streaming job that turns ride requests into windowed demand and surge alerts with context.

One stream stores the raw requests, and two downstream streams produce enriched requests and window
counts. Each processes its input incrementally. The demand and alert tables are then rebuilt from
the counts within the live horizon, so the cost stays small regardless of request volume.
"""

import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from threading import Event, RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.bookkeeping import RESCUED
from kerbflow.operators.joins import union_all
from kerbflow.plans import tables
from kerbflow.plans.lakehouse import Lakehouse, Table, Upkeep
from kerbflow.plans.notices import start_notice_stream
from kerbflow.session import run_concurrently
from kerbflow.streaming.sinks import await_termination

# Both tuples are in dependency order.
STREAMS = (
    tables.bronze_ride_requests,
    tables.silver_ride_requests,
    tables.live_window_counts,
)
DASHBOARD_TABLES = (tables.live_demand_vs_baseline, tables.live_surge_alerts)

OPTIONAL_STREAMS = (
    tables.bronze_request_files,
    tables.live_closed_windows,
    tables.live_unique_requests,
    tables.live_surge_notices,
)

# The daily batch tables that each dashboard table depends on.
_STATIC_INPUTS = {
    tables.live_demand_vs_baseline: (tables.gold_demand_baseline, tables.silver_zones),
    tables.live_surge_alerts: (
        tables.silver_sports_events,
        tables.silver_venue_catchment,
        tables.silver_weather,
    ),
}


class LiveJob:
    """Runs ``streams`` and rebuilds the dashboard tables (``boards``) when window counts change."""

    def __init__(
        self,
        lake: Lakehouse,
        streams: Sequence[Table] = STREAMS,
        boards: Sequence[Table] = DASHBOARD_TABLES,
    ) -> None:
        self.lake = lake
        self.streams = streams
        self.boards = boards
        self._refreshing = RLock()
        self._refreshed_at = float("-inf")

    def catch_up(self) -> None:
        """Process all available requests, then return."""
        self._require_static_inputs()
        started_at = time.monotonic()
        for table in self.streams:
            await_termination(self._start(table, interval=None))
        self._refresh_unless_done_since(started_at)

    def run_continuously(
        self, interval: timedelta, stop_event: Event | None = None
    ) -> None:
        """Process requests as they arrive, until ``stop_event`` is set or a stream fails.

        A stream-static join is pinned to the zones table version it started with, so the streams
        are restarted whenever the daily batch publishes a new version.
        """
        self._require_static_inputs()
        stop_event = stop_event or Event()
        zones_storage = self.lake.storage(tables.silver_zones)
        while not stop_event.is_set():
            pinned_version = zones_storage.manifest().version
            with self._running(interval) as queries:
                while not stop_event.wait(interval.total_seconds()):
                    if terminated := [query for query in queries if not query.isActive]:
                        raise terminated[0].exception() or RuntimeError(
                            "A live stream was stopped"
                        )
                    if zones_storage.manifest().version != pinned_version:
                        break
                    # Refresh even when idle: the horizon advances and the baseline may be rebuilt.
                    self._refresh_unless_done_since(
                        time.monotonic() - 2 * interval.total_seconds()
                    )

    def _require_static_inputs(self) -> None:
        """Fail fast if daily batch inputs are missing. A sandbox materialises them once instead."""
        required_tables = [
            table for dashboard in self.boards for table in _STATIC_INPUTS[dashboard]
        ]
        run_concurrently(self.lake.spark, self.lake.sql_name, required_tables)

    @contextmanager
    def _running(self, interval: timedelta) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            queries = []
            for table in self.streams:
                queries.append(self._start(table, interval))
                stack.callback(queries[-1].stop)
            yield queries

    def _start(self, table: Table, interval: timedelta | None) -> StreamingQuery:
        if table == tables.live_surge_notices:
            return start_notice_stream(self.lake, interval)
        after_batch = self._refresh if table == tables.live_window_counts else None
        return self.lake.start(table, interval, after_batch)

    def _refresh(self) -> None:
        with self._refreshing:
            for table in self.boards:
                self.lake.rebuild(table)
            for table in self.streams:
                if (
                    table.upkeep is Upkeep.APPENDED
                    and self.lake.storage(table).exists()
                ):
                    self.lake.spark.catalog.refreshTable(self.lake.sql_name(table))
            self._refreshed_at = time.monotonic()

    def _refresh_unless_done_since(self, cutoff_time: float) -> None:
        with self._refreshing:
            if self._refreshed_at < cutoff_time:
                self._refresh()


def compute_request_totals(lake: Lakehouse) -> DataFrame:
    """Return row counts and request counts for the request and dashboard tables.

    In the bronze table, the difference between the two is the number of malformed records.
    """
    count_exprs = dict.fromkeys(DASHBOARD_TABLES, F.col("live_request_count"))
    count_exprs[tables.bronze_ride_requests] = F.col(RESCUED).isNull().cast("int")

    def compute_table_totals(table: Table) -> DataFrame:
        requests_per_row = count_exprs.get(table, F.lit(1))
        return lake.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(requests_per_row), F.lit(0)).alias("request_count"),
        )

    report_tables = (
        tables.bronze_ride_requests,
        tables.silver_ride_requests,
        *DASHBOARD_TABLES,
    )
    return union_all(compute_table_totals(table) for table in report_tables)
