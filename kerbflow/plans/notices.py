"""Surge notice stream. Reads landed files directly, so it does not depend on other streams."""

from datetime import timedelta
from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.clock import to_local_epoch_seconds
from kerbflow.operators import notices
from kerbflow.plans import backfill, tables
from kerbflow.plans.lakehouse import Lakehouse
from kerbflow.sources import feeds
from kerbflow.storage.versioned import Progress
from kerbflow.streaming.sinks import await_termination, start_idempotent_sink


def start_notice_stream(
    lake: Lakehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that compares new requests with the stored baseline and appends surge notices.

    Each micro-batch commits its notices first and the ledger second, recording its progress with
    both. If it is interrupted between the two commits, the retry detects that the notices are
    already committed and writes only the ledger.
    """
    lake.sql_name(tables.gold_demand_baseline)
    ledger, notice_table = map(
        lake.storage, (tables.live_notice_ledger, tables.live_surge_notices)
    )

    def aggregate_requests(df: DataFrame) -> DataFrame:
        return notices.aggregate_arrivals(
            df, lake.read(tables.gold_demand_baseline), lake.settings
        )

    def commit_batch(batch_df: DataFrame, progress: Progress) -> None:
        arrivals_df = aggregate_requests(batch_df).persist()
        try:
            dates_df = arrivals_df.select(F.to_date("window_start_ts")).distinct()
            dates = [day for (day,) in dates_df.collect()]
            notices_df = notices.generate_notices(
                arrivals_df, ledger.read(dates), lake.settings
            )
            if progress["batch"] == 0:
                # Overwrite: an interrupted first batch is retried with a different progress marker.
                notice_table.replace(notices_df, progress)
            elif notice_table.manifest().progress != progress:
                notice_table.merge(notices_df, DataFrame.unionByName, progress)
            else:
                notice_table.register()
            ledger.merge(
                notices.ledger_totals(arrivals_df), notices.ledger_totals, progress
            )
        finally:
            arrivals_df.unpersist()

    stream_df = lake.landing.ride_requests(streaming=True)
    ledger.create(notices.ledger_totals(aggregate_requests(stream_df)).schema)
    notice_table.create(
        notices.generate_notices(
            aggregate_requests(stream_df), ledger.read([]), lake.settings
        ).schema
    )
    return start_idempotent_sink(stream_df, ledger, commit_batch, interval)


def replay_notices(
    lake: Lakehouse, requests_df: DataFrame, num_batches: int = 3
) -> None:
    """Backfill notices by replaying extracted requests in batches, ordered by arrival time."""
    arrival_sec = to_local_epoch_seconds("landed_at")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = requests_df.select(arrival_sec.alias("second")).approxQuantile(
        "second", quantiles, 0.01
    )
    for lower, upper in pairwise([-inf, *sorted(set(boundaries)), inf]):
        backfill.land(
            lake,
            feeds.REQUESTS,
            requests_df.filter((arrival_sec > lower) & (arrival_sec <= upper)),
        )
        await_termination(start_notice_stream(lake))
