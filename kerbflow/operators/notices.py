"""Dispatcher notices, emitted once when new requests move a zone's window to a higher surge band.

The *ledger* is a state table with one row per window and zone, holding the running request count
and the first baseline it was compared with. Pinning that baseline means the band can only rise, so
rebuilding the baseline never produces duplicate notices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import format_interval
from kerbflow.functions.labels import LIVE_RATIO_BANDS, SURGE_BANDS
from kerbflow.operators.surges import demand_ratio, with_window_baseline
from kerbflow.settings import Settings

_KEY = ["window_start_ts", "pickup_location_id"]
_BASELINE = "baseline_avg_trip_count"


def aggregate_arrivals(
    requests: DataFrame, baseline: DataFrame, settings: Settings
) -> DataFrame:
    """Count requests per window, zone and arrival time, dropping those without a baseline."""
    window = F.window("event_ts", format_interval(settings.live_window))
    counts = requests.groupBy(window, "pickup_location_id", "_landed_at").count()
    counts = counts.withColumn("window_start_ts", F.col("window.start"))
    return (
        with_window_baseline(counts, baseline, settings)
        .filter(F.col(_BASELINE).isNotNull())
        .select(*_KEY, F.col("count").alias("request_count"), _BASELINE, "_landed_at")
    )


def ledger_totals(*parts: DataFrame) -> DataFrame:
    """Merge `aggregate_arrivals` results or previous ledgers, passed oldest first, into ledger rows."""
    columns = (*_KEY, "request_count", _BASELINE)
    combined = parts[0].select(*columns, F.lit(0).alias("turn"))
    for index, part in enumerate(parts[1:], start=1):
        combined = combined.union(part.select(*columns, F.lit(index)))
    return combined.groupBy(_KEY).agg(
        F.sum("request_count").alias("request_count"),
        F.min_by(_BASELINE, "turn").alias(_BASELINE),
        F.to_date("window_start_ts").alias("_window_date"),
    )


def generate_notices(
    arrivals: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Return the notices triggered by adding ``arrivals`` to the ledger. Skipped bands emit none."""
    previous_state = ledger.select(
        *_KEY, F.struct("request_count", _BASELINE).alias("earlier")
    )
    by_arrival = Window.partitionBy(_KEY).orderBy("_landed_at")
    running_count = F.coalesce("earlier.request_count", F.lit(0)) + F.sum(
        "request_count"
    ).over(by_arrival)
    running_totals = arrivals.join(previous_state, _KEY, "left").withColumns(
        {
            "live_request_count": running_count,
            _BASELINE: F.coalesce(f"earlier.{_BASELINE}", _BASELINE),
        }
    )

    def classify_band(request_count: Column) -> Column:
        return LIVE_RATIO_BANDS.label(demand_ratio(request_count))

    live_count = F.col("live_request_count")
    raised_at = F.col("_landed_at")
    band = classify_band(live_count)
    is_escalation = band.isin(*SURGE_BANDS) & (
        band != classify_band(live_count - F.col("request_count"))
    )
    return running_totals.filter(is_escalation).select(
        *_KEY,
        band.alias("anomaly_band"),
        raised_at.alias("raised_at"),
        live_count,
        _BASELINE,
        demand_ratio(live_count).alias("demand_ratio"),
        (raised_at >= F.col("window_start_ts") + settings.live_window).alias(
            "is_after_window"
        ),
        F.to_date(raised_at).alias("_raised_date"),
    )
