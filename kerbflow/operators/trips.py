"""Validate, standardise and enrich raw taxi trips.

The filter, quarantine and funnel report share one set of data quality rules to stay consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.bookkeeping import get_lineage_columns
from kerbflow.functions.clock import seconds_between, year_month
from kerbflow.functions.numbers import plain_text, rounded
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.operators.zones import ATTRIBUTE_COLUMNS, with_zone
from kerbflow.settings import Settings

# Columns that identify a clean trip. `trip_id` is their hash, so aggregations use these columns
# directly and avoid computing or reading the hash.
NATURAL_KEY = (
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance_miles",
    "total_amount",
)
_DOUBLE_COLUMNS = ("trip_distance_miles", "total_amount")

_PICKUP = "tpep_pickup_datetime"
_DROPOFF = "tpep_dropoff_datetime"

# Raw source columns from which `standardise_trips` derives its output.
METER_COLUMNS = (
    "vendorid",
    _PICKUP,
    _DROPOFF,
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "file_year",
    "file_month",
)

_DURATION_MINUTES_EXPR = (
    f"(unix_timestamp({_DROPOFF}) - unix_timestamp({_PICKUP})) / 60"
)

# Avoid `to_date` and `hour`: they create a calendar object per row, which doubles scan time.
_PICKUP_DATE_EXPR = (
    f"date_from_unix_date(int(floor(unix_timestamp({_PICKUP}) / 86400)))"
)
_PICKUP_HOUR_EXPR = f"int(pmod(unix_timestamp({_PICKUP}), 86400) div 3600)"

# Projection from the raw meter columns to the standardised trip schema.
_SELECT_EXPRS = (
    "vendorid AS vendor_id",
    f"{_PICKUP} AS pickup_ts",
    f"{_DROPOFF} AS dropoff_ts",
    f"{_PICKUP_DATE_EXPR} AS pickup_date",
    f"{_PICKUP_HOUR_EXPR} AS pickup_hour",
    f"dayofweek({_PICKUP_DATE_EXPR}) AS pickup_day_of_week",
    f"month({_PICKUP_DATE_EXPR}) AS pickup_month",
    "pulocationid AS pickup_location_id",
    "dolocationid AS dropoff_location_id",
    "passenger_count",
    "trip_distance AS trip_distance_miles",
    "ratecodeid AS rate_code_id",
    "payment_type",
    "fare_amount",
    "extra AS extra_amount",
    "mta_tax AS mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "file_year AS source_year",
    "file_month AS source_month",
    f"{_DURATION_MINUTES_EXPR} AS trip_duration_minutes",
    f"try_divide(trip_distance, {_DURATION_MINUTES_EXPR} / 60) AS avg_speed_mph",
)


def build_quality_rules(settings: Settings) -> dict[str, str]:
    """Return the SQL predicates a raw trip must pass, keyed by rejection reason, in funnel order.

    Time comparisons evaluate to null for missing timestamps, which the not-null rules report.
    """
    min_minutes = settings.min_trip_minutes
    max_minutes = settings.max_trip_minutes
    return {
        "pickup_missing": f"{_PICKUP} IS NOT NULL",
        "dropoff_missing": f"{_DROPOFF} IS NOT NULL",
        "pickup_too_early": f"{_PICKUP} >= TIMESTAMP_NTZ '{settings.history_start}'",
        "pickup_too_late": f"{_PICKUP} < TIMESTAMP_NTZ '{settings.history_end()}'",
        "dropoff_not_after_pickup": f"{_DROPOFF} > {_PICKUP}",
        "pickup_zone_missing": "pulocationid IS NOT NULL",
        "dropoff_zone_missing": "dolocationid IS NOT NULL",
        "distance_not_positive": "trip_distance IS NOT NULL AND trip_distance > 0",
        "duration_out_of_range": f"{_DURATION_MINUTES_EXPR} BETWEEN {min_minutes} AND {max_minutes}",
        "total_invalid": "total_amount IS NOT NULL AND total_amount >= 0",
    }


def standardise_trips(raw: DataFrame) -> DataFrame:
    """Rename raw trip columns and derive calendar fields, duration and speed."""
    return raw.selectExpr(*_SELECT_EXPRS, *get_lineage_columns(raw))


def clean_trips(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return standardised trips that pass every quality rule. Duplicates are kept."""
    return standardise_trips(raw.filter(_is_clean(settings)))


def filter_valid_raw_trips(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return the raw rows that `clean_trips` keeps, adding only pickup time, date and zone ID."""
    pickup_exprs = {
        "pickup_ts": _PICKUP,
        "pickup_date": _PICKUP_DATE_EXPR,
        "pickup_location_id": "pulocationid",
    }
    return raw.filter(_is_clean(settings)).withColumns(
        {name: F.expr(expr) for name, expr in pickup_exprs.items()}
    )


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``trip_id`` and the pickup and drop-off zone attributes to clean trips."""
    return with_trip_id(with_both_zones(trips, zones))


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Add ``trip_id`` to clean trips as the first column."""
    return trips.select(trip_id().alias("trip_id"), "*")


def with_both_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Append the pickup and drop-off zone attributes to each trip."""
    for role in ("pickup", "dropoff"):
        trips = with_zone(
            trips, zones, role, ATTRIBUTE_COLUMNS, after=trips.columns[-1]
        )
    return trips


def with_derived_columns(trip_keys: DataFrame) -> DataFrame:
    """Derive pickup date, pickup hour, duration and speed from the `NATURAL_KEY` columns."""
    duration_minutes = seconds_between("pickup_ts", "dropoff_ts") / 60
    return trip_keys.withColumns(
        {
            "pickup_date": F.to_date("pickup_ts"),
            "pickup_hour": F.hour("pickup_ts"),
            "trip_duration_minutes": duration_minutes,
            "avg_speed_mph": F.try_divide("trip_distance_miles", duration_minutes / 60),
        }
    )


def trip_id() -> Column:
    """Return the SHA-256 hash of a clean trip's `NATURAL_KEY`. Duplicates share the same ID."""
    key_parts = (
        (
            plain_text(F.col(name))
            if name in _DOUBLE_COLUMNS
            else F.col(name).cast("string")
        )
        for name in NATURAL_KEY
    )
    return F.sha2(F.concat_ws("||", *key_parts), 256)


def count_distinct_trips() -> Column:
    """Count distinct trips in a group. The struct ensures trips with a null vendor are counted."""
    return F.count_distinct(F.struct(*NATURAL_KEY))


def find_duplicate_trips(trips: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return each duplicated `NATURAL_KEY` with its ``row_count`` and any ``agg_exprs``.

    Counts are partially aggregated before the shuffle, so heavy duplication does not cause skew.
    """
    key_counts = trips.groupBy(*NATURAL_KEY).agg(
        F.count("*").alias("row_count"), *agg_exprs
    )
    return key_counts.filter("row_count > 1")


def get_rejected_trips(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return the raw rows that `clean_trips` rejects, listing every failed rule in ``reasons``."""
    reasons = (
        F.when(~F.expr(predicate), name)
        for name, predicate in build_quality_rules(settings).items()
    )
    return raw.filter(~_is_clean(settings)).withColumn(
        "reasons", F.concat_ws(",", *reasons)
    )


def summarise_refunds(raw: DataFrame, settings: Settings) -> DataFrame:
    """Summarise refunds and the clean trip revenue they reverse, per pickup month.

    A refund is a copy of the trip with a negative total. Cleaning rejects the refund but keeps
    the original, which overstates revenue by that amount. Each refund cancels at most one row.

    Refunds are rare, so trips are pre-filtered with a semi join on the refund key hashes.
    """
    is_refund = F.col("total_amount") < 0
    is_clean_or_refund = (
        _is_clean(settings, ignoring="total_invalid") & is_refund.isNotNull()
    )
    charges = standardise_trips(raw.filter(is_clean_or_refund)).withColumns(
        {"is_refund": is_refund, "total_amount": F.abs("total_amount")}
    )
    charges = charges.withColumn("hash", F.xxhash64(*NATURAL_KEY))
    refund_hashes = broadcast_if_small(
        charges.filter("is_refund").select("hash").distinct()
    )
    refunded_trips = (
        charges.join(refund_hashes, "hash", "left_semi")
        .groupBy(*NATURAL_KEY)
        .agg(F.count_if("is_refund").alias("refunds"), F.count("*").alias("row_count"))
        .filter("refunds > 0")
    )
    cancelled_count = F.least("refunds", F.col("row_count") - F.col("refunds"))
    return refunded_trips.groupBy(
        year_month(F.to_date("pickup_ts")).alias("year_month")
    ).agg(
        F.sum("refunds").alias("refund_rows"),
        F.sum(cancelled_count).alias("cancelled_trips"),
        rounded(F.sum(cancelled_count * F.col("total_amount"))).alias(
            "overstated_revenue"
        ),
    )


def build_rule_funnel(raw: DataFrame, settings: Settings) -> DataFrame:
    """Count the trips that fail each rule, fail it first and remain after it, in a single scan."""
    rules = build_quality_rules(settings)
    failure_flags = raw.selectExpr(
        *(f"({predicate}) IS FALSE AS {name}" for name, predicate in rules.items())
    )
    flag_counts = failure_flags.groupBy(*rules).count()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    raw_count = count_rows_where(F.lit(True))
    steps, passed = [], F.lit(True)
    for rule_no, name in enumerate(rules, start=1):
        failed = F.col(name)
        steps.append(
            F.struct(
                F.lit(rule_no).alias("rule_no"),
                F.lit(name).alias("rule_name"),
                raw_count.alias("raw_rows"),
                count_rows_where(failed).alias("failing_rows"),
                count_rows_where(passed & failed).alias("first_failing_rows"),
                count_rows_where(passed & ~failed).alias("remaining_rows"),
            )
        )
        passed &= ~failed
    return flag_counts.agg(F.array(*steps).alias("steps")).select(
        F.inline_outer("steps")
    )


def audit_deliveries(raw: DataFrame, settings: Settings) -> DataFrame:
    """Report each monthly source file's clean rows and how many belong to other months.

    The rule funnel covers the full history, where a single bad file would be easy to miss.
    """
    months_late = F.expr(
        f"12L * (file_year - year({_PICKUP_DATE_EXPR})) + file_month - month({_PICKUP_DATE_EXPR})"
    )
    clean_pickup_date = F.when(F.col("is_clean"), F.expr(_PICKUP_DATE_EXPR))
    return (
        raw.withColumn("is_clean", _is_clean(settings))
        .groupBy("file_year", "file_month")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if("is_clean").alias("clean_rows"),
            rounded(100 * F.count_if("is_clean") / F.count("*")).alias("clean_pct"),
            F.count_if(F.col("is_clean") & (months_late > 0)).alias("filed_late_rows"),
            F.count_if(F.col("is_clean") & (months_late < 0)).alias("filed_early_rows"),
            F.min(clean_pickup_date).alias("first_pickup_date"),
            F.max(clean_pickup_date).alias("last_pickup_date"),
        )
    )


def _is_clean(settings: Settings, ignoring: str | None = None) -> Column:
    predicates = (
        predicate
        for name, predicate in build_quality_rules(settings).items()
        if name != ignoring
    )
    return F.expr(" AND ".join(f"({predicate})" for predicate in predicates))
