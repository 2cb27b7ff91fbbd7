"""Tests for timestamp, rounding and labeling functions, and for settings."""

from collections import Counter
from datetime import UTC, date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from kerbflow import Settings
from kerbflow.functions import clock, labels, numbers
from tests.compare import row_multiset
from tests.rows import parse_ts, evaluate_column_function


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kolkata"])
def any_session(spark, request):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def assert_maps_values(spark, data_type, function, cases):
    results = evaluate_column_function(spark, data_type, list(cases), function)
    assert dict(zip(cases, results, strict=True)) == cases


def test_parse_local_time_requires_exact_format(any_session):
    invalid_inputs = [
        None,
        "",
        "pending",
        "2025-01-18",
        "2025-01-18 17:45:03",
        "2025-01-18T17:45",
        "2025-1-18T17:45:03",
        "2025-01-18T17:45:03Z",
        "2025-01-18T17:45:03.5",
        " 2025-01-18T17:45:03",
        "2025-01-18T17:45:03\n",
        "2025-02-29T00:00:00",
        "2025-01-18T24:00:00",
        "2025-01-18T17:45:60",
    ]
    dst_gap_time = "2024-03-10T02:30:00"
    cases = dict.fromkeys(invalid_inputs) | {dst_gap_time: parse_ts(dst_gap_time)}
    assert_maps_values(any_session, "string", clock.parse_local_time, cases)


def test_converts_offset_timestamps_to_local_time(any_session):
    def parse_to_local(text):
        return clock.utc_to_local(clock.parse_to_utc(text), "America/New_York")

    cases = {
        "2024-01-20T00:30:00Z": parse_ts("2024-01-19 19:30"),
        "2024-07-12T19:05:00-04:00": parse_ts("2024-07-12 19:05"),
        "2024-03-10T02:30:00+00:00": parse_ts("2024-03-09 21:30"),
        "2024-03-10T02:30:00-05:00": parse_ts("2024-03-10 03:30"),
        "2024-11-03T01:30:00-05:00": parse_ts("2024-11-03 01:30"),
        "2024-01-19T19:00:00": None,
        "TBD": None,
    }
    assert_maps_values(any_session, "string", parse_to_local, cases)


def test_format_with_offset_disambiguates_dst_overlap(any_session):
    def format_local(utc_ts):
        return clock.format_with_offset(
            clock.utc_to_local(utc_ts, "America/New_York"), utc_ts
        )

    cases = {
        parse_ts("2024-11-03 05:30"): "2024-11-03T01:30:00-04:00",
        parse_ts("2024-11-03 06:30"): "2024-11-03T01:30:00-05:00",
    }
    assert_maps_values(any_session, "timestamp_ntz", format_local, cases)


def test_seconds_between_ignores_dst_and_fractional_seconds(any_session):
    start = clock.timestamp_ntz_literal(parse_ts("2024-03-10 01:59:00.900"))
    cases = {
        parse_ts("2024-03-10 02:00:00.100"): 60,
        parse_ts("2024-03-10 03:00"): 3660,
    }
    assert_maps_values(
        any_session,
        "timestamp_ntz",
        lambda end: clock.seconds_between(start, end),
        cases,
    )


@pytest.mark.parametrize("first_cent", [-1_000, 10**6, -(10**10)])
def test_half_cents_round_away_from_zero(spark, first_cent):
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION in_sql {numbers.SQL_FUNCTIONS['rounded']}"
    )
    cents = range(first_cent, first_cent + 2_000)
    mean = (F.col("id") / 100 + (F.col("id") + 1) / 100) / 2
    means_df = spark.range(cents.start, cents.stop).select(mean.alias("mean"))
    expected = Counter(
        float((Decimal(2 * cent + 1) / 200).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for cent in cents
    )
    assert row_multiset(means_df.select(numbers.rounded(means_df.mean))) == expected
    assert row_multiset(means_df.selectExpr("in_sql(mean)")) == expected
    assert row_multiset(means_df.select(F.round("mean", 2))) != expected


def test_values_just_below_half_round_toward_zero(spark):
    cases = {
        1.00499999: 1.0,
        -1.00499999: -1.0,
        9e12 + 0.25: 9e12 + 0.25,
        0.0: 0.0,
        None: None,
    }
    assert_maps_values(spark, "double", numbers.rounded, cases)


def test_percentile_ranks_are_exact(spark):
    cases = {size: -(-9 * size // 10) for size in range(1, 800)}
    assert_maps_values(
        spark, "int", lambda size: numbers.percentile_rank(size, 90), cases
    )


def test_formats_doubles_without_scientific_notation(spark):
    values = [0.0, 12.0, 3.25, 0.0005, 0.001, 9999999.99, 1e7, 25000000.5, 1.2e15]
    assert_maps_values(
        spark, "double", numbers.plain_text, {value: repr(value) for value in values}
    )


@pytest.mark.parametrize(
    ("bands", "cases"),
    [
        (
            labels.WEATHER_LIFT_BANDS,
            {50: "High Increase", 49.99: "Moderate Increase", 15: "Moderate Increase"}
            | {
                14.99: "Normal",
                -29.99: "Normal",
                -30: "Large Decrease",
                None: "Normal",
            },
        ),
        (
            labels.GAME_LIFT_BANDS,
            {100: "Very High Increase", 99.99: "High Increase", 50: "High Increase"}
            | {
                20: "Moderate Increase",
                19.99: "Normal",
                -30: "Decrease",
                None: "Normal",
            },
        ),
        (
            labels.LIVE_RATIO_BANDS,
            {2: "Critical", 1.99: "High", 1.5: "High", 1.2: "Elevated", 1.19: "Normal"}
            | {0.51: "Normal", 0.5: "Low", None: "No Baseline"},
        ),
    ],
)
def test_band_thresholds_are_inclusive(spark, bands, cases):
    assert_maps_values(spark, "double", bands.label, cases)


def test_band_thresholds_tolerate_floating_point_error(spark):
    mean = 5 / 3
    lift = 100 * (2 - mean) / mean
    assert lift < 20
    assert_maps_values(
        spark, "double", labels.GAME_LIFT_BANDS.label, {lift: "Moderate Increase"}
    )


def test_time_of_day_and_day_type_labels(spark):
    hour_labels = (
        ["Late Night"] * 5 + ["Morning"] * 6 + ["Midday"] * 5 + ["Evening"] * 5
    )
    assert_maps_values(
        spark,
        "int",
        labels.time_of_day,
        dict(enumerate(hour_labels + ["Late Night"] * 3)),
    )
    day_labels = ["Weekend"] + ["Weekday"] * 5 + ["Weekend"]
    assert_maps_values(
        spark, "int", labels.day_type, dict(enumerate(day_labels, start=1))
    )


@pytest.mark.parametrize(
    ("now", "history_end", "last_window"),
    [
        ("2025-01-18 18:00", date(2025, 2, 1), "2025-01-18 17:45"),
        ("2024-12-31 23:59:59", date(2025, 1, 1), "2024-12-31 23:30"),
        ("2024-02-01 00:07", date(2024, 3, 1), "2024-01-31 23:45"),
    ],
)
def test_settings_derive_history_end_and_last_window_from_as_of(
    now, history_end, last_window
):
    settings = Settings(as_of=parse_ts(now))
    assert settings.history_end() == history_end
    assert settings.last_complete_window() == parse_ts(last_window)


@pytest.mark.parametrize(
    "wrong",
    [
        {"live_window": timedelta(minutes=25)},
        {"live_window": timedelta(0)},
        {"as_of": parse_ts("2025-01-18").replace(tzinfo=UTC)},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
