"""Aggregate station readings into daily weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import parse_date
from kerbflow.functions.labels import weather_condition

MM_PER_INCH = 25.4


def parse_reading_date() -> Column:
    """Parse a reading's observation date, returning null if it is malformed."""
    return parse_date(F.substring("obs_date", 1, len("yyyy-MM-dd")))


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Return one row per date and station, in metric and US units, with the weather condition.

    Readings can be redelivered or revised. The maximum per measurement type is used, so the result
    is independent of arrival order. Missing rain or snow readings default to zero.
    """

    def get_max_reading(datatype: str) -> Column:
        return F.max(F.when(F.col("datatype") == datatype, F.col("obs_value")))

    def to_fahrenheit(celsius: Column) -> Column:
        return celsius * 1.8 + 32

    rain, snow = (
        F.coalesce(get_max_reading(datatype), F.lit(0.0))
        for datatype in ("PRCP", "SNOW")
    )
    temp_max = get_max_reading("TMAX")
    temp_min = get_max_reading("TMIN")
    temperatures = {"max": temp_max, "min": temp_min, "avg": (temp_max + temp_min) / 2}
    condition = weather_condition(
        snow > 0, rain > 0, to_fahrenheit(temperatures["avg"])
    )
    by_station_day = readings.groupBy(
        parse_reading_date().alias("weather_date"), F.col("station").alias("station_id")
    )
    return by_station_day.agg(
        rain.alias("precipitation_mm"),
        (rain / MM_PER_INCH).alias("precipitation_inches"),
        snow.alias("snowfall_mm"),
        (snow / MM_PER_INCH).alias("snowfall_inches"),
        *(celsius.alias(f"temp_{stat}_c") for stat, celsius in temperatures.items()),
        *(
            to_fahrenheit(celsius).alias(f"temp_{stat}_f")
            for stat, celsius in temperatures.items()
        ),
        (rain > 0).alias("has_precipitation"),
        (snow > 0).alias("has_snow"),
        condition.alias("weather_condition"),
    )
