"""Timestamp helpers that are independent of the session time zone.

Trips and requests carry the city's local time without a UTC offset, so every business timestamp in
this library is a ``timestamp_ntz``. Several Spark functions (``date_trunc``, ``timestampdiff``,
``lit(datetime)``) implicitly convert through the session time zone and return wrong results around
DST transitions. The helpers here give the same result in every session.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)

# Spark's casts accept many more formats than the feeds allow, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIME_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d"
_INSTANT_PATTERN = _LOCAL_TIME_PATTERN + r"(Z|[+-]\d\d:\d\d)"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_local_epoch_seconds(ts: Column | str) -> Column:
    """Convert a local timestamp to whole epoch seconds, ignoring UTC offsets and DST."""
    return F.unix_timestamp(ts)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock difference, with both timestamps truncated to whole seconds."""
    return to_local_epoch_seconds(end) - to_local_epoch_seconds(start)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def as_utc_instant(ts: Column | str) -> Column:
    """Interpret ``ts`` as a UTC instant, since watermarks do not accept ``timestamp_ntz``."""
    return F.timestamp_seconds(to_local_epoch_seconds(ts))


def to_utc_ntz(instant: Column) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` in UTC, truncated to whole seconds."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(instant), timestamp_ntz_literal(_EPOCH)
    )


def utc_to_local(utc_ts: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ts)


def local_to_utc(local_ts: Column, time_zone: str) -> Column:
    """Convert local time in ``time_zone`` to UTC. Ambiguous times use the first occurrence."""
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), local_ts)


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_local_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-ddTHH:mm:ss`` local timestamp, returning null if invalid."""
    return _cast_if_matches(text, _LOCAL_TIME_PATTERN, "timestamp_ntz")


def parse_to_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or an offset to UTC, returning null if invalid."""
    return to_utc_ntz(_cast_if_matches(text, _INSTANT_PATTERN, "timestamp"))


def format_with_offset(
    local_ts: Column, utc_ts: Column, separator: str = "T"
) -> Column:
    """Write a moment, given on both clocks, like ``2024-01-19T19:00:00-05:00``."""
    offset_minutes = (seconds_between(utc_ts, local_ts) / 60).cast("int")
    return F.concat(
        F.replace(local_ts.cast("string"), F.lit(" "), F.lit(separator)),
        F.when(offset_minutes < 0, "-").otherwise("+"),
        F.format_string(
            "%02d:%02d", F.floor(F.abs(offset_minutes) / 60), F.abs(offset_minutes) % 60
        ),
    )


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, e.g. ``2024-01``."""
    return F.date_format(date_col, "yyyy-MM")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
