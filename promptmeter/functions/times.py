"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400
_RFC_3339 = r"(?i)\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time(), UTC)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / _SECONDS_PER_DAY))


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC day."""
    return timestamp_seconds(unix_seconds(timestamp) - utc_second_of_day(timestamp))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    return trunc(utc_date(timestamp), "week")


def utc_second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since midnight UTC."""
    return pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return (utc_second_of_day(timestamp) / 3600).cast("int")


def format_time_of_day(second_of_day: Column) -> Column:
    """Format seconds since midnight as `HH:mm:ss`."""
    parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return when(second_of_day.isNotNull(), format_string("%02d:%02d:%02d", *parts))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds. Other formats return null even if Spark accepts them."""
    return translate(regexp_extract(text, _RFC_3339, 0), "tz", "TZ").try_cast(
        "timestamp"
    )
