"""Extract UTC date and time parts from timestamps, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

from reelscope.functions.text import nth_label

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
MICROS_PER_WEEK = 7 * MICROS_PER_DAY

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        _periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def month_start(timestamp: Column | str) -> Column:
    return trunc(utc_date(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(
        _periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(_periods_since_epoch(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def day_number(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1


def day_name(iso_weekday: Column) -> Column:
    """Return the full English weekday name for a `day_number`."""
    return nth_label(iso_weekday, WEEKDAYS)


def upload_slot() -> dict[str, Column]:
    """Return a video's publication weekday and hour as a mapping for `withColumns`."""
    return {
        "day_number": day_number("published_at"),
        "hour_of_day": hour_of_day("published_at"),
    }


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
