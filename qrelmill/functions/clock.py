"""UTC date and time expressions that do not depend on the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600
DAY_SECONDS = 86_400


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index: the number of whole intervals of `seconds` since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of a date, for comparison with timestamp columns."""
    return datetime.combine(day, time(), UTC)


def start_of_week(day: Column | str) -> Column:
    """Truncate a date to the first day of its week."""
    return F.trunc(day, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
