"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600 * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_text(moment: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD hh:mm:ss` in UTC."""
    second_of_day = pmod(unix_seconds(moment), lit(SECONDS_PER_DAY))
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return format_string(
        "%s %02d:%02d:%02d", utc_date(moment).cast("string"), *time_parts
    )


def end_of_utc_day(day: Column) -> Column:
    """Return the timestamp of the last microsecond of a date in UTC."""
    return timestamp_micros((unix_date(day).cast("bigint") + 1) * MICROS_PER_DAY - 1)


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from `start` to `end`, negative if `end` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR
