"""Timestamp arithmetic in UTC microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    left,
    length,
    lit,
    pmod,
    right,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyrail.functions.columns import ColumnOrName, floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HOURS_MINUTES = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_RFC_3339 = (
    rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOURS_MINUTES}:[0-5][0-9](?:\.[0-9]+)?"
    rf"(?:Z|[+-]{_HOURS_MINUTES})\z"
)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp to a UTC datetime, assuming UTC if it has no offset."""
    dt = datetime.fromisoformat(text)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return timestamp_micros(lit(to_micros(dt - _EPOCH)))


def add_duration(time: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def intervals_between(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta
) -> Column:
    """Return the number of whole intervals from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), to_micros(interval))


def floor_time(
    time: ColumnOrName, size: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the start of the timestamp's tumbling window, aligned to the epoch plus ``offset``."""
    micros = unix_micros(time)
    return timestamp_micros(
        micros - pmod(micros - to_micros(offset), lit(to_micros(size)))
    )


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(time), to_micros(DAY)).cast("int"))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds. Invalid input yields null."""
    # Spark's cast rejects offsets beyond 18 hours, so apply those manually.
    wall_clock = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    offset_minutes = (
        right(text, lit(6)).try_cast("interval hour to minute").cast("bigint")
    )
    fallback = timestamp_micros(
        unix_micros(wall_clock) - offset_minutes * to_micros(MINUTE)
    )
    return when(text.rlike(_RFC_3339), coalesce(text.try_cast("timestamp"), fallback))
