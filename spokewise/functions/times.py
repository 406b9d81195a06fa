"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    length,
    lit,
    pmod,
    substr,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_8601 = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def as_timestamp_column(ts: datetime | Column | None) -> Column:
    """Convert a datetime to a literal column, pass a column through, or return the current timestamp for None."""
    if ts is None:
        return current_timestamp()
    return ts if isinstance(ts, Column) else lit(as_utc(ts))


def in_time_range(ts: Column, start: datetime, end: datetime) -> Column:
    """Return true if ``ts`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (ts >= as_timestamp_column(start)) & (ts < as_timestamp_column(end))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``ts``; a one-day SQL interval would vary with daylight saving time."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, with sub-second precision."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    return floor(unix_seconds(ts) / (period // SECOND))


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of a period indexed by :func:`period_number`."""
    return timestamp_seconds(index * (period // SECOND))


def hour_number(dt: datetime) -> int:
    """Return the hourly :func:`period_number` of a Python datetime."""
    return (as_utc(dt) - datetime.fromtimestamp(0, UTC)) // HOUR


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return period_start(period_number(ts, HOUR), HOUR)


def day_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC day."""
    return period_start(period_number(ts, DAY), DAY)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return pmod(period_number(ts, HOUR), lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset; return null for anything else.

    Spark's cast is too lenient (it accepts ``2025`` and ``21:07``) and defaults to the session time
    zone, so the format is validated first and omitted components are filled in explicitly.
    """
    text = trim(text)
    suffix = substr(text, lit(17))
    normalized = when(length(text) == 10, concat(text, lit("T00:00:00Z"))).otherwise(
        concat(
            substring(text, 1, 16),
            when(suffix.startswith(":"), "").otherwise(":00"),
            suffix,
            when(suffix.rlike("[Z+-]"), "").otherwise("Z"),
        )
    )
    return when(text.rlike(_ISO_8601), normalized.try_cast("timestamp"))
