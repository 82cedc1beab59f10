"""Timestamp, ``timestamp_ntz`` and time-of-day helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    overlay,
    pmod,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"
    r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?\z"
)


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a UTC datetime. Naive datetimes are treated as UTC, and dates as midnight UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def resolve_now(now: datetime | None) -> datetime:
    """Return ``now`` in UTC, defaulting to the current time."""
    return as_utc(now) if now else datetime.now(UTC)


def timedelta_to_micros(delta: timedelta) -> int:
    """Convert a timedelta to an exact number of microseconds."""
    return delta // timedelta(microseconds=1)


def instant(moment: date | datetime) -> Column:
    """Build a timestamp literal with microsecond precision."""
    return timestamp_micros(lit(timedelta_to_micros(as_utc(moment) - _EPOCH)))


def calendar_day(day: date) -> Column:
    """Build a date literal. ``F.lit`` would shift dates in the 1582 Gregorian cutover gap."""
    return date_from_unix_date(lit((day - _EPOCH.date()).days))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_local_datetime(timestamp: Column, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_datetime = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return (
        utc_datetime
        if zone == "UTC"
        else convert_timezone(lit("UTC"), lit(zone), utc_datetime)
    )


def time_of_day(timestamp: Column) -> Column:
    """Return microseconds since midnight UTC, the storage format for time-of-day columns."""
    return pmod(unix_micros(timestamp), lit(MICROS_PER_DAY))


def is_time_of_day(value: Column) -> Column:
    """Check whether a microsecond offset is a valid time of day."""
    return value.between(0, MICROS_PER_DAY - 1)


def format_time_of_day(value: Column) -> Column:
    """Format a time of day as ``HH:MM:SS.ffffff``, or return null if it is out of range."""

    def format_component(unit_micros: int, modulus: int, width: int) -> Column:
        return lpad((floor(value / unit_micros) % modulus).cast("string"), width, "0")

    hh_mm_ss = concat_ws(
        ":",
        format_component(MICROS_PER_HOUR, 24, 2),
        format_component(MICROS_PER_MINUTE, 60, 2),
        format_component(MICROS_PER_SECOND, 60, 2),
    )
    formatted = concat_ws(".", hh_mm_ss, format_component(1, MICROS_PER_SECOND, 6))
    return when(is_time_of_day(value), formatted)


def at_time_of_day(day: Column, value: Column) -> Column:
    """Combine a UTC date and a time of day into a timestamp, or null if the time is invalid."""
    epoch_micros = unix_date(day).cast("long") * MICROS_PER_DAY + value
    return when(is_time_of_day(value), timestamp_micros(epoch_micros))


def parse_datetime(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[T ]HH:MM[:SS[.ffffff]]`` as a ``timestamp_ntz``, or null if invalid.

    Spark's cast is lenient: it accepts time zones, date-only strings and surrounding whitespace.
    The regex rejects those, and the cast then rejects invalid calendar dates.
    """
    return when(text.rlike(_ISO_DATETIME_PATTERN), text).try_cast("timestamp_ntz")


def format_datetime(value: Column) -> Column:
    """Format a ``timestamp_ntz`` as a minimal ISO 8601 string.

    Seconds are omitted when both they and the fraction are zero. A nonzero fraction uses three
    digits if that loses no precision, otherwise six.
    """
    text = overlay(value.cast("string"), lit("T"), 11)
    length = F.length(text)
    return (
        when(length > len("2000-01-01T00:00:00.000"), rpad(text, 26, "0"))
        .when(length > len("2000-01-01T00:00:00"), rpad(text, 23, "0"))
        .when(text.endswith(":00"), substring(text, 1, 16))
        .otherwise(text)
    )


def datetime_micros(value: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01T00:00."""
    elapsed = value - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long")
