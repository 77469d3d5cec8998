"""Timestamp arithmetic that is independent of the session time zone.

The data has two timestamp types. Instants (`timestamp`) are truncated to minutes and dates in UTC.
Wall-clock times (`timestamp_ntz`) have no time zone and are never converted. `date_trunc`, `date_format`
and `to_date` convert through the session time zone, which can shift dates and skip the daylight-saving
hour, so these functions use epoch microseconds instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    localtimestamp,
    pmod,
    substring_index,
    timestamp_micros,
    unix_micros,
)

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for `window`, `session_window` and `withWatermark`."""
    return f"{to_micros(duration)} microseconds"


def ntz_literal_or_now(dt: datetime | None) -> Column:
    """A fixed clock reading, or the session's wall clock for None."""
    if dt is None:
        return localtimestamp()
    return lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp` literal. Naive datetimes are assumed to be in UTC."""
    return lit(to_utc(dt).isoformat()).cast("timestamp")


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round `number` down to a multiple of `step`, toward negative infinity."""
    return number - pmod(number, step)


def floor_div(number: Column, divisor: int) -> Column:
    """Divide by `divisor`, rounding toward negative infinity."""
    return call_function("div", floor_to_multiple(number, divisor), lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one clock reading to another."""
    return call_function("div", _to_column(end) - _to_column(start), expr(_MICROSECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds, with their fraction, from one clock reading to another."""
    return micros_between(start, end) / MICROS_PER_SECOND


def ntz_to_micros(timestamp_ntz: Column | str) -> Column:
    """A clock reading as microseconds since the same clock read 1970-01-01 00:00."""
    return micros_between(expr(_EPOCH), timestamp_ntz)


def micros_to_ntz(micros: Column) -> Column:
    """Convert epoch microseconds to a `timestamp_ntz`. Inverse of `ntz_to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def floor_ntz(timestamp_ntz: Column | str, interval: timedelta) -> Column:
    """A clock reading cut down to a whole multiple of `span`."""
    return micros_to_ntz(
        floor_to_multiple(ntz_to_micros(timestamp_ntz), to_micros(interval))
    )


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` in UTC."""
    return timestamp_micros(
        floor_to_multiple(unix_micros(timestamp), to_micros(interval))
    )


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight-saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), to_micros(DAY)).cast("int")
    )


def ntz_to_date(timestamp_ntz: Column | str) -> Column:
    return _to_column(timestamp_ntz).cast("date")


def format_ntz(timestamp_ntz: Column | str) -> Column:
    """A clock reading as `yyyy-MM-dd HH:mm:ss`, with the fraction cut off."""
    return substring_index(_to_column(timestamp_ntz).cast("string"), ".", 1)
