"""Timestamp arithmetic in UTC microseconds, so results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.common import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3600, 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

TimestampLike = datetime | str | Column

_DATE = r"\d{4}-\d\d-\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def seconds_to_micros(seconds: float) -> int:
    """Convert seconds to microseconds, rounded to the nearest integer."""
    return round(seconds * MICROS_PER_SECOND)


def as_timestamp(value: TimestampLike) -> Column:
    """Convert a datetime or ISO-8601 string to a timestamp literal.

    Values without a time zone are treated as UTC. A Column is returned unchanged.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((value - EPOCH) // timedelta(microseconds=1)))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string with microsecond precision, defaulting to UTC. Invalid input returns null."""
    text = as_column(text)
    prefix_pattern = rf"\A{_DATE}[T ]\d\d:\d\d"
    normalized = (
        F.when(text.rlike(rf"{prefix_pattern}{_SECONDS}{_ZONE}\z"), text)
        .when(text.rlike(rf"{prefix_pattern}{_SECONDS}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"{prefix_pattern}{_ZONE}\z"),
            F.regexp_replace(text, prefix_pattern, "$0:00"),
        )
        .when(text.rlike(rf"{prefix_pattern}\z"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp_ltz")


def is_after_epoch(time: ColumnOrName) -> Column:
    """Check whether ``time`` is after the Unix epoch. An uninitialized clock reports 1970-01-01 or earlier."""
    return as_column(time) > as_timestamp(EPOCH)


def add_seconds(time: ColumnOrName, seconds: float) -> Column:
    """Add a fixed number of seconds to ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + seconds_to_micros(seconds))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def floor_time(time: ColumnOrName, seconds: float) -> Column:
    """Round ``time`` down to a multiple of ``seconds`` since the Unix epoch."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, seconds_to_micros(seconds))
    )


def ceil_time(time: ColumnOrName, seconds: float) -> Column:
    """Round ``time`` up to a multiple of ``seconds`` since the Unix epoch."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, seconds_to_micros(seconds))
    )


def time_grid(start: ColumnOrName, end: ColumnOrName, seconds: float) -> Column:
    """Return epoch-aligned timestamps spaced ``seconds`` apart in ``[start, end)``, or null if there are none."""
    first = F.unix_micros(ceil_time(start, seconds))
    last = F.unix_micros(end) - 1
    grid_micros = F.when(
        first <= last,
        F.sequence(first, last, F.lit(seconds_to_micros(seconds)).cast("long")),
    )
    return F.transform(grid_micros, F.timestamp_micros)


def truncate_to_millis(time: ColumnOrName) -> Column:
    """Truncate ``time`` to milliseconds, the precision of the clean and alert topics."""
    return floor_time(time, 0.001)


def utc_date(time: ColumnOrName) -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))
