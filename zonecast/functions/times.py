"""Wall-clock time arithmetic that is independent of the session time zone.

All times are ``timestamp_ntz``. ``date_format``, ``date_trunc`` and ``timestampdiff`` are avoided
on purpose: they convert through the session time zone and shift times that fall in a DST gap.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    hour,
    lit,
    octet_length,
    rpad,
    substring,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

EPOCH = datetime(1970, 1, 1)

# Accepted formats. The subsequent cast rejects invalid values such as 30 February.
_MINUTE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d"
_BOOKING_TIME_PATTERN = _MINUTE_PREFIX_PATTERN + r"\z"
_EVENT_TIME_PATTERN = _MINUTE_PREFIX_PATTERN + r":\d\d(?:\.\d+)?\z"

_MINUTE_TEXT_LENGTH = len("yyyy-MM-dd HH:mm")
_SECOND_TEXT_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_MICROSECOND_TEXT_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")

# 2000 years before 1970, a whole number of leap cycles.
_STREAM_CLOCK_ORIGIN = "-0030-01-01 00:00:00"


def moment(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def of_days(cls, start: date, end: date) -> "Period":
        """Create a period from 00:00 on ``start`` to 00:00 on ``end``."""
        return cls(*(datetime(day.year, day.month, day.day) for day in (start, end)))

    def contains(self, column: str) -> Column:
        """Return a range predicate that Spark can push down to the file scan."""
        return (col(column) >= moment(self.start)) & (col(column) < moment(self.end))


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{int(duration.total_seconds())} seconds"


def window_start(column: str, duration: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window, or null for a null timestamp.

    ``window`` alone would drop rows with a null timestamp. Spark allows one window per projection.
    """
    timestamp = col(column)
    window = F.window(coalesce(timestamp, moment(EPOCH)), format_duration(duration))
    return when(timestamp.isNotNull(), window["start"])


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds; return null if invalid."""
    return when(text.rlike(_EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_booking_time(date: Column, time: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date and ``HH:mm`` time into a timestamp; return null if invalid."""
    text = concat(date, lit(" "), time)
    return when(text.rlike(_BOOKING_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_event_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, adding six fractional digits if nonzero."""
    text = timestamp.cast("string")
    padded = rpad(text, _MICROSECOND_TEXT_LENGTH, "0")
    return when(octet_length(text) > _SECOND_TEXT_LENGTH, padded).otherwise(text)


def format_window_label(timestamp: Column) -> Column:
    """Format a timestamp as the ``yyyy-MM-dd HH:mm`` label users see when selecting a window."""
    return substring(timestamp.cast("string"), 1, _MINUTE_TEXT_LENGTH)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return ``hour`` (0 to 23) and ``day_of_week`` (Monday is 0) for use with ``withColumns``."""
    return {"hour": hour(timestamp), "day_of_week": weekday(timestamp)}


def weekend_flag(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (day_of_week >= 5).cast("int")


def to_stream_clock(timestamp: Column) -> Column:
    """Convert a wall-clock time to the instant that watermarks require, at second precision.

    A new stream's watermark starts at 1970 and would silently drop older events. Event times are
    therefore shifted forward by 2000 years: 2024 appears as 4024 in Spark's progress reports.
    """
    origin = lit(_STREAM_CLOCK_ORIGIN).cast("timestamp_ntz")
    return timestamp_seconds((timestamp - origin).cast("bigint"))


def from_stream_clock(instant: Column) -> Column:
    """Convert an instant from :func:`to_stream_clock` back to wall-clock time."""
    origin = lit(_STREAM_CLOCK_ORIGIN).cast("timestamp_ntz")
    return origin + unix_seconds(instant).cast("interval second")
