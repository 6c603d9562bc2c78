"""UTC timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
_UTC_OFFSET_PATTERN = r"([+-])(\d\d):(\d\d)\z"
_WHOLE_SECONDS_LENGTH = len("2025-03-27T06:33:30")

# Timestamp format used by the feed.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers without loss of precision, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def to_period_index(timestamp: Column, length: int) -> Column:
    """Return the number of complete periods of ``length`` microseconds since the epoch."""
    return floor_div(F.unix_micros(timestamp), length)


def period_start(timestamp: Column, length: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of ``length`` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(length)))


def add_micros(timestamp: Column, micros: Column | int) -> Column:
    """Add a number of microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(to_period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / SECOND


def _parse_whole_seconds(timestamp_str: Column, pattern: str) -> Column:
    utc_str = F.concat(F.substring(timestamp_str, 1, _WHOLE_SECONDS_LENGTH), F.lit("Z"))
    return F.when(timestamp_str.rlike(pattern), utc_str.try_cast("timestamp"))


def event_time(created_at: Column) -> Column:
    """Parse a wire timestamp as UTC, truncated to seconds; null for an invalid format or date."""
    return _parse_whole_seconds(created_at, _WIRE_TIME_PATTERN)


def parse_iso_timestamp(timestamp_str: Column) -> Column:
    """Like ``event_time``, but allow a space for the T, and an optional fraction and UTC offset."""
    sign, hours, minutes = (
        F.regexp_extract(timestamp_str, _UTC_OFFSET_PATTERN, group)
        for group in (1, 2, 3)
    )
    offset = hours.try_cast("long") * HOUR + minutes.try_cast("long") * MINUTE
    utc_adjustment = F.when(sign == "-", offset).when(sign == "+", -offset).otherwise(0)
    return add_micros(
        _parse_whole_seconds(timestamp_str, _ISO_TIME_PATTERN), utc_adjustment
    )
