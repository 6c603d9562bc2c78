"""Watermarks that support timestamps before 1970.

Spark's watermark starts at the epoch, so it would treat all earlier rows as late data. Streams are
therefore watermarked on *stream time*, which is event time plus a fixed offset, and window bounds
are converted back to event time afterwards.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND, add_micros

STREAM_TIME_COLUMN = "stream_time"

# Large enough to shift year 1 past the epoch.
STREAM_TIME_OFFSET = 720_000 * DAY

_MICROSECONDS_PER_UNIT = {
    "microsecond": 1,
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}


def with_watermark(df: DataFrame, time_column: str, lateness: str) -> DataFrame:
    """Add ``STREAM_TIME_COLUMN`` and watermark it with a delay of ``lateness``."""
    shifted = df.withColumn(
        STREAM_TIME_COLUMN, add_micros(F.col(time_column), STREAM_TIME_OFFSET)
    )
    return shifted.withWatermark(STREAM_TIME_COLUMN, lateness)


def stream_window(length: str, slide: str | None) -> Column:
    """Build windows over ``STREAM_TIME_COLUMN`` that are epoch-aligned in event time."""
    slide = slide or length
    parts = re.findall(
        rf"([\d.]+)\W*({'|'.join(_MICROSECONDS_PER_UNIT)})", slide.lower()
    )
    slide_micros = sum(
        round(float(count) * _MICROSECONDS_PER_UNIT[unit]) for count, unit in parts
    )
    if not slide_micros:
        raise ValueError(f"{slide!r} is no duration such as '5 minutes'")
    return F.window(
        STREAM_TIME_COLUMN,
        length,
        slide,
        f"{STREAM_TIME_OFFSET % slide_micros} microseconds",
    )


def to_event_time(time_column: str) -> Column:
    """Convert a stream time column to event time, aliased to the last part of its dotted name."""
    return add_micros(F.col(time_column), -STREAM_TIME_OFFSET).alias(
        time_column.rpartition(".")[2]
    )
