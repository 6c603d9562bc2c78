"""Event-time windowed counts. In streaming, each window is emitted once and its state evicted."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.functions.scores import is_high, split_keywords
from advertide.operators.messages import drop_nulls
from advertide.operators.watermarks import stream_window, to_event_time, with_watermark

COUNTER_SCHEMA = "start timestamp, end timestamp, count bigint"
KEYWORD_COUNTER_SCHEMA = "start timestamp, end timestamp, keyword string, count bigint"


@dataclass(frozen=True)
class WindowConfig:
    """Settings for epoch-aligned event-time windows. ``lateness`` is the watermark delay."""

    length: str = "1 minute"
    lateness: str = "1 minute"
    slide: str | None = None


MINUTE_WINDOWS = WindowConfig()
HOUR_WINDOWS = WindowConfig("1 hour")


def assign_windows(df: DataFrame, windows: WindowConfig) -> DataFrame:
    """Add the ``window`` for each row's ``event_time``. Only these rows advance the watermark.

    Window bounds are in stream time, so convert them with ``to_event_time``.
    """
    watermarked = with_watermark(
        drop_nulls(df, "event_time"), "event_time", windows.lateness
    )
    return watermarked.withColumn(
        "window", stream_window(windows.length, windows.slide)
    )


def aggregate_by_window(
    df: DataFrame, windows: WindowConfig, keys: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Aggregate by window and keys, returning ``start``, ``end``, the keys and the measures."""
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    grouped = assign_windows(df, windows).groupBy("window", *keys).agg(*agg_exprs)
    return grouped.select(
        to_event_time("window.start"), to_event_time("window.end"), *keys, *measures
    )


def total_counter(
    messages: DataFrame, windows: WindowConfig = MINUTE_WINDOWS
) -> DataFrame:
    """Count messages per window."""
    return aggregate_by_window(messages, windows, count=F.count("*"))


def high_counter(
    scored: DataFrame, windows: WindowConfig = MINUTE_WINDOWS
) -> DataFrame:
    """Count likely adverts per window.

    Only likely adverts advance the watermark, and windows without any produce no row.
    """
    return total_counter(scored.filter(is_high(F.col("confidence"))), windows)


def keyword_counter(
    scored: DataFrame, windows: WindowConfig = MINUTE_WINDOWS, keep_empty: bool = True
) -> DataFrame:
    """Count messages with non-null text per window and keyword.

    Messages without keywords are counted under ``''``, or dropped if ``keep_empty`` is false.
    """
    filtered = scored if keep_empty else scored.filter(F.col("keywords") != "")
    mentions = filtered.withColumn(
        "keyword", F.explode(split_keywords(F.col("keywords")))
    )
    return aggregate_by_window(mentions, windows, ["keyword"], count=F.count("*"))
