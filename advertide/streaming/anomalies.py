"""Detect traffic anomalies in the message stream: per-author bursts and keyword spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.times import MINUTE, add_micros
from advertide.operators.counters import MINUTE_WINDOWS, WindowConfig, assign_windows
from advertide.operators.messages import drop_nulls, parse_records
from advertide.operators.scoring import with_advert_flag, with_topics
from advertide.operators.watermarks import (
    STREAM_TIME_COLUMN,
    to_event_time,
    with_watermark,
)
from advertide.sources.topics import stream_records
from advertide.streaming.counts import parse_timestamped_texts
from advertide.streaming.runner import (
    LOCAL_SESSION_MERGE_SETTINGS,
    ROCKSDB_STATE_SETTINGS,
    drain_to_table,
)

BURST_SETTINGS = ROCKSDB_STATE_SETTINGS | LOCAL_SESSION_MERGE_SETTINGS

_SPIKE_MINUTES = 10
_WINDOWS_PER_HOUR = 60 // _SPIKE_MINUTES


def author_bursts(records: DataFrame, pause: str = "5 minutes") -> DataFrame:
    """Count each author's messages per session window, using ``pause`` as the gap duration."""
    messages = parse_records(records, "text", "author_id", "event_time")
    flagged = with_advert_flag(drop_nulls(messages, "author_id", "event_time"))
    bursts = (
        with_watermark(flagged, "event_time", MINUTE_WINDOWS.lateness)
        .groupBy("author_id", F.session_window(STREAM_TIME_COLUMN, pause))
        .agg(
            F.count("*").alias("messages"), F.count_if("is_high").alias("high_messages")
        )
    )
    session_bounds = to_event_time("session_window.start"), to_event_time(
        "session_window.end"
    )
    return bursts.select("author_id", *session_bounds, "messages", "high_messages")


def keyword_spikes(
    records: DataFrame, min_count: int = 5, factor: float = 3
) -> DataFrame:
    """Return ten-minute windows in which a keyword's count exceeds ``factor`` times its baseline.

    The baseline is the mean ten-minute count over the previous hour. A single sliding window covers
    that hour and the next ten minutes, so the only state is two counts per window, which the
    watermark evicts.
    """
    tagged = with_topics(parse_timestamped_texts(records))
    mentions = tagged.select("event_time", F.explode("topics").alias("keyword"))
    windows = WindowConfig(
        f"{60 + _SPIKE_MINUTES} minutes", slide=f"{_SPIKE_MINUTES} minutes"
    )
    end = to_event_time("window.end")
    start = add_micros(end, -_SPIKE_MINUTES * MINUTE)
    counts = (
        assign_windows(mentions, windows)
        .withColumn("is_recent", F.col("event_time") >= start)
        .groupBy("window", "keyword")
        .agg(
            F.count_if("is_recent").alias("count"),
            F.count_if(~F.col("is_recent")).alias("previous_hour"),
        )
    )
    count = F.col("count")
    spikes = counts.filter(
        (count >= min_count)
        & (count * _WINDOWS_PER_HOUR > factor * counts.previous_hour)
    )
    return spikes.select(start.alias("start"), end, "keyword", "count", "previous_hour")


@job
def stream_author_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each author's completed message bursts to help detect automated posting.

    A burst ends once its author has been inactive for more than five minutes.
    """
    bursts = author_bursts(stream_records(spark, data_dir))
    return drain_to_table(bursts, "author_bursts", out_dir, BURST_SETTINGS)


@job
def stream_keyword_spikes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append an alert when a keyword's mention rate spikes relative to the previous hour.

    A spike requires at least five mentions in ten minutes, at over three times that hour's rate.
    """
    spikes = keyword_spikes(stream_records(spark, data_dir))
    return drain_to_table(spikes, "keyword_spikes", out_dir)
