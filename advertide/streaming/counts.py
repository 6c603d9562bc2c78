"""Standalone counters that read the topic directly and parse only the fields they need.

Each transformation accepts topic records as either a streaming or a batch DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.entities import hashtags
from advertide.operators.counters import (
    HOUR_WINDOWS,
    MINUTE_WINDOWS,
    WindowConfig,
    assign_windows,
    keyword_counter,
    aggregate_by_window,
    total_counter,
)
from advertide.operators.messages import drop_nulls, parse_records
from advertide.operators.scoring import (
    filter_likely_adverts,
    with_advert_flag,
    with_scores,
)
from advertide.operators.watermarks import to_event_time
from advertide.sources.topics import stream_records
from advertide.streaming.runner import ROCKSDB_STATE_SETTINGS, drain_to_table

HASHTAG_WINDOWS = WindowConfig("15 minutes", slide="5 minutes")

# 2**14 registers give a standard error of 0.8% in at most 16 kB of state per window.
_AUTHOR_SKETCH_BITS = 14


def parse_timestamped_texts(records: DataFrame, *fields: str) -> DataFrame:
    """Parse text, event time and extra ``fields``, dropping rows with a null text or event time."""
    return drop_nulls(
        parse_records(records, "text", "event_time", *fields), "text", "event_time"
    )


def count_records_per_minute(records: DataFrame) -> DataFrame:
    """Count records per minute of event time, including those without text."""
    return total_counter(parse_records(records, "event_time"))


def count_adverts_per_minute(records: DataFrame) -> DataFrame:
    """Count likely adverts per minute of event time."""
    return total_counter(filter_likely_adverts(parse_timestamped_texts(records)))


def count_keywords_per_minute(records: DataFrame) -> DataFrame:
    """Count records that have text, grouped by minute and keyword."""
    return keyword_counter(with_scores(parse_timestamped_texts(records)))


def high_shares(records: DataFrame) -> DataFrame:
    """Compute the share of likely adverts per minute. Non-adverts also advance the watermark."""
    messages = with_advert_flag(parse_records(records, "text", "event_time"))
    counts = aggregate_by_window(
        messages,
        MINUTE_WINDOWS,
        total_count=F.count("*"),
        high_count=F.count_if("is_high"),
    )
    return counts.withColumn("high_share", counts.high_count / counts.total_count)


def distinct_message_counts(records: DataFrame) -> DataFrame:
    """Count messages per minute, deduplicated by id and event time.

    Deduplication uses ``groupBy`` rather than ``dropDuplicates`` to get partial aggregation before
    the shuffle. Each id stays in state exactly as long as its window is open.
    """
    messages = assign_windows(
        drop_nulls(parse_records(records, "id", "event_time"), "id"), MINUTE_WINDOWS
    )
    deduplicated = messages.groupBy(
        "window", "id", F.unix_seconds("event_time")
    ).count()
    counts = deduplicated.groupBy("window").count()
    return counts.select(
        to_event_time("window.start"), to_event_time("window.end"), "count"
    )


def advert_hashtag_counts(records: DataFrame) -> DataFrame:
    """Count likely adverts per hashtag in 15-minute windows that slide every five minutes."""
    adverts = filter_likely_adverts(parse_timestamped_texts(records, "entities"))
    exploded = adverts.withColumn("hashtag", F.explode(hashtags(F.col("entities"))))
    return aggregate_by_window(
        exploded, HASHTAG_WINDOWS, ["hashtag"], count=F.count("*")
    )


def active_authors(records: DataFrame) -> DataFrame:
    """Return the record count and approximate distinct author count for each hour."""
    approx_authors = F.hll_sketch_estimate(
        F.hll_sketch_agg("author_id", _AUTHOR_SKETCH_BITS)
    )
    messages = parse_records(records, "author_id", "event_time")
    return aggregate_by_window(
        messages, HOUR_WINDOWS, messages=F.count("*"), authors=approx_authors
    )


@job
def stream_total_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the message count for each one-minute window once it closes.

    Every record with an event time is counted, even if it has no text.
    """
    return drain_to_table(
        count_records_per_minute(stream_records(spark, data_dir)),
        "total_counter",
        out_dir,
    )


@job
def stream_high_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the count of likely adverts for each one-minute window once it closes.

    Only likely adverts advance the watermark. Minutes without one produce no row.
    """
    return drain_to_table(
        count_adverts_per_minute(stream_records(spark, data_dir)),
        "high_counter",
        out_dir,
    )


@job
def stream_keyword_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the message count per keyword for each one-minute window once it closes.

    A message is counted once under each of its keywords, or under ``''`` if it has none.
    """
    counts = count_keywords_per_minute(stream_records(spark, data_dir))
    return drain_to_table(counts, "keyword_counter", out_dir)


@job
def stream_high_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each minute's share of likely adverts, without waiting for the next advert.

    A minute with traffic but no adverts produces a row with a share of 0.
    """
    return drain_to_table(
        high_shares(stream_records(spark, data_dir)), "high_share", out_dir
    )


@job
def stream_dedup_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the distinct message count per minute, so redelivered records count only once.

    Records without an id cannot be deduplicated and are excluded.
    """
    counts = distinct_message_counts(stream_records(spark, data_dir))
    return drain_to_table(counts, "distinct_counter", out_dir, ROCKSDB_STATE_SETTINGS)


@job
def stream_sliding_hashtags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append hashtag counts for likely adverts over 15-minute sliding windows.

    A window starts every five minutes, so each advert is counted in three windows.
    """
    counts = advert_hashtag_counts(stream_records(spark, data_dir))
    return drain_to_table(counts, "hashtag_counter", out_dir)


@job
def stream_approx_active_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the approximate distinct author count per hour, without keeping ids in state.

    ``messages`` is exact, and ``authors`` is usually within two percent.
    """
    counts = active_authors(stream_records(spark, data_dir))
    return drain_to_table(counts, "active_authors", out_dir)
