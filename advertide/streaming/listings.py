"""Emit an alert when a listing's link first appears, or reappears after more than 24 hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.scores import is_high
from advertide.functions.text import is_repost
from advertide.functions.times import DAY, micros_between
from advertide.operators.counters import WindowConfig, assign_windows
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import filter_posts_with_links
from advertide.operators.scoring import with_scores
from advertide.operators.watermarks import to_event_time
from advertide.sinks import BatchSink
from advertide.sinks.files import BatchedTable
from advertide.sources.tables import stream_table
from advertide.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    create_backlog_job,
)
from advertide.workspace import resolve_job_folder

ALERT_SCHEMA = "link string, post_id bigint, created_at timestamp, author_id bigint, keywords string"


def extract_advert_links(posts: DataFrame) -> DataFrame:
    """Return one row per link in each likely advert, excluding reposts and null timestamps."""
    originals = drop_nulls(posts, "created_at").filter(~is_repost(F.col("text")))
    adverts = with_scores(filter_posts_with_links(originals)).filter(
        is_high(F.col("confidence"))
    )
    return adverts.select(
        F.explode("links").alias("link"),
        "post_id",
        "created_at",
        "author_id",
        "keywords",
    )


def detect_new_listings(posts: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Return occurrences of links not seen in the previous 24 hours. Requires update output mode.

    Only a link's first occurrence of the day can qualify, and only its last occurrence on the
    previous day can suppress it. A two-day window tracks both as plain aggregates, so even hot keys
    are partially aggregated before the shuffle, and the watermark evicts the state afterwards.
    A window is emitted only by the first micro-batch that contains data for its second day.
    """
    links = extract_advert_links(posts).withColumns(
        {"event_time": F.col("created_at"), "batch_time": F.current_timestamp()}
    )
    windowed = assign_windows(links, WindowConfig("2 days", lateness, slide="1 day"))
    time_to_window_end = micros_between(links.created_at, to_event_time("window.end"))
    flagged = windowed.withColumn("today", time_to_window_end <= DAY)
    occurrence = F.struct("created_at", "post_id", "author_id", "keywords")
    state = flagged.groupBy("window", "link").agg(
        F.min(F.when(flagged.today, occurrence)).alias("first"),
        F.max(F.when(~flagged.today, flagged.created_at)).alias("last_seen_yesterday"),
        F.min(F.when(flagged.today, flagged.batch_time)).alias("first_batch"),
        F.max("batch_time").alias("this_batch"),
    )
    gap = micros_between(state.last_seen_yesterday, F.col("first.created_at"))
    is_new_listing = (state.first_batch == state.this_batch) & (
        gap.isNull() | (gap > DAY)
    )
    return state.filter(is_new_listing).select(
        "link", "first.post_id", "first.created_at", "first.author_id", "first.keywords"
    )


def start_listing_alerts(run: StreamJob, posts: DataFrame, sink: BatchSink) -> None:
    """Append an alert to ``sink`` in the same micro-batch in which a new listing arrives."""
    run.start(
        "listing_alerts",
        detect_new_listings(posts),
        sink,
        ROCKSDB_STATE_SETTINGS,
        output_mode="update",
    )


@job
def stream_new_listing_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one alert per new listing, suppressing repeats while it is still being advertised.

    A listing is a link in a likely advert. It counts as new again after more than 24 hours without
    an occurrence. Alerts are emitted immediately: across batches, the first occurrence to arrive
    triggers the alert, even if one with an earlier event time arrives later.
    """
    folder = resolve_job_folder(spark, "listing_alerts", out_dir)
    table = BatchedTable(f"{folder}/listing_alerts")
    with create_backlog_job(spark, folder) as run:
        start_listing_alerts(run, stream_table(spark, data_dir, "posts"), table)
    return table.read(spark, ALERT_SCHEMA)
