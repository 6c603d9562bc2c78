"""Author profiles that distinguish job boards from people by volume, advert share and frequency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.text import is_repost
from advertide.functions.times import MINUTE, SECOND, to_utc_date
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import deduplicate_posts
from advertide.operators.scoring import with_topics
from advertide.operators.sequences import with_preceding_max
from advertide.sources.tables import read_posts
from advertide.workspace import staged


def _count_post_gaps(posts: DataFrame) -> DataFrame:
    """Build a per-author histogram of the ``gap`` between consecutive posts, in microseconds."""
    ts = F.col("at")
    timestamped = drop_nulls(posts, "created_at").withColumn(
        "at", F.unix_micros("created_at")
    )
    per_timestamp = timestamped.groupBy("author_id", "at").count()
    lagged = with_preceding_max(
        per_timestamp, "before", ts, ["author_id"], ts, 10 * MINUTE
    )
    gap_to_previous = F.struct(
        (ts - F.col("before")).alias("gap"), F.lit(1).alias("times")
    )
    zero_gaps = F.struct(F.lit(0).alias("gap"), (F.col("count") - 1).alias("times"))
    gaps = lagged.select("author_id", F.inline(F.array(gap_to_previous, zero_gaps)))
    valid_gaps = gaps.filter(gaps.gap.isNotNull() & (gaps.times > 0))
    return valid_gaps.groupBy("author_id", "gap").agg(F.sum("times").alias("times"))


def compute_median_gaps(posts: DataFrame) -> DataFrame:
    """Compute each author's exact median time between posts.

    Only distinct gaps are sorted. Their sum cannot exceed the time span of the data, so a year
    yields at most eight million per author, regardless of post volume.
    """
    by_gap = Window.partitionBy("author_id").orderBy("gap")
    running_window = by_gap.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = by_gap.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = _count_post_gaps(posts).withColumns(
        {
            "through": F.sum("times").over(running_window),
            "half": F.sum("times").over(full_window) / 2,
        }
    )
    median_rows = ranked.filter(
        ranked.half.between(ranked.through - ranked.times, ranked.through)
    )
    return median_rows.groupBy("author_id").agg(
        (F.avg("gap") / SECOND).alias("median_gap_seconds")
    )


def get_top_topic_per_author(posts: DataFrame) -> DataFrame:
    """Return each author's most frequent topic, breaking ties alphabetically."""
    mentions = posts.select("author_id", F.explode("topics").alias("keyword"))
    counts = mentions.groupBy("author_id", "keyword").count()
    top_keyword = F.min(F.struct(-F.col("count"), "keyword"))["keyword"]
    return counts.groupBy("author_id").agg(top_keyword.alias("top_keyword"))


def build_author_profiles(posts: DataFrame) -> DataFrame:
    """Build one profile per author, scanning texts once and never collecting an author's posts."""
    features = staged(
        deduplicate_posts(
            with_topics(drop_nulls(posts, "author_id")),
            "author_id",
            "created_at",
            "topics",
            "is_high",
            is_repost(posts.text).alias("is_repost"),
        ).drop("post_id")
    )
    activity = features.groupBy("author_id").agg(
        F.count("*").alias("posts"),
        F.count_if("is_high").alias("high_posts"),
        F.count_if("is_repost").alias("reposts"),
        F.min("created_at").alias("first_post"),
        F.max("created_at").alias("last_post"),
        F.count_distinct(to_utc_date(F.col("created_at"))).alias("active_days"),
    )
    joined = activity.join(get_top_topic_per_author(features), "author_id", "left")
    return joined.join(compute_median_gaps(features), "author_id", "left").select(
        "author_id",
        "posts",
        "high_posts",
        "reposts",
        "top_keyword",
        "first_post",
        "last_post",
        "active_days",
        "median_gap_seconds",
    )


@job
def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every author by volume, advert share, top topic and posting frequency.

    Job boards have many posts, nearly all of them likely adverts, at short, regular intervals.
    Posts without a timestamp count only towards the totals and the top topic.
    """
    return build_author_profiles(read_posts(spark, data_dir))
