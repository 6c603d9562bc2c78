"""Estimate distinct advertisers per topic with mergeable sketches, without shuffling author ids.

Sketches ignore repeated values, so no shuffle is needed to deduplicate posts either.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.terms import TOPIC_TERMS
from advertide.functions.times import to_utc_date
from advertide.operators.messages import drop_nulls
from advertide.operators.scoring import filter_adverts_with_topics, explode_topics
from advertide.sinks.versioned import VersionedTable
from advertide.sources.tables import read_posts
from advertide.workspace import resolve_job_folder, staged

AUTHOR_SKETCH_SCHEMA = "keyword string, authors binary, day date"

# 2**14 entries give both HyperLogLog and Theta sketches a standard error of 0.8%.
_SKETCH_BITS = 14


def build_daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of advertisers (at most 16 kB) for each topic and day."""
    mentions = explode_topics(
        filter_adverts_with_topics(drop_nulls(posts, "author_id", "created_at"))
    )
    per_day = mentions.groupBy("keyword", to_utc_date(mentions.created_at).alias("day"))
    return per_day.agg(F.hll_sketch_agg("author_id", _SKETCH_BITS).alias("authors"))


def merge_author_sketches(table: VersionedTable, sketches: DataFrame) -> None:
    """Merge new sketches into the stored sketches for the same days. The merge is idempotent."""
    updates = staged(sketches)
    days = [day for (day,) in updates.select("day").distinct().collect()]
    per_day = table.read(days).unionByName(updates).groupBy("keyword", "day")
    table.replace_days(
        per_day.agg(F.hll_union_agg("authors").alias("authors")), "summaries"
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct advertisers per topic using only the sketches."""
    cumulative_sketch = F.hll_union_agg("authors").over(
        Window.partitionBy("keyword").orderBy("day")
    )
    return sketches.select(
        "keyword",
        "day",
        F.hll_sketch_estimate("authors").alias("authors_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("authors_to_date"),
    )


def estimate_advertiser_overlap(posts: DataFrame) -> DataFrame:
    """Estimate the advertiser intersection and union sizes for each pair of advertised topics.

    Uses Theta sketches because they support intersection. At up to 256 kB for each of the 35
    topic terms, they are also small enough to broadcast.
    """
    mentions = explode_topics(
        filter_adverts_with_topics(drop_nulls(posts, "author_id"))
    )
    author_sketch = F.theta_sketch_agg("author_id", _SKETCH_BITS)
    sketches = staged(mentions.groupBy("keyword").agg(author_sketch))
    later_terms = F.filter(
        F.lit(list(TOPIC_TERMS)), lambda term: term > F.col("keyword_a")
    )
    pairs = (
        sketches.toDF("keyword_a", "a")
        .withColumn("keyword_b", F.explode(later_terms))
        .join(F.broadcast(sketches.toDF("keyword_b", "b")), "keyword_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _SKETCH_BITS))
    overlap = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "keyword_a",
        "keyword_b",
        overlap.alias("both_authors"),
        union_size.alias("either_authors"),
    )


@job
def approx_keyword_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct advertisers per topic from stored daily sketches.

    Sketches are persisted in ``out_dir`` and updated incrementally, so a daily run needs only the
    new posts, including late arrivals.
    """
    path = f"{resolve_job_folder(spark, 'keyword_authors', out_dir)}/author_summaries"
    sketch_table = VersionedTable(spark, path, AUTHOR_SKETCH_SCHEMA, ["day"])
    merge_author_sketches(
        sketch_table, build_daily_author_sketches(read_posts(spark, data_dir))
    )
    return estimate_distinct_authors(sketch_table.read())


@job
def approx_advertiser_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many authors advertise both topics of each pair, across all their posts.

    A high ratio of ``both_authors`` to ``either_authors`` means that the same recruiters cover
    both topics.
    """
    return estimate_advertiser_overlap(read_posts(spark, data_dir))
