"""Link analytics: job listings deduplicated by URL, and the health of linked hosts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.entities import extract_urls, link_host
from advertide.functions.terms import KEYWORD_SEPARATOR, TOPIC_TERMS
from advertide.operators.evaluation import with_column_evaluated_once
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import filter_posts_with_links, deduplicate_posts
from advertide.operators.scoring import filter_adverts_with_topics, with_advert_flag
from advertide.sources.tables import read_posts

_FIRST_ERROR_STATUS = 400


def _encode_topic_bitmask(topics: Column) -> Column:
    """Encode a topic set as a bitmask, so sets can be unioned with a fixed-size aggregate."""
    sorted_terms = F.lit(sorted(TOPIC_TERMS))

    def add_topic_bit(mask: Column, topic: Column) -> Column:
        index = F.array_position(sorted_terms, topic).cast("int") - 1
        return mask + F.call_function("shiftleft", F.lit(1).cast("long"), index)

    return F.aggregate(topics, F.lit(0).cast("long"), add_topic_bit)


def _decode_topic_bitmask(mask: Column) -> Column:
    return F.filter(
        F.lit(sorted(TOPIC_TERMS)), lambda _, index: F.bit_get(mask, index) == 1
    )


def build_listings(posts: DataFrame) -> DataFrame:
    """Aggregate timestamped likely adverts by link: post and author counts, time range, topics."""
    adverts = deduplicate_posts(
        filter_adverts_with_topics(
            filter_posts_with_links(drop_nulls(posts, "created_at"))
        ),
        "author_id",
        "created_at",
        "links",
        _encode_topic_bitmask(F.col("topics")).alias("topics"),
    )
    per_link = adverts.withColumn("link", F.explode("links")).groupBy("link")
    return per_link.agg(
        F.count("*").alias("posts"),
        F.count_distinct("author_id").alias("authors"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.min(F.struct("created_at", "post_id"))["post_id"].alias("first_post_id"),
        F.array_join(
            _decode_topic_bitmask(F.bit_or("topics")), KEYWORD_SEPARATOR
        ).alias("topics"),
    )


def compute_host_health(posts: DataFrame) -> DataFrame:
    """Compute each host's link and post counts, and the share of checked links that are broken."""
    flattened = posts.withColumns(
        {
            "links": extract_urls(posts.entities),
            "statuses": F.col("entities.urls.status"),
        }
    )
    posts_with_links = with_advert_flag(flattened.filter(F.size("statuses") > 0))
    deduplicated = deduplicate_posts(posts_with_links, "is_high", "links", "statuses")
    with_hosts = with_column_evaluated_once(
        deduplicated, "hosts", F.transform("links", link_host)
    )
    entries = drop_nulls(
        with_hosts.select("*", F.posexplode("hosts").alias("at", "host")), "host"
    )
    status = entries.statuses[entries.at]
    is_first_in_post = F.array_position("hosts", entries.host) == entries.at + 1
    return entries.groupBy("host").agg(
        F.count("*").alias("entries"),
        F.count_distinct(entries.links[entries.at]).alias("links"),
        F.count_if(is_first_in_post).alias("posts"),
        F.count_if(is_first_in_post & entries.is_high).alias("high_posts"),
        F.count(status).alias("checked"),
        F.avg((status >= _FIRST_ERROR_STATUS).cast("int")).alias("broken_share"),
    )


@job
def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct job openings by link, with how long and how widely each was advertised.

    One opening is often advertised many times, so counting adverts overstates demand. Reposts are
    included.
    """
    return build_listings(read_posts(spark, data_dir))


@job
def link_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post counts, advert counts and the broken link rate for each linked host.

    A link is broken if it was checked and returned an HTTP status of 400 or above.
    """
    return compute_host_health(read_posts(spark, data_dir))
