"""Recruiter networks: connected components of authors who advertise the same links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.text import is_repost
from advertide.operators.components import connected_components
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import filter_posts_with_links
from advertide.operators.scoring import filter_likely_adverts
from advertide.operators.sizing import prepare_lookup_table
from advertide.sources.tables import read_posts
from advertide.workspace import staged


def find_advertiser_networks(posts: DataFrame) -> DataFrame:
    """Return each advertiser's network id (the network's minimum author id) and network size.

    Each link forms a star graph whose hub is its minimum author id. This gives the same components
    as pairwise edges but needs only one edge per author, however popular the link is.
    """
    adverts = filter_likely_adverts(
        filter_posts_with_links(
            drop_nulls(posts, "author_id").filter(~is_repost(posts.text))
        )
    )
    author_links = staged(
        adverts.select("author_id", F.explode("links").alias("link")).distinct()
    )
    hubs = staged(
        author_links.groupBy("link").agg(
            F.min("author_id").alias("hub"), F.count("*").alias("authors")
        )
    )
    edges = author_links.join(
        prepare_lookup_table(hubs.filter("authors > 1")), "link"
    ).select("author_id", "hub")
    components = connected_components(edges.distinct().toDF("source", "target"))

    # Attribute each link only to its hub, so summing over a network's authors does not double count.
    link_counts = author_links.select("author_id", F.lit(0).alias("links")).union(
        hubs.select("hub", F.lit(1))
    )
    authors = link_counts.groupBy("author_id").agg(F.sum("links").alias("links"))
    author_components = authors.join(
        components.withColumnRenamed("node", "author_id"), "author_id", "left"
    )
    members = staged(
        author_components.withColumn("component", F.coalesce("component", "author_id"))
    )
    network_sizes = members.groupBy("component").agg(
        F.min("author_id").alias("network_id"),
        F.count("*").alias("network_authors"),
        F.sum("links").alias("network_links"),
    )
    return members.join(prepare_lookup_table(network_sizes), "component").drop(
        "component", "links"
    )


@job
def recruiter_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into networks that advertise the same openings.

    Authors are in the same network if shared links connect them directly or transitively, which
    reveals agencies that post under many names. Reposts are excluded.
    """
    return find_advertiser_networks(read_posts(spark, data_dir))
