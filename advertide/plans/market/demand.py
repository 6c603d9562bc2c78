"""Topic demand: daily trends, co-occurrence and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.terms import KEYWORD_SEPARATOR
from advertide.functions.text import is_repost
from advertide.functions.times import to_utc_date
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import deduplicate_posts, with_links
from advertide.operators.scoring import filter_adverts_with_topics, explode_topics
from advertide.operators.sizing import broadcast_if_small
from advertide.sources.tables import read_posts
from advertide.workspace import staged


def compute_daily_demand(posts: DataFrame) -> DataFrame:
    """Count daily adverts, advertisers and links per topic, with growth. Excludes reposts."""
    originals = with_links(
        drop_nulls(posts, "created_at").filter(~is_repost(posts.text))
    )
    day = to_utc_date(posts.created_at).alias("day")
    adverts = deduplicate_posts(
        filter_adverts_with_topics(originals), day, "author_id", "topics", "links"
    )
    exploded = explode_topics(adverts).select(
        "*", F.posexplode_outer("links").alias("link_no", "link")
    )
    is_first_link_row = F.coalesce("link_no", F.lit(0)) == 0
    counts = exploded.groupBy("day", "keyword").agg(
        F.count_if(is_first_link_row).alias("posts"),
        F.count_distinct("author_id").alias("authors"),
        F.count_distinct("link").alias("links"),
        F.count_if(is_first_link_row & (exploded.topic_no == 0)).alias("adverts"),
    )
    previous_day = (
        Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    previous_posts = F.sum("posts").over(previous_day)
    return counts.withColumns(
        {
            "share": counts.posts / F.sum("adverts").over(Window.partitionBy("day")),
            "previous_posts": F.coalesce(previous_posts, F.lit(0)),
            "growth": counts.posts / previous_posts - 1,
        }
    ).drop("adverts")


def build_topic_baskets(posts: DataFrame) -> DataFrame:
    """Count likely adverts for each distinct sorted topic set, stored in ``rest``.

    The itemset column ``bundle`` starts empty; ``_extend_itemsets`` fills it from ``rest``.
    """
    adverts = deduplicate_posts(
        filter_adverts_with_topics(posts), F.sort_array("topics").alias("rest")
    )
    baskets = adverts.groupBy("rest").agg(F.count("*").alias("posts"))
    return staged(baskets).withColumn("bundle", F.array().cast("array<string>"))


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend each itemset by one topic, emitting a row per remaining topic (at most 35)."""
    exploded = baskets.select("*", F.posexplode("rest").alias("at", "topic"))
    return exploded.select(
        F.slice("rest", exploded.at + 2, F.size("rest")).alias("rest"),
        "posts",
        F.array_append("bundle", exploded.topic).alias("bundle"),
    )


def _count_support(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("bundle").agg(F.sum("posts").alias("posts"))


def compute_topic_pair_lift(baskets: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` for each pair of topics."""
    singletons = _extend_itemsets(baskets)
    pairs = _count_support(_extend_itemsets(singletons)).select(
        F.col("bundle")[0].alias("keyword_a"),
        F.col("bundle")[1].alias("keyword_b"),
        F.col("posts").alias("posts_both"),
    )
    per_keyword = _count_support(singletons).select(F.col("bundle")[0], "posts")
    for side in "ab":
        pairs = pairs.join(
            per_keyword.toDF(f"keyword_{side}", f"posts_{side}"), f"keyword_{side}"
        )
    total_adverts = baskets.select(F.sum("posts")).scalar()
    lift = (pairs.posts_both / pairs.posts_a) * (total_adverts / pairs.posts_b)
    return pairs.select(
        "keyword_a", "keyword_b", "posts_both", "posts_a", "posts_b", lift.alias("lift")
    )


def find_frequent_itemsets(
    baskets: DataFrame,
    max_size: int = 5,
    min_posts: int = 5,
    min_support: float = 0.005,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` topics that meet ``min_posts`` and ``min_support``.

    Only frequent itemsets are extended (Apriori pruning), so a post containing every term is
    fully counted without being expanded into all its subsets.
    """
    total_adverts = baskets.select(F.sum("posts")).first()[0] or 1
    support = F.col("posts") / total_adverts
    itemsets = _count_support(baskets).limit(0)
    for _ in range(max_size):
        candidates = _extend_itemsets(baskets)
        counts = _count_support(candidates)
        frequent = staged(
            counts.filter((counts.posts >= min_posts) & (support >= min_support))
        )
        itemsets = itemsets.union(frequent)
        baskets = candidates.join(
            broadcast_if_small(frequent.select("bundle")), "bundle", "left_semi"
        )
    return itemsets.filter(F.size("bundle") > 1).select(
        F.array_join("bundle", KEYWORD_SEPARATOR).alias("bundle"),
        F.size("bundle").alias("size"),
        "posts",
        support.alias("support"),
    )


@job
def keyword_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each topic's daily demand by adverts, advertisers and distinct links.

    Reposts are excluded. ``share`` is the fraction of that day's adverts, and ``growth`` is
    relative to the previous calendar day.
    """
    return compute_daily_demand(read_posts(spark, data_dir))


@job
def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence counts and lift for topic pairs in likely adverts.

    A ``lift`` of 1 means that the two topics occur independently.
    """
    return compute_topic_pair_lift(build_topic_baskets(read_posts(spark, data_dir)))


@job
def keyword_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of up to five topics that frequently co-occur in adverts.

    A set is included if all its topics appear together in at least five likely adverts and in at
    least 0.5% of all likely adverts.
    """
    return find_frequent_itemsets(build_topic_baskets(read_posts(spark, data_dir)))
