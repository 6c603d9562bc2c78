"""Rank hashtags by relevance to the hiring hashtags using personalised PageRank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.terms import INTENT_TERMS
from advertide.operators.sizing import BROADCAST_THRESHOLD_BYTES, estimate_size_bytes
from advertide.plans.hashtags.graph import TagGraph, build_tag_graph
from advertide.sources.tables import read_posts
from advertide.workspace import staged

INTENT_HASHTAGS = tuple(term[1:] for term in INTENT_TERMS if term.startswith("#"))

DAMPING = 0.85

_STEPS_PER_CHECKPOINT = 4


def compute_personalized_pagerank(
    graph: TagGraph,
    seed_tags: Sequence[str] = INTENT_HASHTAGS,
    steps: int = 20,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Compute each tag's PageRank score for a random walk that restarts at ``seed_tags``.

    If the graph contains no seed tags, restarts are uniform over all tags. Scores that fit within
    ``broadcast_bytes`` are broadcast. Otherwise they are checkpointed after each iteration and
    joined to the edges with a shuffle join, where Spark can split skewed partitions.
    """
    tags = staged(graph.nodes())
    can_broadcast = estimate_size_bytes(tags) <= broadcast_bytes
    steps_per_checkpoint = (
        _STEPS_PER_CHECKPOINT if can_broadcast and graph.crowds is None else 1
    )

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if can_broadcast else df

    is_seed = tags.hashtag.isin(*seed_tags)
    seed_count, tag_count = tags.select(F.count_if(is_seed), F.count("*")).first()
    restart_prob = (
        is_seed.cast("int") / seed_count if seed_count else F.lit(1 / max(tag_count, 1))
    )
    tags = tags.withColumn("base", restart_prob)

    def build_transitions(links: DataFrame) -> DataFrame:
        """Add the transition (``share``) and destination restart (``base``) probabilities."""
        with_strength = links.join(
            maybe_broadcast(tags.select("hashtag", "strength")), "hashtag"
        )
        destinations = maybe_broadcast(
            tags.select(F.col("hashtag").alias("neighbour"), "base")
        )
        normalized = with_strength.withColumn(
            "share", F.col("weight") / F.col("strength")
        )
        return staged(
            normalized.drop("weight", "strength").join(destinations, "neighbour")
        )

    edges = build_transitions(graph.edges)
    cliques = graph.crowds and build_transitions(
        graph.crowds.withColumn("neighbour", F.col("hashtag"))
    )
    contribution = F.col("share") * F.col("score")
    peer_contributions = (
        F.sum(contribution).over(Window.partitionBy("crowd")) - contribution
    )
    new_score = (1 - DAMPING) * F.max("base") + DAMPING * F.sum("received")

    scores = tags.select("hashtag", tags.base.alias("score"))
    for step in range(1, steps + 1):
        inflows = edges.join(maybe_broadcast(scores), "hashtag").withColumn(
            "received", contribution
        )
        if cliques is not None:
            clique_inflows = cliques.join(
                maybe_broadcast(scores), "hashtag"
            ).withColumn("received", peer_contributions)
            inflows = inflows.unionByName(clique_inflows, allowMissingColumns=True)
        scores = inflows.groupBy("neighbour").agg(new_score).toDF("hashtag", "score")
        if step % steps_per_checkpoint == 0:
            scores = staged(scores)
    return tags.select("hashtag", "neighbours").join(scores, "hashtag")


@job
def hashtag_relevance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags by relevance to the intent hashtags, as candidates for rules and terms.

    Returns one row per tag that co-occurs with another tag. Scores sum to 1.
    """
    return compute_personalized_pagerank(build_tag_graph(read_posts(spark, data_dir)))
