"""Detect communities of hashtags that co-occur more often than expected by chance.

Each tag is first linked to its closest neighbour to form tight seed communities. Tags then move to
the neighbouring community with the highest modularity gain until modularity stops improving.
Finally, tiny communities are merged into large ones. Every step subtracts the weight expected by
chance, so a hub tag like ``hiring`` does not merge unrelated communities.

Hyperedges (``crowds``) are weighted exactly like the pairwise edges they represent, so the result
does not depend on how the graph is stored.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.operators.components import connected_components
from advertide.operators.sizing import (
    BROADCAST_THRESHOLD_BYTES,
    prepare_lookup_table,
    estimate_size_bytes,
)
from advertide.plans.hashtags.graph import TagGraph, build_tag_graph
from advertide.sources.tables import read_posts
from advertide.workspace import staged

logger = logging.getLogger(__name__)

_MIN_IMPROVEMENT = 0.002

# Merges happen simultaneously, and each assumes that its target (host) community is unchanged.
# That only holds if the target has a much higher total strength.
_HOST_RATIO = 100


def _sum_edge_weights(edges: DataFrame, *keys: str) -> DataFrame:
    return edges.groupBy(*keys).agg(F.sum("weight").alias("weight"))


class _Hyperedges:
    """Co-occurrences in hashtag-stuffed posts, stored as hyperedges (``crowd``).

    Tags in exactly the same hyperedges form an equivalence class (``circle``), whose edge weight
    to each community is computed once for all its tags.
    """

    def __init__(self, hyperedges: DataFrame) -> None:
        self.rows = hyperedges
        signature = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(salt), "crowd")) for salt in range(2))
        )
        self.circles = staged(
            hyperedges.groupBy("hashtag").agg(
                signature.alias("circle"), F.sum("weight").alias("to_itself")
            )
        )
        memberships = hyperedges.join(self.circles, "hashtag").select("circle", "crowd")
        self.memberships = staged(memberships.distinct())

    def presence(self, assignments: DataFrame) -> DataFrame:
        """Count the ``tags`` per hyperedge and ``community``, keeping the hyperedge ``weight``."""
        joined = self.rows.join(assignments.select("hashtag", "community"), "hashtag")
        return joined.groupBy("crowd", "weight", "community").agg(
            F.count("*").alias("tags")
        )

    def added_to(
        self, edges: DataFrame, assignments: DataFrame, sizes: DataFrame
    ) -> DataFrame:
        """Add hyperedge weights to tag-community edges, and edges to all potential best candidates.

        Among communities with equal hyperedge weight to a tag, the smallest has the highest gain.
        That may be the tag's current community, so the two smallest are kept.
        """
        community_weights = self.presence(assignments).select(
            "crowd",
            F.col("community").alias("option"),
            F.expr("weight * tags AS weight"),
        )
        class_weights = _sum_edge_weights(
            self.memberships.join(prepare_lookup_table(community_weights), "crowd"),
            "circle",
            "option",
        )
        class_weights = staged(class_weights.withColumnRenamed("weight", "shared"))
        window = Window.partitionBy("circle", "shared").orderBy(
            "size", F.desc("option")
        )
        ranked = class_weights.join(sizes, "option").withColumn(
            "place", F.row_number().over(window)
        )
        candidates = self.circles.join(ranked.filter("place <= 2"), "circle")
        self_loops = self.circles.join(assignments, "hashtag")

        edges = edges.union(candidates.select("hashtag", "option", F.lit(0)))
        edges = edges.union(
            self_loops.select("hashtag", "community", -F.col("to_itself"))
        )
        return (
            _sum_edge_weights(edges, "hashtag", "option")
            .join(self.circles, "hashtag", "left")
            .join(class_weights, ["circle", "option"], "left")
            .select(
                "hashtag", "option", F.expr("weight + coalesce(shared, 0) AS weight")
            )
        )


class _ModularityOptimizer:
    """Clusters a weighted graph by optimizing modularity.

    An assignments table has one row per ``hashtag``, with its ``strength`` and ``community``.
    """

    def __init__(self, graph: TagGraph, broadcast_bytes: int) -> None:
        self.edges = graph.edges
        self.crowds = graph.crowds and _Hyperedges(graph.crowds)
        self.tags = staged(graph.strengths())
        self.total = self.tags.select(F.sum("strength")).first()[0] or 1
        self._is_small = estimate_size_bytes(self.tags) <= broadcast_bytes

    def lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast or stage a table with at most one row per tag for a join on skewed keys."""
        return F.broadcast(df) if self._is_small else staged(df)

    def _surplus(self, other_strength: Column) -> Column:
        return F.col("weight") - F.col("strength") * (other_strength / self.total)

    def _options(self, assignments: DataFrame) -> DataFrame:
        """Return each tag's candidate communities (``option``), with ``weight`` and ``size``."""
        members = self.lookup(assignments)
        sizes = (
            assignments.groupBy("community")
            .agg(F.sum("strength"))
            .toDF("option", "size")
        )
        sizes = self.lookup(sizes)
        neighbours = members.select("hashtag", "community").toDF("neighbour", "option")
        edges = self.edges.join(neighbours, "neighbour").select(
            "hashtag", "option", "weight"
        )
        edges = edges.union(assignments.select("hashtag", "community", F.lit(0)))
        if self.crowds is None:
            candidates = _sum_edge_weights(edges, "hashtag", "option")
        else:
            candidates = self.crowds.added_to(edges, members, sizes)
        return candidates.join(members, "hashtag").join(sizes, "option")

    def seeds(self) -> DataFrame:
        singletons = self.tags.withColumn("community", F.col("hashtag"))
        edges = self._options(singletons).filter("option != hashtag")
        best_neighbour = F.max(F.struct(self._surplus(F.col("size")), "option"))[
            "option"
        ]
        seed_edges = edges.groupBy(F.xxhash64("hashtag")).agg(
            F.xxhash64(best_neighbour)
        )
        components = connected_components(seed_edges.toDF("source", "target")).toDF(
            "node", "community"
        )
        return self.tags.join(
            components, F.xxhash64("hashtag") == components.node
        ).drop("node")

    def assess(self, assignments: DataFrame) -> DataFrame:
        """Add each tag's ``best`` community and its contribution to the current ``modularity``."""
        is_current = F.col("option") == F.col("community")
        gain = self._surplus(
            F.col("size") - F.when(is_current, F.col("strength")).otherwise(0)
        )
        per_tag = self._options(assignments).groupBy(*assignments.columns)
        return per_tag.agg(
            F.max(F.struct(gain, is_current, "option"))["option"].alias("best"),
            F.sum(F.when(is_current, self._surplus(F.col("size")) / self.total)).alias(
                "modularity"
            ),
        )

    def refine(self, assignments: DataFrame, max_iterations: int) -> DataFrame:
        """Iteratively reassign all tags at once and return the highest-modularity assignments."""
        best, best_modularity = assignments, float("-inf")
        for _ in range(max_iterations + 1):
            scored = staged(self.assess(assignments))
            modularity = round(scored.select(F.sum("modularity")).first()[0] or 0.0, 12)
            improvement = modularity - best_modularity
            if improvement > 0:
                best = scored.select(*assignments.columns)
                best_modularity = modularity
            if improvement < _MIN_IMPROVEMENT:
                break
            assignments = scored.select(
                "hashtag", "strength", scored.best.alias("community")
            )
        logger.info(
            "moving single hashtags reached a modularity of %.3f", best_modularity
        )
        return best

    def absorb(self, assignments: DataFrame) -> DataFrame:
        """Merge each tiny community into the large one with the highest positive modularity gain.

        Rare tags that always co-occur form a local optimum that single-tag moves cannot escape.
        """
        members = self.lookup(assignments.select("hashtag", "community"))
        sizes = self.lookup(
            assignments.groupBy("community").agg(F.sum("strength").alias("strength"))
        )
        edges = self.edges.join(members.toDF("neighbour", "host"), "neighbour")
        edges = edges.join(members, "hashtag").select("community", "host", "weight")
        if self.crowds is not None:
            tag_counts = staged(self.crowds.presence(members))
            host_counts = tag_counts.select("crowd", "community", "tags").toDF(
                "crowd", "host", "others"
            )
            pairs = tag_counts.join(host_counts, "crowd")
            edges = edges.union(
                pairs.selectExpr("community", "host", "weight * tags * others")
            )
        candidates = (
            _sum_edge_weights(edges, "community", "host")
            .join(sizes, "community")
            .join(sizes.toDF("host", "size"), "host")
            .withColumn("gain", self._surplus(F.col("size")))
        )
        best_host = F.max(F.struct("gain", "host"))["host"].alias("host")
        is_tiny = F.col("strength") * _HOST_RATIO < F.col("size")
        merges = (
            candidates.filter(is_tiny & (candidates.gain > 0))
            .groupBy("community")
            .agg(best_host)
        )
        return assignments.join(self.lookup(merges), "community", "left").select(
            "hashtag", "strength", F.coalesce("host", "community").alias("community")
        )


def detect_communities(
    graph: TagGraph,
    max_iterations: int = 10,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each tag with its ``strength``, its ``community`` and that community's tag count.

    A community is named after its highest-strength tag.
    """
    optimizer = _ModularityOptimizer(graph, broadcast_bytes)
    members = staged(
        optimizer.absorb(optimizer.refine(staged(optimizer.seeds()), max_iterations))
    )
    communities = members.groupBy("community").agg(
        F.min(F.struct(-F.col("strength"), "hashtag"))["hashtag"].alias("name"),
        F.count("*").alias("community_tags"),
    )
    return members.join(optimizer.lookup(communities), "community").select(
        "hashtag", F.col("name").alias("community"), "community_tags", "strength"
    )


@job
def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags that are used together, to map the job markets the rules should cover.

    Returns one row for each tag that co-occurs with another. Each community is named after its
    highest-strength tag.
    """
    return detect_communities(build_tag_graph(read_posts(spark, data_dir)))
