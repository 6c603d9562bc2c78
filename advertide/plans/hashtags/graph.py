"""Hashtag co-occurrence graph, weighted by the number of posts that contain both tags.

A typical post has a few tags and adds a bounded number of edges. A post with thousands of tags
would add millions, so its tag set is stored as a clique (``crowd``): one row per tag, with an
implicit edge between every pair. All graph metrics account for both explicit edges and cliques.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertide.functions.entities import hashtags
from advertide.operators.evaluation import with_column_evaluated_once
from advertide.operators.posts import deduplicate_posts
from advertide.operators.sizing import prepare_lookup_table
from advertide.workspace import staged

MAX_TAGS_AS_EDGES = 32

_BITS_PER_WORD = 64


@dataclass(frozen=True)
class TagGraph:
    """Graph of the hashtags that co-occur with at least one other hashtag.

    Attributes:
        edges: ``hashtag``, ``neighbour`` and ``weight``, in both directions.
        crowds: Clique memberships: the clique id (``crowd``), ``hashtag``, pairwise edge
            ``weight`` and clique ``size``. None if no post exceeds the tag limit.
    """

    edges: DataFrame
    crowds: DataFrame | None

    def strengths(self) -> DataFrame:
        """Return each ``hashtag`` with its weighted degree (``strength``)."""
        return (
            self._tie_sums().groupBy("hashtag").agg(F.sum("weight").alias("strength"))
        )

    def nodes(self) -> DataFrame:
        """Return each tag's degree (``neighbours``) and weighted degree (``strength``)."""
        contributions = self._tie_sums()
        if self.crowds is not None:
            contributions = contributions.union(
                self._further_neighbours().withColumn("weight", F.lit(0))
            )
        return contributions.groupBy("hashtag").agg(
            F.sum("neighbours").alias("neighbours"), F.sum("weight").alias("strength")
        )

    def _tie_sums(self) -> DataFrame:
        contributions = self.edges.select(
            "hashtag", F.lit(1).alias("neighbours"), "weight"
        )
        if self.crowds is None:
            return contributions
        clique_strength = self.crowds.weight * (F.col("size") - 1)
        return contributions.union(
            self.crowds.select("hashtag", F.lit(0), clique_strength)
        )

    def _further_neighbours(self) -> DataFrame:
        """Return partial counts of each tag's clique neighbours that have no explicit edge to it.

        Tags are indexed in clique order, so each clique's bitmap fits in few 64-bit words. ORing
        the bitmaps of a tag's cliques and counting the set bits avoids materialising all pairs.
        """
        clique_tags = self.crowds.groupBy("hashtag").agg(
            F.min("crowd").alias("first_crowd")
        )
        tag_index = F.col("number")
        bit_positions = prepare_lookup_table(
            clique_tags.orderBy("first_crowd", "hashtag")
            .withColumn("number", F.monotonically_increasing_id())
            .select(
                "hashtag",
                (tag_index - tag_index % _BITS_PER_WORD).alias("word"),
                F.expr(f"shiftleft(1L, int(number % {_BITS_PER_WORD}))").alias("bit"),
            )
        )
        members = self.crowds.select("crowd", "hashtag")
        by_clique_word = members.join(bit_positions, "hashtag").groupBy("crowd", "word")
        clique_bits = members.join(
            by_clique_word.agg(F.bit_or("bit").alias("shared")), "crowd"
        )
        edge_bits = self.edges.join(
            bit_positions.toDF("neighbour", "word", "linked"), "neighbour"
        )
        bitmaps = clique_bits.unionByName(edge_bits, allowMissingColumns=True).fillna(0)
        clique_only = F.bit_or("shared").bitwiseAND(F.bitwise_not(F.bit_or("linked")))
        counts = (
            bitmaps.groupBy("hashtag", "word")
            .agg(F.bit_count(clique_only))
            .drop("word")
        )
        self_loop_correction = clique_tags.select("hashtag", F.lit(-1))
        return counts.union(self_loop_correction)


def build_tag_graph(
    posts: DataFrame, max_tags_as_edges: int = MAX_TAGS_AS_EDGES
) -> TagGraph:
    """Build the co-occurrence graph, aggregating identical tag sets before exploding them."""
    tagged = with_column_evaluated_once(
        posts, "tags", F.sort_array(hashtags(posts.entities))
    )
    tag_sets = staged(
        deduplicate_posts(tagged.filter(F.size("tags") > 1), "tags")
        .groupBy("tags")
        .agg(F.count("*").alias("weight"), F.min("post_id").alias("crowd"))
    )
    exceeds_limit = F.size("tags") > max_tags_as_edges
    members = tag_sets.withColumn("hashtag", F.explode("tags"))
    pairs = members.filter(~exceeds_limit).withColumn("neighbour", F.explode("tags"))
    edges = pairs.filter("hashtag != neighbour").groupBy("hashtag", "neighbour")
    cliques = (
        members.filter(exceeds_limit).withColumn("size", F.size("tags")).drop("tags")
    )
    return TagGraph(
        staged(edges.agg(F.sum("weight").alias("weight"))),
        None if cliques.isEmpty() else staged(cliques),
    )
