"""Filter the archive with the standard rules and measure each term's contribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.text import terms_found, whole_words_among
from advertide.operators.evaluation import with_column_evaluated_once
from advertide.operators.posts import deduplicate_posts
from advertide.operators.scoring import SEARCH_TEXT_COLUMN
from advertide.operators.selection import STANDARD_RULES, FilterRule, select_posts
from advertide.sources.tables import create_literal_df, read_posts


def get_matching_posts(
    posts: DataFrame, rules: Sequence[FilterRule] = STANDARD_RULES
) -> DataFrame:
    """Return deduplicated posts that match any rule, with their comma-separated rule tags."""
    tags = F.array_join("rule_tags", ",").alias("rule_tags")
    return deduplicate_posts(
        select_posts(posts, rules), "author_id", "created_at", tags
    )


def compute_term_contributions(
    posts: DataFrame, rules: Sequence[FilterRule] = STANDARD_RULES
) -> DataFrame:
    """For each term of each rule, count the matching posts that contain it and that depend on it.

    ``sole_posts`` contain no other term of the rule; ``lost_posts`` also match no other rule.
    """
    all_terms = tuple(dict.fromkeys(term for rule in rules for term in rule.terms))
    matched_posts = with_column_evaluated_once(
        select_posts(posts, rules), "hits", terms_found(SEARCH_TEXT_COLUMN, all_terms)
    )
    words = whole_words_among(SEARCH_TEXT_COLUMN, "hits", all_terms).alias("words")
    combination_counts = (
        deduplicate_posts(matched_posts, "rule_tags", words)
        .groupBy("rule_tags", "words")
        .count()
    )

    rule_term_matches = [
        F.struct(
            F.lit(rule.tag).alias("rule_tag"),
            F.array_intersect("words", F.lit(list(rule.terms))).alias("found"),
        )
        for rule in rules
    ]
    per_rule = combination_counts.select(
        "rule_tags", "count", F.inline(F.array(*rule_term_matches))
    )
    is_sole_match = F.size("found") == 1
    counts = (
        per_rule.filter(F.array_contains("rule_tags", per_rule.rule_tag))
        .withColumn("term", F.explode("found"))
        .groupBy("rule_tag", "term")
        .agg(
            F.sum("count").alias("posts"),
            F.sum(F.when(is_sole_match, F.col("count"))).alias("sole_posts"),
            F.sum(
                F.when(is_sole_match & (F.size("rule_tags") == 1), F.col("count"))
            ).alias("lost_posts"),
        )
    )
    term_rows = [(rule.tag, term) for rule in rules for term in rule.terms]
    terms = create_literal_df(posts.sparkSession, term_rows, "rule_tag", "term")
    return terms.join(counts, ["rule_tag", "term"], "left").fillna(0)


@job
def rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter archived posts by the standard rules and tag each with the rules it matches.

    This is what the feed would have delivered: English posts, excluding reposts, that contain a
    hiring signal and one of a rule's terms as whole words.
    """
    return get_matching_posts(read_posts(spark, data_dir))


@job
def rule_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by the combination of rules they match, to show how the rules overlap.

    A rule that never appears alone could be dropped without losing a post.
    """
    matched_posts = get_matching_posts(read_posts(spark, data_dir))
    return matched_posts.groupBy("rule_tags").agg(F.count("*").alias("posts"))


@job
def rule_term_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts the feed would lose without each rule term, to help shorten rules.

    A term with zero ``lost_posts`` is redundant: another term or rule matches each of its posts.
    """
    return compute_term_contributions(read_posts(spark, data_dir))
