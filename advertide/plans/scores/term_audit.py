"""Audit the term lists for false-positive substring matches and missing terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.terms import DEFAULT_TERMS, TermLists
from advertide.functions.text import has_any_term, whole_words_among, words
from advertide.operators.posts import deduplicate_post_texts, deduplicate_posts
from advertide.operators.scoring import (
    SEARCH_TEXT_COLUMN,
    with_search_text,
    with_advert_flag,
    with_scores,
)
from advertide.operators.watch_lists import INTENT, TOPIC
from advertide.sources.tables import create_literal_df, read_posts
from advertide.workspace import staged

# Sentinel counted once per post, so that totals and word counts are computed in the same pass.
_ALL_POSTS_KEY = ""


def audit_substring_matches(
    posts: DataFrame, terms: TermLists = DEFAULT_TERMS
) -> DataFrame:
    """Count the posts that contain each term as a substring and as a whole word.

    ``decisive_posts`` are likely adverts only because the term matched inside another word.
    """
    scored = with_scores(posts, terms).filter(F.size("intents") + F.size("topics") > 0)
    whole_word_matches = F.concat(
        whole_words_among(SEARCH_TEXT_COLUMN, "intents", terms.intent),
        whole_words_among(SEARCH_TEXT_COLUMN, "topics", terms.topic),
    )
    matched_posts = deduplicate_posts(
        with_search_text(scored), "intents", "topics", whole_word_matches.alias("whole")
    )

    terms_by_category = F.create_map(F.lit(INTENT), "intents", F.lit(TOPIC), "topics")
    category_matches = matched_posts.select(
        "*", F.explode(terms_by_category).alias("category", "found")
    )
    is_whole_word = F.array_contains("whole", F.col("term"))
    is_likely_advert = (F.size("intents") > 0) & (F.size("topics") > 0)
    by_term = category_matches.withColumn("term", F.explode("found")).groupBy(
        "term", "category"
    )
    counts = by_term.agg(
        F.count("*").alias("substring_posts"),
        F.count_if(is_whole_word).alias("word_posts"),
        F.count_if(is_likely_advert & (F.size("found") == 1) & ~is_whole_word).alias(
            "decisive_posts"
        ),
    )
    term_rows = [(term, INTENT) for term in terms.intent] + [
        (term, TOPIC) for term in terms.topic
    ]
    all_terms = create_literal_df(posts.sparkSession, term_rows, "term", "category")
    audit = all_terms.join(counts, ["term", "category"], "left").fillna(0)
    return audit.withColumn(
        "inside_share", 1 - F.try_divide("word_posts", "substring_posts")
    )


def find_candidate_terms(
    posts: DataFrame, terms: TermLists = DEFAULT_TERMS, min_adverts: int = 5
) -> DataFrame:
    """Return words from likely adverts that contain no existing term, with smoothed ``lift``.

    Lift compares a word's document frequency in likely adverts with that in other posts.
    """
    texts = with_advert_flag(deduplicate_post_texts(posts), terms)
    tokens = F.array_union(words(texts.text, "[a-z0-9]{3,}"), F.lit([_ALL_POSTS_KEY]))
    counts = (
        texts.select("is_high", F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("is_high").alias("high_posts"),
            F.count_if(~F.col("is_high")).alias("other_posts"),
        )
    )
    is_total = F.col("word") == _ALL_POSTS_KEY
    frequent_words = staged(
        counts.filter(is_total | (counts.high_posts >= min_adverts))
    )
    odds = (F.col("high_posts") + 1) / (F.col("other_posts") + 1)
    base_odds = frequent_words.filter(is_total).select(
        (frequent_words.high_posts + 2) / (frequent_words.other_posts + 2)
    )

    is_covered = has_any_term("bytes", terms.intent + terms.topic)
    candidates = frequent_words.withColumn(
        "bytes", frequent_words.word.cast("binary")
    ).filter(~is_total & ~is_covered)
    return candidates.select(*counts.columns, (odds / base_odds.scalar()).alias("lift"))


@job
def substring_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that mostly match inside other words, such as ``ai`` in ``email``.

    Returns one row per term. ``decisive_posts`` counts the posts that would no longer be likely
    adverts if that term alone required a whole-word match.
    """
    return audit_substring_matches(read_posts(spark, data_dir))


@job
def new_term_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that are typical of likely adverts and that no term covers yet.

    A word must have at least three characters and appear in at least five likely adverts. A high
    ``lift`` means that it is comparatively rare in other posts.
    """
    return find_candidate_terms(read_posts(spark, data_dir))
