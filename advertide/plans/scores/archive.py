"""Score archived posts and aggregate the scores by app and language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.scores import (
    INTENT_BASE_SCORE,
    DEFAULT_SCORE_SETTINGS,
    ScoreSettings,
    is_high,
)
from advertide.functions.terms import DEFAULT_TERMS, TermLists
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import deduplicate_posts
from advertide.operators.scoring import with_scores
from advertide.sinks.score_settings import load_score_settings
from advertide.sources.tables import read_posts

# Aggregation levels of a cube over source and lang, indexed by grouping id.
_GROUPING_LEVELS = ["source_lang", "source", "lang", "all"]


def explain_scores(
    posts: DataFrame,
    terms: TermLists = DEFAULT_TERMS,
    score: ScoreSettings = DEFAULT_SCORE_SETTINGS,
) -> DataFrame:
    """Return each post's score with its intent flag and topic count; all null if text is null."""
    has_text = F.isnotnull("text")
    return deduplicate_posts(
        with_scores(posts, terms, score),
        F.when(has_text, F.size("intents") > 0).alias("has_intent"),
        F.when(has_text, F.size("topics")).alias("topic_count"),
        "confidence",
        "keywords",
    )


def compute_score_breakdown(
    posts: DataFrame, terms: TermLists = DEFAULT_TERMS
) -> DataFrame:
    """Compute score statistics by app and language, with subtotals where ``'*'`` means all."""
    group_columns = ("source", "lang", "confidence")
    scored = deduplicate_posts(
        with_scores(drop_nulls(posts, "text"), terms), *group_columns
    )
    score_counts = scored.fillna("unknown").groupBy(*group_columns).count()
    score, count = F.col("confidence"), F.col("count")
    bucket_predicates = {
        "no_intent": score == 0,
        "intent_only": score == INTENT_BASE_SCORE,
        "high_posts": is_high(score),
    }
    score_stats = score_counts.cube("source", "lang").agg(
        F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
        F.sum(count).alias("posts"),
        *(
            F.sum(F.when(predicate, count).otherwise(0)).alias(name)
            for name, predicate in bucket_predicates.items()
        ),
        (F.sum(score.cast("double") * count) / F.sum(count)).alias("mean_confidence"),
        F.max(score).alias("max_confidence"),
    )
    return score_stats.select("level", *score_stats.drop("level").columns).fillna("*")


@job
def confidence_score(
    spark: SparkSession, data_dir: str, score_from: str | None = None
) -> DataFrame:
    """Score and tag every archived post, including the inputs to each score.

    Posts without text are retained with null values. ``score_from`` is the output folder of a
    ``score_tuning_job`` to load score settings from.
    """
    score_settings = load_score_settings(spark, score_from)
    return explain_scores(read_posts(spark, data_dir), score=score_settings)


@job
def confidence_by_source_and_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which apps adverts come from and which languages have no term matches.

    ``level`` identifies a row's grouping columns; rolled-up columns contain '*'. Missing values
    are reported as 'unknown'.
    """
    return compute_score_breakdown(read_posts(spark, data_dir))
