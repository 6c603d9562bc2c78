"""Keyword-based confidence score indicating how likely a text is to be a job advert."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertide.functions.terms import KEYWORD_SEPARATOR

INTENT_BASE_SCORE = 0.5


@dataclass(frozen=True)
class ScoreSettings:
    """Intent base score and single-topic bonus. The likely-advert threshold is fixed at 0.5."""

    base: float = INTENT_BASE_SCORE
    single_bonus: float = 0.1


DEFAULT_SCORE_SETTINGS = ScoreSettings()


def confidence(
    has_intent: Column,
    matched_topic_count: Column,
    total_topic_count: Column,
    settings: ScoreSettings = DEFAULT_SCORE_SETTINGS,
) -> Column:
    """Score a text: 0 without intent, otherwise the base plus the fraction of topics matched.

    A single topic match adds a fixed bonus instead. The default score is therefore lower for two
    topics than for one, and it can exceed 1. Stored tables and dashboards rely on the exact values.
    """
    topic_fraction = matched_topic_count / F.greatest(total_topic_count, F.lit(1))
    return (
        F.when(~has_intent, 0.0)
        .when(matched_topic_count == 1, settings.base + settings.single_bonus)
        .otherwise(settings.base + topic_fraction)
        .cast("float")
    )


def is_high(score: Column) -> Column:
    """Check whether the score indicates a likely advert (intent and a topic); false for null."""
    return F.coalesce(score > INTENT_BASE_SCORE, F.lit(False))


def score_in_thousandths(score: Column) -> Column:
    """Convert the score to integer thousandths for grouping and threshold comparisons."""
    return F.round(score.cast("double") * 1000).cast("int")


def split_keywords(keywords: Column) -> Column:
    """Split stored keywords. An empty string yields ``['']``, so the row is still counted."""
    return F.split(keywords, KEYWORD_SEPARATOR)
