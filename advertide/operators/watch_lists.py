"""Validate a table of user-defined watch lists and score texts against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.functions.scores import confidence
from advertide.functions.terms import KEYWORD_SEPARATOR
from advertide.operators.evaluation import with_column_evaluated_once
from advertide.operators.term_search import with_matching_entries

INTENT, TOPIC = "intent", "topic"

_TERM_KEY = ["list_name", "category", "term"]


def _validate_terms(watch_terms: DataFrame) -> DataFrame:
    term = F.lower(F.trim("term"))
    error_code = (
        F.when(~F.col("category").isin(INTENT, TOPIC), "unknown_category")
        .when(term.isNull() | (term == ""), "empty")
        .when(term.contains(KEYWORD_SEPARATOR), "has_comma")
    )
    return watch_terms.withColumns(
        {"written": F.col("term"), "term": term, "flaw": error_code}
    )


def get_valid_terms(watch_terms: DataFrame) -> DataFrame:
    """Return the valid terms, trimmed and lower-cased.

    Terms are deduplicated per list and category, keeping the lowest ``term_id``.
    """
    valid_terms = _validate_terms(watch_terms).filter(F.isnull("flaw"))
    return valid_terms.groupBy(*_TERM_KEY).agg(F.min("term_id").alias("term_id"))


def skipped_terms(watch_terms: DataFrame) -> DataFrame:
    """Return the terms excluded from scoring, in their original form, each with a ``reason``."""
    skipped = _validate_terms(watch_terms).join(
        get_valid_terms(watch_terms), "term_id", "left_anti"
    )
    return skipped.select(
        "term_id",
        "list_name",
        "category",
        F.col("written").alias("term"),
        F.coalesce("flaw", F.lit("repeat")).alias("reason"),
    )


def _build_search_entries(terms: DataFrame) -> DataFrame:
    """Build search entries from valid terms, adding each list's topic count.

    The column order determines how matches are sorted.
    """
    is_topic = F.col("category") == TOPIC
    topic_counts = terms.groupBy("list_name").agg(F.count_if(is_topic).alias("listed"))
    joined = terms.join(topic_counts, "list_name")
    return joined.select(
        "list_name", is_topic.alias("is_topic"), "term_id", "term", "listed"
    )


def _build_score_columns(matches: Column) -> dict[str, Column]:
    topic_count = F.size(F.array_remove(matches["is_topic"], False))
    return {
        "confidence": confidence(
            F.size(matches) > topic_count, topic_count, F.get(matches, 0)["listed"]
        ),
        "keywords": F.array_join(matches["term"], KEYWORD_SEPARATOR),
    }


def score_against_lists(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Score texts against all lists of valid terms in a single pass.

    Returns one row per text and matching list, with ``list_name``, ``confidence`` and ``keywords``.
    """
    matched_lists = F.explode(F.array_distinct("found.list_name"))
    per_list = with_matching_entries(texts, _build_search_entries(terms)).withColumn(
        "list_name", matched_lists
    )
    list_matches = F.filter(
        "found", lambda entry: entry["list_name"] == F.col("list_name")
    )
    scored = with_column_evaluated_once(per_list, "hits", list_matches).withColumns(
        _build_score_columns(F.col("hits"))
    )
    return scored.drop("found", "hits")


def with_list_scores(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Set ``confidence`` and ``keywords`` from one list's valid terms, or null for null text."""
    scores = _build_score_columns(F.col("found"))
    nullable_scores = {
        name: F.when(F.isnotnull("text"), score) for name, score in scores.items()
    }
    return (
        with_matching_entries(texts, _build_search_entries(terms))
        .withColumns(nullable_scores)
        .drop("found")
    )
