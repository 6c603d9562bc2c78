"""Score the ``text`` column against term lists.

Terms match as substrings of the lower-cased text, so ``java`` matches ``javascript``. Searching is
the most expensive step of most jobs, so there is a separate operator for each level of detail.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.functions.scores import DEFAULT_SCORE_SETTINGS, ScoreSettings, confidence
from advertide.functions.terms import KEYWORD_SEPARATOR, DEFAULT_TERMS, TermLists
from advertide.functions.text import has_any_term, to_search_bytes, terms_found
from advertide.operators.evaluation import with_column_evaluated_once

SEARCH_TEXT_COLUMN = "searched_text"


def with_search_text(df: DataFrame) -> DataFrame:
    """Add ``SEARCH_TEXT_COLUMN``, which holds ``text`` normalized for term matching."""
    return with_column_evaluated_once(
        df, SEARCH_TEXT_COLUMN, to_search_bytes(F.col("text"))
    )


def _with_matched_terms(df: DataFrame, name: str, terms: tuple[str, ...]) -> DataFrame:
    return with_column_evaluated_once(df, name, terms_found(SEARCH_TEXT_COLUMN, terms))


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def with_scores(
    df: DataFrame,
    terms: TermLists = DEFAULT_TERMS,
    settings: ScoreSettings = DEFAULT_SCORE_SETTINGS,
) -> DataFrame:
    """Add the matched ``intents`` and ``topics``, ``confidence`` and comma-separated ``keywords``.

    Null text matches no terms and gets null confidence and keywords.
    """
    searched = _with_matched_terms(with_search_text(df), "intents", terms.intent)
    searched = _with_matched_terms(searched, "topics", terms.topic).drop(
        SEARCH_TEXT_COLUMN
    )
    score = confidence(
        F.size("intents") > 0, F.size("topics"), F.lit(len(terms.topic)), settings
    )
    keywords = F.concat_ws(KEYWORD_SEPARATOR, "intents", "topics")
    has_text = F.isnotnull("text")
    return searched.withColumns(
        {"confidence": F.when(has_text, score), "keywords": F.when(has_text, keywords)}
    )


def with_advert_flag(df: DataFrame, terms: TermLists = DEFAULT_TERMS) -> DataFrame:
    """Add ``is_high``, true for likely adverts. Short-circuits on the first match in each list."""
    is_high = has_any_term(SEARCH_TEXT_COLUMN, terms.intent) & has_any_term(
        SEARCH_TEXT_COLUMN, terms.topic
    )
    return with_column_evaluated_once(
        with_search_text(df), "is_high", _null_to_false(is_high)
    ).drop(SEARCH_TEXT_COLUMN)


def with_topics(df: DataFrame, terms: TermLists = DEFAULT_TERMS) -> DataFrame:
    """Add the matched ``topics`` of every text, and ``is_high``, true for likely adverts."""
    searched = _with_matched_terms(with_search_text(df), "topics", terms.topic)
    is_high = (F.size("topics") > 0) & has_any_term(SEARCH_TEXT_COLUMN, terms.intent)
    return searched.withColumn("is_high", _null_to_false(is_high)).drop(
        SEARCH_TEXT_COLUMN
    )


def filter_likely_adverts(df: DataFrame, terms: TermLists = DEFAULT_TERMS) -> DataFrame:
    """Keep the high-confidence rows: those with an intent term and a topic term."""
    return with_advert_flag(df, terms).filter("is_high").drop("is_high")


def filter_adverts_with_topics(
    df: DataFrame, terms: TermLists = DEFAULT_TERMS
) -> DataFrame:
    """Keep likely adverts and add their ``topics``, searched only after an intent term matches."""
    candidates = with_search_text(df).filter(
        has_any_term(SEARCH_TEXT_COLUMN, terms.intent)
    )
    searched = _with_matched_terms(candidates, "topics", terms.topic).drop(
        SEARCH_TEXT_COLUMN
    )
    return searched.filter(F.size("topics") > 0)


def explode_topics(adverts: DataFrame) -> DataFrame:
    """Explode ``topics`` into one row per ``keyword``, with its position in ``topic_no``."""
    return adverts.select("*", F.posexplode("topics").alias("topic_no", "keyword"))


def count_adverts() -> Column:
    """Count adverts in ``explode_topics`` output so that per-keyword counts sum to the total.

    Each advert is counted under its first topic only, which avoids a second pass for the total.
    """
    return F.count_if(F.col("topic_no") == 0)
