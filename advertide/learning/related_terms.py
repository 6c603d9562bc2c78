"""Suggest new topic terms by finding words that occur in similar contexts to existing terms.

Each word is represented by a vector of positive pointwise mutual information (PPMI) with its
context words, and vectors are compared by cosine similarity (Levy, Goldberg and Dagan, "Improving
distributional similarity with lessons learned from word embeddings", 2015). Unlike a trained
embedding, this needs only aggregations and joins, so it is deterministic and the vocabulary does
not have to fit on a single node.
"""

import re
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.terms import TOPIC_TERMS
from advertide.functions.text import has_any_term, extract_repost_body, words
from advertide.operators.evaluation import with_column_evaluated_once
from advertide.operators.messages import drop_nulls
from advertide.operators.sizing import prepare_lookup_table
from advertide.sources.tables import read_posts
from advertide.workspace import staged

# Matches names such as c++, node.js, ci/cd and .net as single tokens.
_WORD_PATTERN = (
    r"(?:(?<!\S)\.)?\p{L}[\p{L}\p{N}]*+(?:[./][\p{L}\p{N}]++)*+(?:\+\+|#(?!\p{L}))?"
)

# Contexts are positional: interchangeable words have the same neighbours at the same offsets,
# while words that merely co-occur do not.
_NEIGHBOUR_OFFSETS = [-2, -1, 1, 2]
_CONTEXT_COLUMNS = ["side", "neighbour"]

# Context distribution smoothing exponent, which reduces PMI's bias towards rare contexts.
_SMOOTHING = 0.75


def _tokenise(text: Column, terms: Sequence[str]) -> Column:
    """Tokenise the text, keeping each multi-word term as one token and stripping its suffix."""
    phrase_pattern = "|".join(re.escape(term) for term in terms if " " in term)
    if not phrase_pattern:
        return words(text, _WORD_PATTERN)
    normalised = F.regexp_replace(F.lower(text), rf"({phrase_pattern})\p{{L}}+", "$1")
    return words(normalised, f"{phrase_pattern}|{_WORD_PATTERN}")


def count_cooccurrences(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count co-occurrences per ``word``, ``side`` and ``neighbour`` over deduplicated texts."""
    body = F.coalesce(extract_repost_body(posts.text), posts.text).alias("text")
    texts = drop_nulls(posts, "text").select(body).distinct()
    tokenised = with_column_evaluated_once(
        texts, "tokens", _tokenise(texts.text, terms)
    )
    exploded = tokenised.select("tokens", F.posexplode("tokens").alias("at", "word"))
    neighbours = F.array(
        *(F.get("tokens", exploded.at + offset) for offset in _NEIGHBOUR_OFFSETS)
    )
    contexts = exploded.select(
        "word", F.posexplode(neighbours).alias("side", "neighbour")
    )
    pairs = drop_nulls(contexts, "neighbour")
    return pairs.groupBy("word", *_CONTEXT_COLUMNS).agg(F.count("*").alias("n"))


def build_context_vectors(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the PPMI ``weight`` of each word-context pair, with no minimum frequency."""
    joined = counts.join(totals, "word").join(
        totals.toDF("neighbour", "other"), "neighbour"
    )
    context_prob = (
        F.pow("other", _SMOOTHING)
        / totals.select(F.sum(F.pow("total", _SMOOTHING))).scalar()
    )
    pmi = F.log(joined.n / joined.total / context_prob).alias("weight")
    return joined.select("word", *_CONTEXT_COLUMNS, pmi).filter("weight > 0")


def related_terms(
    posts: DataFrame,
    terms: Sequence[str] = TOPIC_TERMS,
    top: int = 10,
    min_sightings: int = 20,
) -> DataFrame:
    """Return the ``top`` most similar words per term, excluding existing terms and stop words.

    Words are compared only with the terms, so each context joins to at most one row per term.
    ``covered`` flags words that a term already matches as a substring. Suggestions need at least
    ``min_sightings`` co-occurrences; this filter does not affect the similarity scores.
    """
    counts = staged(count_cooccurrences(posts, terms))
    totals = prepare_lookup_table(counts.groupBy("word").agg(F.sum("n").alias("total")))
    vectors = staged(build_context_vectors(counts, totals))
    norms = vectors.groupBy("word").agg(
        F.sqrt(F.sum(vectors.weight**2)).alias("length")
    )
    is_term = F.col("word").isin(*terms)
    term_vectors = vectors.join(F.broadcast(norms.filter(is_term)), "word").select(
        F.col("word").alias("term"),
        *_CONTEXT_COLUMNS,
        (F.col("weight") / F.col("length")).alias("unit"),
    )
    is_stop_word = F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english"))
    joined = vectors.filter(~is_term & ~is_stop_word).join(
        prepare_lookup_table(term_vectors), _CONTEXT_COLUMNS
    )
    dot_products = joined.groupBy("term", "word").agg(
        F.sum(joined.weight * joined.unit).alias("dot")
    )

    rank_window = Window.partitionBy("term").orderBy(F.desc("similarity"), "word")
    ranked = (
        dot_products.join(norms, "word")
        .join(totals.filter(totals.total >= min_sightings), "word")
        .withColumn("similarity", F.round(F.col("dot") / F.col("length"), 9))
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "bytes": F.col("word").cast("binary"),
            }
        )
    )
    return ranked.filter(F.col("rank") <= top).select(
        "term",
        "rank",
        ranked.word.alias("suggestion"),
        "similarity",
        has_any_term("bytes", tuple(terms)).alias("covered"),
    )


@job
def related_term_suggestions(
    spark: SparkSession, data_dir: str, min_sightings: int = 20
) -> DataFrame:
    """Suggest the ten most contextually similar words for each topic term.

    Suggestions that are not ``covered`` are currently missed by the keyword score. All words
    contribute to the vectors; ``min_sightings`` only filters rare words out of the suggestions.
    """
    return related_terms(read_posts(spark, data_dir), min_sightings=min_sightings)
