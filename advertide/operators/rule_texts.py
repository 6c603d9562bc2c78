"""Parse a table of text filter rules and match them against posts.

A rule is a conjunction of clauses, for example::

    (vacancy OR "seats to fill") Rust lang:en -is:retweet

A clause is a word or quoted phrase, a parenthesized OR group of those, ``lang:CODE`` or
``-is:retweet``. Rules are processed as data, so their number is not limited by query plan size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.functions.text import is_repost
from advertide.operators.evaluation import with_column_evaluated_once
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import deduplicate_posts
from advertide.operators.sizing import prepare_lookup_table
from advertide.operators.term_search import with_matching_entries

_NO_REPOSTS_OPERATOR = "-is:retweet"
_LANGUAGE_PREFIX = "lang:"

_WORD_BODY = r'[^\s"()]++'
_WORD = (
    rf"(?!{_LANGUAGE_PREFIX}|(?:OR|{_NO_REPOSTS_OPERATOR})(?!{_WORD_BODY})){_WORD_BODY}"
)
_TERM = rf'(?:"[^"]++"|{_WORD})'
_OR_GROUP = rf"\( *+{_TERM}(?: ++OR ++{_TERM})*+ *+\)"
_CLAUSE = (
    rf"(?:{_OR_GROUP}|{_TERM}|{_LANGUAGE_PREFIX}{_WORD_BODY}|{_NO_REPOSTS_OPERATOR})"
)
_RULE = rf"\A *+{_CLAUSE}(?: ++{_CLAUSE})*+ *+\z"
_TOKEN = rf'"[^"]++"|{_WORD_BODY}'

# Sentinel that matches any non-null text, so rules without terms still have a join key.
_MATCH_ALL_TERM = ""


def _parse_clause_terms(clause: Column) -> Column:
    terms = F.array_remove(F.regexp_extract_all(clause, F.lit(_TOKEN), 0), "OR")
    return F.array_distinct(
        F.transform(terms, lambda term: F.lower(F.btrim(term, F.lit('"'))))
    )


def parse_rule_conditions(rules: DataFrame) -> DataFrame:
    """Replace ``rule_text`` with its parsed term ``choices``, ``langs`` and ``no_reposts``.

    Empty and malformed rules match nothing and are dropped.
    """
    clauses = F.regexp_extract_all("rule_text", F.lit(_CLAUSE), 0)
    lang_clauses = F.filter(clauses, lambda clause: clause.startswith(_LANGUAGE_PREFIX))
    term_clauses = F.array_remove(
        F.array_except(clauses, lang_clauses), _NO_REPOSTS_OPERATOR
    )
    choices = F.when(
        F.size(term_clauses) > 0, F.transform(term_clauses, _parse_clause_terms)
    )
    conditions = {
        "choices": choices.otherwise(F.lit([[_MATCH_ALL_TERM]])),
        "langs": F.transform(
            lang_clauses,
            lambda clause: F.substr(clause, F.lit(len(_LANGUAGE_PREFIX) + 1)),
        ),
        "no_reposts": F.array_contains(clauses, _NO_REPOSTS_OPERATOR),
    }
    return (
        rules.filter(F.col("rule_text").rlike(_RULE))
        .withColumns(conditions)
        .drop("rule_text")
    )


def extract_post_traits(posts: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return ``post_id``, ``author_id`` and ``traits`` for each post that could match a rule.

    ``traits`` holds everything the rules depend on: matched terms, language and the repost flag.
    Many posts have identical traits, so rules can be evaluated once per distinct value.
    """
    vocabulary = conditions.select(
        F.explode(F.flatten("choices")).alias("term")
    ).distinct()
    is_match_all = vocabulary.term == _MATCH_ALL_TERM
    texts = drop_nulls(posts, "text").select("post_id", "author_id", "lang", "text")
    searched = with_matching_entries(
        texts, vocabulary.filter(~is_match_all), whole_words=True
    )

    terms = F.col("found.term")
    if not vocabulary.filter(is_match_all).isEmpty():
        terms = F.array_prepend(terms, _MATCH_ALL_TERM)
    candidates = with_column_evaluated_once(searched, "terms", terms).filter(
        F.size("terms") > 0
    )
    traits = F.struct("terms", "lang", is_repost(F.col("text")).alias("is_repost"))
    return deduplicate_posts(candidates, "author_id", traits.alias("traits"))


def matching_rules(traits: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join each row to the rules that its ``traits`` match, once per rule.

    Rules are indexed only by the terms of their most selective clause, which limits join fan-out
    on common terms. The remaining clauses are checked after the join.
    """
    matched_terms = F.col("traits.terms")
    term = F.col("term")
    is_first_match = F.get(F.array_intersect("entry_terms", matched_terms), 0) == term
    satisfies_rule = (
        ~(F.col("no_reposts") & F.col("traits.is_repost"))
        & F.forall("langs", lambda lang: lang.eqNullSafe(F.col("traits.lang")))
        & F.forall("choices", lambda choice: F.arrays_overlap(choice, matched_terms))
    )
    rule_index = prepare_lookup_table(_index_rules_by_term(conditions))
    candidates = traits.withColumn("term", F.explode(matched_terms)).join(
        rule_index, "term"
    )
    matches = candidates.filter(satisfies_rule & is_first_match)
    return matches.drop("term", "entry_terms", "choices", "langs", "no_reposts")


def _index_rules_by_term(conditions: DataFrame) -> DataFrame:
    """Build an inverted index with one row per rule and ``term`` of its most selective clause.

    The most selective clause is the one whose terms occur least often in other clauses.
    """
    clauses = (
        conditions.select("choices")
        .distinct()
        .withColumn("choice", F.explode("choices"))
    )
    terms = clauses.withColumn("term", F.explode("choice"))
    by_clause = terms.join(terms.groupBy("term").count(), "term").groupBy(
        "choices", "choice"
    )
    rarest_clause = F.min(F.struct("uses", "choice"))["choice"].alias("entry_terms")
    entries = (
        by_clause.agg(F.sum("count").alias("uses"))
        .groupBy("choices")
        .agg(rarest_clause)
    )
    return conditions.join(entries, "choices").withColumn(
        "term", F.explode("entry_terms")
    )
