"""Text expressions for repost detection, tokenisation and matching configured terms."""

import operator
import re
from collections.abc import Iterable
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

REPOST_PREFIX = "RT @"
LINK_PATTERN = r"https?://\S*"

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WORD_CHARACTER = "[a-z0-9_]"

# Above this many predicates, codegen produces a method too large for the JVM to compile.
_MAX_UNROLLED_TERMS = 40


def is_repost(text: Column) -> Column:
    """Check whether the text starts with the repost prefix; false for null."""
    return F.coalesce(text.startswith(REPOST_PREFIX), F.lit(False))


def extract_repost_body(text: Column) -> Column:
    """Return the original text after the first ``': '`` of a repost, or null if there is none."""
    return F.when(is_repost(text), F.get(F.split(text, ": ", 2), 1))


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including newlines."""
    return F.btrim(text, F.lit(_WHITESPACE))


def words(text: Column, pattern: str) -> Column:
    """Lowercase the text, remove URLs and return all matches of ``pattern`` in order."""
    without_links = F.regexp_replace(F.lower(text), LINK_PATTERN, "")
    return F.regexp_extract_all(without_links, F.lit(pattern), 0)


def to_search_bytes(text: Column) -> Column:
    """Convert text to lowercased UTF-8 bytes, which Spark searches faster than a string."""
    return F.lower(text).cast("binary")


def _has_term(form: str, term: str) -> Column:
    return F.contains(form, F.lit(term.encode()))


def _has_whole_word(form: str, term: str) -> Column:
    """Match a whole word. The regex starts with the literal term to allow a fast prefix search."""
    escaped_term = re.escape(term)
    pattern = f"{escaped_term}(?<!{_WORD_CHARACTER}{escaped_term})(?!{_WORD_CHARACTER})"
    return F.col(form).cast("string").rlike(pattern)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR, evaluated in order."""
    return reduce(operator.or_, conditions, F.lit(False))


def collect_matching_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in order. Names must be non-empty."""
    name_exprs = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*name_exprs).cast("array<string>"), "")


@lru_cache(maxsize=64)
def has_any_term(form: str, terms: tuple[str, ...]) -> Column:
    """Check whether the ``to_search_bytes`` column named by ``form`` contains any of the terms.

    Short-circuits on the first match and skips redundant terms that contain another term.
    """
    minimal_terms = [
        term
        for term in terms
        if not any(other in term for other in set(terms) - {term})
    ]
    if len(minimal_terms) > _MAX_UNROLLED_TERMS:
        encoded_terms = F.lit([term.encode() for term in minimal_terms])
        return F.exists(
            encoded_terms, lambda encoded_term: F.contains(form, encoded_term)
        )
    return any_of(_has_term(form, term) for term in minimal_terms)


@lru_cache(maxsize=64)
def terms_found(form: str, terms: tuple[str, ...]) -> Column:
    """Return the terms contained in the column named by ``form``, in list order; empty for null."""
    if len(terms) > _MAX_UNROLLED_TERMS:
        return F.filter(
            F.lit(list(terms)), lambda term: F.contains(form, term.cast("binary"))
        )
    return collect_matching_names({term: _has_term(form, term) for term in terms})


@lru_cache(maxsize=64)
def has_any_word(form: str, terms: tuple[str, ...]) -> Column:
    """Like ``has_any_term``, but match whole words: no adjacent ASCII letter, digit or ``_``.

    The much cheaper substring check runs first, so most rows skip the regex.
    """
    return any_of(_has_term(form, term) & _has_whole_word(form, term) for term in terms)


@lru_cache(maxsize=64)
def whole_words_among(form: str, found: str, terms: tuple[str, ...]) -> Column:
    """Filter the ``terms_found`` array in the column named by ``found`` to whole-word matches."""
    return F.filter(
        found,
        lambda hit: any_of(
            (hit == term) & _has_whole_word(form, term) for term in terms
        ),
    )
