"""Filter posts with a small set of configured rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.functions.text import (
    any_of,
    has_any_word,
    is_repost,
    collect_matching_names,
)
from advertide.operators.evaluation import with_column_evaluated_once
from advertide.operators.scoring import SEARCH_TEXT_COLUMN, with_search_text


@dataclass(frozen=True)
class FilterRule:
    """Matches posts that contain at least one signal and one term, both as whole words.

    Signals and terms must be lower case. ``lang=None`` allows any language.
    """

    tag: str
    signals: tuple[str, ...]
    terms: tuple[str, ...]
    lang: str | None = "en"
    admits_reposts: bool = False


# Signal phrases shared by all standard rules, followed by the terms specific to each rule.
HIRING_SIGNALS = ("job opening", "hiring", "recruitment", "looking for")
ROLE_TERMS = ("engineer", "developer", "manager", "tester", "devops")
FIELD_TERMS = ("software", "hardware", "devops", "project management")
DATA_TERMS = (
    "data science",
    "datascience",
    "data engineer",
    "dataengineer",
    "ai",
    "cloud",
    "ml",
    "machine learning",
    "machinelearning",
    "big data",
    "bigdata",
)

STANDARD_RULES = (
    FilterRule("Rule 0", HIRING_SIGNALS, ROLE_TERMS),
    FilterRule("Rule 1", HIRING_SIGNALS, FIELD_TERMS),
    FilterRule("Rule 2", HIRING_SIGNALS, DATA_TERMS),
)


def _build_rule_prefilter(rule: FilterRule) -> Column:
    repost_filter = F.lit(True) if rule.admits_reposts else ~is_repost(F.col("text"))
    return (
        repost_filter
        if rule.lang is None
        else repost_filter & (F.col("lang") == rule.lang)
    )


def select_posts(
    posts: DataFrame, rules: Sequence[FilterRule] = STANDARD_RULES
) -> DataFrame:
    """Keep posts that match a rule, adding ``rule_tags`` in rule order and ``SEARCH_TEXT_COLUMN``.

    The language filter is pushed down to the scan, and shared signals are searched only once.
    """
    candidates = with_search_text(
        posts.filter(any_of(map(_build_rule_prefilter, rules)))
    )
    flags = {rule.signals: f"has_signal_{index}" for index, rule in enumerate(rules)}
    for signals, flag in flags.items():
        candidates = with_column_evaluated_once(
            candidates, flag, has_any_word(SEARCH_TEXT_COLUMN, signals)
        )

    matches = {
        rule.tag: F.col(flags[rule.signals])
        & _build_rule_prefilter(rule)
        & has_any_word(SEARCH_TEXT_COLUMN, rule.terms)
        for rule in rules
    }
    if len(matches) < len(rules) or "" in matches:
        raise ValueError("every rule needs a tag of its own")
    posts_with_signal = candidates.filter(any_of(map(F.col, flags.values())))
    tagged = with_column_evaluated_once(
        posts_with_signal, "rule_tags", collect_matching_names(matches)
    )
    return tagged.filter(F.size("rule_tags") > 0).drop(*flags.values())
