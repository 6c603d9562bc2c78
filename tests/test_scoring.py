"""Tests for confidence scoring and the underlying term matching."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from advertide.functions.terms import (
    INTENT_TERMS,
    DEFAULT_TERMS,
    TOPIC_TERMS,
    TermLists,
)
from advertide.functions.text import has_any_word, terms_found, whole_words_among
from advertide.operators.scoring import (
    SEARCH_TEXT_COLUMN,
    filter_adverts_with_topics,
    filter_likely_adverts,
    with_search_text,
    with_scores,
    with_topics,
)
from advertide.operators.term_search import with_matching_entries
from advertide.operators.watch_lists import get_valid_terms, with_list_scores
from advertide.plans.scores.custom import custom_term_scoring
from advertide.sinks.reports import read_report
from tests.awkward import ALL_TERMS_TEXT, TEXTS
from tests.builders import frame
from tests.comparison import collect_sorted_rows

PUNCTUATED_TERMS = (
    "c++",
    "c#",
    ".net",
    "#job",
    "a.b",
    "aa",
    "a a",
    "é",
    "🙂",
    "\\e",
    "(x",
    "ml",
)
LARGE_TERM_LISTS = TermLists(
    INTENT_TERMS, TOPIC_TERMS + tuple(f"tool{i:03}" for i in range(100))
)

_TEXT_FRAGMENTS = [
    *INTENT_TERMS,
    *TOPIC_TERMS,
    *PUNCTUATED_TERMS,
    "HIRING",
    "tool042",
    *" _\n9aİ",
]
text_batches = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join), min_size=60, max_size=120
)
fast_settings = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def make_indexed_text_df(spark, texts):
    return frame(spark, "no int, text string", enumerate(texts))


def reference_score(text, terms):
    intents = [term for term in terms.intent if term in text.lower()]
    topics = [term for term in terms.topic if term in text.lower()]
    score = 0.6 if len(topics) == 1 else 0.5 + len(topics) / len(terms.topic)
    return pytest.approx(score if intents else 0), ",".join(intents + topics)


def reference_whole_word_matches(text):
    def matches_whole_word(term):
        return re.search(f"(?<![a-z0-9_]){re.escape(term)}(?![a-z0-9_])", text.lower())

    return list(filter(matches_whole_word, PUNCTUATED_TERMS))


def test_known_texts_have_expected_scores(spark):
    expected = {
        None: (None, None),
        "": (0, ""),
        "python kafka": (0, "python,kafka"),
        "Hiring!": (0.5, "hiring"),
        "kafka, hiring": (0.6, "hiring,kafka"),
        "hiring kafka python python": (0.5571429, "hiring,python,kafka"),
        "#JobOpening javascript": (0.6, "#jobopening,#job,java"),
        "#hiring, email us HTML": (0.5571429, "hiring,#hiring,ml,ai"),
        ALL_TERMS_TEXT: (1.5, ",".join(INTENT_TERMS + TOPIC_TERMS)),
    }
    for row in with_scores(make_indexed_text_df(spark, expected)).collect():
        assert (row.confidence, row.keywords) == pytest.approx(expected[row.text])


@pytest.mark.parametrize(
    "terms", [DEFAULT_TERMS, LARGE_TERM_LISTS], ids=["standard", "long"]
)
@fast_settings
@given(texts=text_batches)
def test_scores_match_reference_implementation(spark, terms, texts):
    scored = with_scores(make_indexed_text_df(spark, texts), terms).select(
        "no", "confidence", "keywords"
    )
    assert collect_sorted_rows(scored) == [
        (i, *reference_score(text, terms)) for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "terms", [DEFAULT_TERMS, LARGE_TERM_LISTS, TermLists(("hiring",), ())]
)
def test_optimized_advert_filters_match_full_scoring(spark, terms):
    texts = make_indexed_text_df(spark, [*TEXTS, "hiring tool099"])
    expected = collect_sorted_rows(
        with_scores(texts, terms).filter("confidence > 0.5").select("no")
    )
    for adverts in (
        filter_likely_adverts(texts, terms),
        filter_adverts_with_topics(texts, terms),
        with_topics(texts, terms).filter("is_high"),
    ):
        assert collect_sorted_rows(adverts.select("no")) == expected


@pytest.mark.parametrize("topics", [("",), ("a,b",), ("Java",), ("go", "go")])
def test_term_lists_reject_invalid_terms(topics):
    with pytest.raises(ValueError):
        TermLists(topic=topics)


@fast_settings
@given(texts=text_batches)
def test_whole_word_searches_match_reference_regex(spark, texts):
    entries = frame(spark, "term string", zip(PUNCTUATED_TERMS))
    matches = with_search_text(
        with_matching_entries(
            make_indexed_text_df(spark, texts), entries, whole_words=True
        )
    )
    results = matches.withColumn(
        "hits", terms_found(SEARCH_TEXT_COLUMN, PUNCTUATED_TERMS)
    ).select(
        "text",
        has_any_word(SEARCH_TEXT_COLUMN, PUNCTUATED_TERMS),
        whole_words_among(SEARCH_TEXT_COLUMN, "hits", PUNCTUATED_TERMS),
        "found.term",
    )
    for text, has_match, list_matches, table_matches in results.collect():
        expected = reference_whole_word_matches(text)
        assert (has_match, list_matches, table_matches) == (
            bool(expected),
            expected,
            sorted(expected),
        )


def test_multi_pass_term_search_matches_substring_search(spark):
    terms = [*TOPIC_TERMS, "ml", "🙂"]
    entries = frame(spark, "place int, term string", enumerate(terms))
    matches = with_matching_entries(
        make_indexed_text_df(spark, TEXTS), entries, bytes_per_pass=500
    )
    for text, term_indices in matches.select("text", "found.place").collect():
        assert term_indices == [
            i for i, term in enumerate(terms) if term in (text or "").lower()
        ]


def test_empty_watch_list_scores_non_null_text_as_zero(spark):
    empty_terms = get_valid_terms(frame(spark, "watch_terms", []))
    scored = with_list_scores(
        make_indexed_text_df(spark, [ALL_TERMS_TEXT, None]), empty_terms
    )
    assert collect_sorted_rows(scored.drop("text")) == [(0, 0.0, ""), (1, None, None)]


def test_skipped_watch_terms_are_reported_with_reason(spark, awkward_dir, tmp_path):
    custom_term_scoring(spark, awkward_dir, str(tmp_path))
    report = read_report(spark, str(tmp_path), "skipped_terms")
    assert collect_sorted_rows(report.select("term", "reason")) == [
        ("  ", "empty"),
        ("a,b", "has_comma"),
        ("kafka", "repeat"),
        ("python", "unknown_category"),
        (None, "empty"),
    ]
