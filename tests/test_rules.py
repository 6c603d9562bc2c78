"""Tests for filter rule parsing and matching, and for rule file validation and sync."""

import pytest

from advertide.operators.rule_texts import (
    matching_rules,
    extract_post_traits,
    parse_rule_conditions,
)
from advertide.operators.selection import FilterRule, select_posts
from advertide.plans.rules.accounts import compute_rule_change_impact
from advertide.plans.rules.upkeep import rule_sync_job, get_rule_table, rule_validation
from advertide.sources.tables import read_table
from tests.builders import frame, make_post
from tests.comparison import collect_sorted_rows

POSTS = [
    make_post(0, "Hiring a C++ developer"),
    make_post(1, "Wir suchen: Data Engineer, hiring now", lang="de"),
    make_post(2, "RT @one: hiring a data engineer"),
    make_post(3, "rehiring developers or testers"),
    make_post(4, "", lang=None),
    make_post(5, None),
]

EXPECTED_MATCHES = {
    "HIRING": {0, 1, 2},
    "hiring c++": {0},
    '"data engineer" lang:de': {1},
    '(developer OR "data engineer") hiring -is:retweet': {0, 1},
    "  ( testers  OR c++ )  ": {0, 3},
    "(hiring OR developer) (developer OR hiring)": {0, 1, 2},
    "developers or": {3},
    '"developers OR testers"': {3},
    '"lang:de"': set(),
    "lang:en": {0, 2, 3},
    "lang:en lang:de": set(),
    "-is:retweet": {0, 1, 3, 4},
}

MALFORMED_RULES = [
    "",
    " ",
    "()",
    '""',
    "hiring OR developer",
    "(hiring OR)",
    "(hiring developer)",
    "(hiring OR lang:de)",
    "(hiring OR (developer))",
    "(hiring",
    '"hiring',
    '"hiring""developer"',
]


def test_rules_match_posts_that_satisfy_every_clause(spark):
    rules = frame(
        spark, "rule string, rule_text string", zip(EXPECTED_MATCHES, EXPECTED_MATCHES)
    )
    conditions = parse_rule_conditions(rules)
    matches = matching_rules(
        extract_post_traits(frame(spark, "posts", POSTS * 2), conditions), conditions
    )
    expected = sorted(
        (rule, post_id) for rule, ids in EXPECTED_MATCHES.items() for post_id in ids
    )
    assert collect_sorted_rows(matches.select("rule", "post_id")) == expected


def test_malformed_rules_produce_no_conditions(spark):
    assert parse_rule_conditions(
        frame(spark, "rule_text string", zip(MALFORMED_RULES))
    ).isEmpty()


def test_filter_rules_apply_their_own_term_language_and_repost_settings(spark):
    rules = [
        FilterRule(
            "anything", ("hiring",), ("data engineer", "c++"), None, admits_reposts=True
        ),
        FilterRule("german", ("suchen",), ("engineer",), "de"),
    ]
    selected = select_posts(frame(spark, "posts", POSTS), rules).select(
        "post_id", "rule_tags"
    )
    assert collect_sorted_rows(selected) == [
        (0, ["anything"]),
        (1, ["anything", "german"]),
        (2, ["anything"]),
    ]


def test_rejects_duplicate_rule_tags(spark):
    with pytest.raises(ValueError, match="tag"):
        select_posts(
            frame(spark, "posts", POSTS), [FilterRule("same", ("a",), ("b",))] * 2
        )


def test_rule_change_impact_counts_retained_gained_and_lost_posts(spark):
    committed_rules = [(1, 1, "hiring lang:en"), (2, 1, "c++"), (3, 2, "testers")]
    rule_lines = [
        (1, 1, ' "data engineer"\n'),
        (1, 2, "suchen"),
        (3, 1, "hiring"),
        (4, 1, "("),
    ]
    impact = compute_rule_change_impact(
        frame(spark, "posts", POSTS * 2),
        frame(spark, "committed_rules", committed_rules),
        frame(spark, "rule_lines", rule_lines),
    )
    assert collect_sorted_rows(impact) == [
        (1, 1, 1, 1),
        (2, 0, 0, 1),
        (3, 0, 3, 0),
        (4, 0, 0, 0),
    ]


def test_validation_counts_code_points_and_reports_first_violation(spark, awkward_dir):
    outcomes = dict(
        rule_validation(spark, awkward_dir).select("account_id", "outcome").collect()
    )
    expected = {
        3: "empty_rule",
        4: "no_rules",
        20: "too_many",
        21: "ok",
        22: "too_long",
    }
    assert expected.items() <= outcomes.items()


def test_sync_persists_changes_and_is_idempotent(spark, sample_dir, tmp_path):
    actions = rule_sync_job(spark, sample_dir, str(tmp_path))
    table = get_rule_table(spark, str(tmp_path))
    stored = collect_sorted_rows(table.read())
    initial_rules = collect_sorted_rows(
        read_table(spark, sample_dir, "committed_rules")
    )

    def collect_rules(action):
        return collect_sorted_rows(
            actions.filter(actions.action == action).select(table.read().columns)
        )

    added = [
        (None, *rule) for rule_id, *rule in stored if rule_id > initial_rules[-1][0]
    ]
    assert [rule for rule in stored if rule in initial_rules] == collect_rules("keep")
    assert sorted(added, key=lambda rule: rule[1:]) == collect_rules("add")
    assert (
        len({rule[0] for rule in stored})
        == len(collect_rules("keep")) + len(added)
        == len(stored)
    )

    rerun_actions = rule_sync_job(spark, sample_dir, str(tmp_path))
    assert {row.action for row in rerun_actions.collect()} == {"keep"}
    assert (collect_sorted_rows(table.read()), table.labels()) == (stored, ["sync"])
